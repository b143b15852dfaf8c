"""Models trained on stays and diagnoses.

Stays with identical inputs are aggregated into one weighted row before fitting. This produces the
same model, while each training iteration scans only the distinct inputs instead of all stays.
"""
