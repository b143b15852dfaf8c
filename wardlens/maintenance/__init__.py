"""Maintenance and export of stored diagnoses and profiles."""
