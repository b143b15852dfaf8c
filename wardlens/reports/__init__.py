"""Descriptive statistics over the stay table (see ``wardlens.plans.stays``)."""
