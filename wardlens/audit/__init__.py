"""Audits of input data quality, rules and profile reliability."""
