"""Cohort, episode and outcome analyses for clinical studies, built on the stay table."""
