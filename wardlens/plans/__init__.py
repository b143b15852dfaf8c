"""The comorbidity profile, its stages and its variants."""
