"""The modelling cohort: resolved loans, their labels, and their train/test split."""
