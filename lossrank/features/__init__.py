"""Feature selection, missing value imputation, categorical encoding and feature diagnostics."""
