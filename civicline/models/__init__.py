"""Fitted models: predictions at intake, forecasts, imputation, zoning and adjusted comparisons."""
