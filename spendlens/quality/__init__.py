"""Data quality checks for missing, implausible, inconsistent and restated data."""
