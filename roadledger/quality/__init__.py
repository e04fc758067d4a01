"""Data quality checks for source tables, manually maintained reference data and curated data."""
