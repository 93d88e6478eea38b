"""Data quality checks for source data issues that skew metrics or prevent report delivery."""
