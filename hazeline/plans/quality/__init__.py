"""Data quality validation, cleaning and auditing of hourly readings."""
