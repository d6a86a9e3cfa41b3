"""Read-only data quality checks for data that a load would drop, overwrite or reject."""
