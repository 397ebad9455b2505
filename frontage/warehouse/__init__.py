"""Star schema table definitions, loads, data quality checks and incremental updates."""
