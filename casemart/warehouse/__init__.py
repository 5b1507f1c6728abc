"""Star schema warehouse: seven table definitions, pre-load validation and Parquet storage."""
