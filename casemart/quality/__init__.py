"""Data quality checks for source rows that are dropped, miscounted or ambiguous in the warehouse."""
