"""The CSV staging area between the operational tables and the warehouse."""
