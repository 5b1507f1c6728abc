"""File and database readers for the operational tables and feeds."""
