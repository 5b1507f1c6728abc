"""Complaint version history, which the overwritten facts do not retain, and incremental merges."""
