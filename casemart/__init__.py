"""A Spark data warehouse for a public complaints service: ETL, history, reports and replies."""

__version__ = "0.1.0"
