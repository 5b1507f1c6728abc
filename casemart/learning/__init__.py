"""Spark ML model training and scoring on complaints and news."""
