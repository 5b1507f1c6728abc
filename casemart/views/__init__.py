"""Intermediate job transformations over full tables, for tracing a metric back to its source.

Each view calls the same function as its parent job and returns the intermediate result.
"""
