"""Analyses beyond the marts. Each takes DataFrames and returns a DataFrame."""
