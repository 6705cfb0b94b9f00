"""Core transformations from call logs to reports. Each takes DataFrames and returns a DataFrame."""
