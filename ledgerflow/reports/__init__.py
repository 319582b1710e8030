"""Read-only reports. Each takes input DataFrames and returns a DataFrame."""
