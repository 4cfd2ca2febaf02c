"""Read-only reports and checks. Each takes DataFrames and returns a DataFrame."""
