"""Read-only reports. Each is a function from DataFrames to a DataFrame."""
