"""Jobs: each function takes input DataFrames and parameters and returns a DataFrame."""
