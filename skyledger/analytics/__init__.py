"""Weather and observation network reports. Each takes DataFrames and returns a DataFrame."""
