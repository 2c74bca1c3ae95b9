"""Table transformations, each a function of DataFrames returning a DataFrame."""
