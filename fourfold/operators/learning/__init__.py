"""Sparse logistic regression, with both the examples and the model stored as DataFrames."""
