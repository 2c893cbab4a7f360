"""Batch jobs. Each takes DataFrames as input and writes to the given output folders."""
