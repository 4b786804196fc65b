"""Batch jobs that take DataFrames, write results to an output location and return the written data."""
