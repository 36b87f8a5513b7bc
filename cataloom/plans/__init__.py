"""Batch jobs and reports. Each takes DataFrames, and an output directory if it publishes tables."""
