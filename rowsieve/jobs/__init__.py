"""Batch jobs that validate data and write the results to caller-specified directories."""
