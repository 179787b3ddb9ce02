"""Batch jobs that process DataFrames, write results to an output path and produce a report."""
