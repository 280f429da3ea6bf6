"""Idempotent batch jobs that take DataFrames and write their results to the given output paths."""
