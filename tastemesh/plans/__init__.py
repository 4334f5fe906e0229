"""Batch jobs that read inputs, run operators and write to a store."""
