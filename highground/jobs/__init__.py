"""Batch jobs that execute the plans, write their results and log summary statistics."""
