"""Predefined queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that run a job use a temporary workspace. To keep the job's output files, call the job
directly or use the CLI.
"""
