"""Runnable jobs: each takes a SparkSession and the folder of raw extracts
(plus, for jobs that store results, a target folder) and returns a DataFrame."""
