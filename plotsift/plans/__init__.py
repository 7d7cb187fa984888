"""Batch jobs. Each job takes a SparkSession and the input table directory, and returns a DataFrame."""
