"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Options are
keyword arguments. Given a `workspace`, a job reuses the tables that earlier jobs saved there and
adds its own; otherwise it writes them to a new workspace in the shared directory.
"""
