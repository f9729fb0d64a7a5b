"""Batch jobs.

Every job takes a SparkSession and the folder containing the tracker's tables, and returns a
DataFrame. Jobs that persist or reuse data also take a ``workspace`` folder, which defaults to a
new folder under ``spark.checkpoint.dir``.
"""
