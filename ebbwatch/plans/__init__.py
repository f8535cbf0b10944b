"""Batch jobs. Each takes a SparkSession and a source directory of tables, and returns a DataFrame.

Jobs that write output also take a `target` directory, which defaults to a new one under `spark.checkpoint.dir`.
"""
