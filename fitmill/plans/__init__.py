"""Predefined jobs and reports. Each takes a SparkSession and the input table directory.

Jobs that write output also take `output_dir`. If it is omitted, files are written to a new
directory under `spark.checkpoint.dir`, and its name is logged.
"""
