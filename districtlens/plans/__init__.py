"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns either its result or a
report on its output. Jobs that write output also accept `out_dir`, which defaults to a new shared
directory.
"""
