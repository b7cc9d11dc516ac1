"""Batch jobs.

Each job takes a Spark session and a `source` location and returns its result as a
DataFrame. Jobs that write tables also take an `output` location, which defaults to a
scratch directory under `spark.checkpoint.dir`.
"""
