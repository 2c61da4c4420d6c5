"""Predefined queries and jobs. Each takes a Spark session and a directory of input tables.

Jobs that write tables also take `folder`, which holds their output and checkpoints. Pass the same
folder again to resume; if omitted, they use a new directory under `spark.checkpoint.dir`.
"""
