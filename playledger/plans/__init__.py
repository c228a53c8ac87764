"""End-to-end jobs. Each reads its input tables from a data directory, processes them and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
