"""Named queries and jobs that apply operators to the input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Reuse the same
``output_dir`` to resume a job or refresh its tables.
"""
