"""Runnable jobs. Each takes ``(spark, input_dir)`` and returns its main table.

Jobs that write tables also take ``output_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``.
"""
