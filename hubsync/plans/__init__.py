"""Spark jobs, with one package per domain.

In each package, transformations take and return DataFrames, ``job.py`` runs them end to end and
writes the outputs, and ``queries.py`` provides entry points for an export directory. Those that
write accept an ``output_dir``, defaulting to a new directory under ``spark.checkpoint.dir``. The
``sql`` directory contains reference SQL queries that the Spark plans are tested against.
"""
