"""Scalar functions composed from Spark built-ins.

They take and return Spark SQL expression strings, so they can be nested and used in ``selectExpr``,
``where`` and ``spark.sql``. None raises on dirty data or depends on the session time zone.
"""
