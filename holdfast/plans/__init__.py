"""Predefined queries over a retention data directory, each called as ``query(spark, data_dir)``.

Queries that also write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules are independent reference implementations in DuckDB
SQL, and the tests compare the results of the two.
"""

from datetime import date

# Default as-of date: cancellations up to this date are treated as known.
DEFAULT_AS_OF = date(2026, 4, 1)
