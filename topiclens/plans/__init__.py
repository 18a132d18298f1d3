"""Ready-made jobs over a folder of tables (``<base_dir>/<table>.parquet``).

Each function takes ``(spark, base_dir, ...)`` and returns a DataFrame; the
keyword arguments are the job's parameters with their usual defaults.
"""
