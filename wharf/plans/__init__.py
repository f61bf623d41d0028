"""Named jobs.  Each takes ``(spark, base_dir)``: the tables are read from
``<base_dir>/<table>.parquet`` and the result is returned as a DataFrame."""
