"""Ready-to-run jobs. Each takes ``(spark, table_root)`` — the folder holding
the raw tables as ``<name>.parquet`` — and returns a DataFrame."""
