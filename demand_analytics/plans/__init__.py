"""End-to-end jobs. Each function takes ``(spark, root, ...)``, reads the tables
stored as ``<root>/<table>.parquet`` and returns a DataFrame."""
