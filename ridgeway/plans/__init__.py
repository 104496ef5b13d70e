"""The named jobs.  Each is a function of ``(spark, data_dir)`` returning a DataFrame,
where ``data_dir`` holds the Parquet tables (``card_transactions.parquet``,
``taxi_trips.parquet``, ...)."""
