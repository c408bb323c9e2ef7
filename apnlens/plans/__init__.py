"""Whole jobs. Each ``*_job(spark, tables_dir)`` reads the named Parquet tables of
``tables_dir`` and returns its result as a DataFrame; jobs that write tables or files put them
in a fresh folder under the session's shared folder (``spark.checkpoint.dir``)."""
