"""Product jobs. Each ``*_job(spark, data_dir)`` reads the tables it needs from ``data_dir``
(``<name>.parquet``), writes any stage folders or tables under a fresh run folder of
the session's workspace, and returns its result as a DataFrame."""
