"""Jobs of ``(spark, table_dir, **params)``: read the tables stored below ``table_dir``
(``<table_dir>/<name>.parquet``), run the transforms, persist what the job must keep
below ``spark.checkpoint.dir`` and return the result as a DataFrame."""
