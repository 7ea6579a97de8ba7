"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (one Parquet file per table) and returns a DataFrame."""
