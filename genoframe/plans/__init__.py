"""End-to-end jobs: each query function takes ``(spark, data_dir)`` and returns a DataFrame."""
