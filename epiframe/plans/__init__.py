"""Named jobs. Each ``*_job(spark, root, ...)`` reads the stored tables under
``root`` and returns a DataFrame; the plain functions beside them take
DataFrames, so the same logic runs on batch or streaming inputs."""
