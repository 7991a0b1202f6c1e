"""Ready-to-run jobs. Each takes ``(spark, root)``, ``root`` being a folder holding the
input tables as Parquet, and returns the job's result as a DataFrame."""
