"""Built-in queries. Each takes a SparkSession and a Parquet feed directory and returns a DataFrame.

Queries that run a job or stream write to a new directory under ``spark.checkpoint.dir`` and
return the persisted output. To choose the output path, call the job directly.
"""
