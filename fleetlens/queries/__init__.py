"""Built-in queries. Each takes a SparkSession and a folder of Parquet exports and returns a DataFrame.

Queries that run a job write its tables to a new folder under `spark.checkpoint.dir`. The `sql` folder
contains DuckDB SQL equivalents of most queries, for independent validation.
"""
