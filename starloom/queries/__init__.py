"""Entry points for every job and report, in the form `query(spark, folder) -> DataFrame`.

`folder` contains the input Parquet tables. Queries that write data use a new folder under
spark.checkpoint.dir and never modify their input, so they are a safe way to try a job on real
data. Each module has a companion `<module>_sql` that defines the expected results in DuckDB SQL.
"""
