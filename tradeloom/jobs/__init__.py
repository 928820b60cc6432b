"""Built-in jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that save datasets also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB queries.
"""
