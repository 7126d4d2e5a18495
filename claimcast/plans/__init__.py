"""Job definitions. Each job takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``x_sql`` module provides independent DuckDB SQL reference queries
used to test the results of module ``x``.
"""
