"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write output also take ``output_dir`` and document the subdirectories they write to. It defaults to a new
directory under the shared checkpoint directory. Each module's ``_sql`` counterpart defines equivalent DuckDB
queries, which the tests use as a reference.
"""
