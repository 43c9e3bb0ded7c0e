"""Retail jobs that configure the operators and learners with the columns and constants in ``recipe``.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
output also take an ``output_dir``, which defaults to scratch storage. Each ``*_sql`` module holds DuckDB
reference queries for the matching job module, and the tests compare their results.
"""
