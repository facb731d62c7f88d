"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by entry points that take a SparkSession
and the input data directory. A `*_sql` module is the DuckDB SQL reference implementation of the
corresponding module, which the tests compare results against.
"""
