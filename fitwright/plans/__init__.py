"""End-to-end jobs, with one module per subject area.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables, models or a
report also accept ``output_dir``, which defaults to a new subdirectory of the shared directory. Each ``*_sql``
module reimplements the exact-result jobs of its companion module in DuckDB SQL, as an independent check.
"""
