"""Named jobs: each takes a SparkSession and the folder of input tables.

A job reads the Parquet input tables it needs from ``data_dir``, runs one
warehouse load, report or analysis, and returns its result as a DataFrame.
Jobs that store tables do so in a fresh database of the session's catalog.
"""
