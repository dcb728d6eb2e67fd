"""Readers for the input tables kept as Parquet files in one folder.

Every reader returns a lazy DataFrame; projections and filters applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = ("listen_events", "log_lines", "song_catalog", "song_files", "song_deliveries", "log_jsonpaths")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded activity log, one row per logged event."""
    return read_table(spark, data_dir, "listen_events")


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded song catalog, one row per catalog file."""
    return read_table(spark, data_dir, "song_catalog")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log-file lines: file_path, line_no, line."""
    return read_table(spark, data_dir, "log_lines")


def song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files: file_path, content."""
    return read_table(spark, data_dir, "song_files")


def song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog files in dated batches: batch_date, file_path, content."""
    return read_table(spark, data_dir, "song_deliveries")


def log_jsonpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's field mapping: position, path."""
    return read_table(spark, data_dir, "log_jsonpaths")
