"""Continuous ingestion of raw log files with quarantine.

Lines of newly landed log files are parsed and typed exactly as by the
quarantining batch load. Every micro-batch writes its good lines and its
quarantined lines into a table partition named after the batch ID, replacing
that partition if the batch is replayed after a failure; together with the file
source's record of processed files in the checkpoint this makes each line
land exactly once, however often the job is stopped and started.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas as S
from playmart.sources import json_load

LINES_SCHEMA = "file_path string, line_no int, line string"
KEYS = ["file_path", "line_no"]


def read_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw log lines (file_path, line_no, line) of the files landing in ``landing``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def create_tables(spark: SparkSession, database: str) -> None:
    """A database whose ``events_staging`` and ``events_quarantine`` are fed by the stream.

    Both are partitioned by micro-batch. Staged rows also keep the file and line
    they came from; a :class:`~playmart.plans.warehouse.Warehouse` on the same
    database builds its star from them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, columns in (
        ("events_staging", f"file_path STRING, line_no INT, {S.EVENTS_STAGING.ddl}"),
        ("events_quarantine", "file_path STRING, line_no INT, raw_record STRING, reasons ARRAY<STRING>"),
    ):
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)")


def batch_writer(paths: list[str], database: str):
    """The function that stores one micro-batch; storing a batch again replaces its rows."""

    def store(table: str, rows: DataFrame, batch_id: int) -> None:
        rows.sparkSession.sql(
            f"INSERT OVERWRITE `{database}`.{table} PARTITION (batch_id = {batch_id}) SELECT * FROM {{rows}}", rows=rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = json_load.parse_log_lines(batch, paths).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            store("events_staging", json_load.good_records(parsed, S.LOG_COLUMNS, KEYS), batch_id)
            store("events_quarantine", json_load.bad_records(parsed, KEYS), batch_id)
        finally:
            parsed.unpersist()

    return write


def ingest(stream: DataFrame, paths: list[str], database: str, checkpoint: str) -> StreamingQuery:
    """Start the ingestion of landed lines into the tables of ``database``."""
    create_tables(stream.sparkSession, database)
    return (stream.writeStream.foreachBatch(batch_writer(paths, database))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def staged(spark: SparkSession, database: str) -> DataFrame:
    """Every good line ingested so far: file_path, line_no and the 18 staging columns."""
    return spark.table(f"`{database}`.events_staging").select(*KEYS, *S.LOG_COLUMNS)
