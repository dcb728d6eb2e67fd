"""Warehouse jobs: staging, the five builds, refreshes, checks and reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas as S
from playmart.operators import activity, constraints, staging, star
from playmart.plans import reports
from playmart.plans.merged_table import MergedTable
from playmart.plans.warehouse import LoadError, Warehouse
from playmart.session import scratch_path, unique_name
from playmart.sources import tables


_job_databases: set[str] = set()


def new_database() -> str:
    """The name of a database for one job, remembered for :func:`release`."""
    name = unique_name("playmart")
    _job_databases.add(name)
    return name


def release(spark: SparkSession) -> None:
    """Drop the databases that this process's jobs made, once their results are no longer needed."""
    while _job_databases:
        spark.sql(f"DROP DATABASE IF EXISTS `{_job_databases.pop()}` CASCADE")


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse in a database of its own, so runs never share tables."""
    wh = Warehouse(spark, new_database())
    wh.reset()
    return wh


def new_merged_table(spark: SparkSession, name: str, ddl: str) -> MergedTable:
    """An empty table for merges, in a database of its own."""
    database = new_database()
    spark.sql(f"CREATE DATABASE `{database}`")
    return MergedTable(spark, database, name, ddl)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.listen_events(spark, data_dir), tables.song_catalog(spark, data_dir)


def _typed_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events, catalog = _inputs(spark, data_dir)
    return staging.typed_events(events), staging.typed_songs(catalog)


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the decoded log into ``events_staging``; fails if a value cannot be typed."""
    wh = new_warehouse(spark)
    wh.stage_events(tables.listen_events(spark, data_dir))
    return wh.table("events_staging")


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the decoded catalog into ``songs_staging``."""
    wh = new_warehouse(spark)
    wh.stage_songs(tables.song_catalog(spark, data_dir))
    return wh.table("songs_staging")


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored play fact, built straight from the typed inputs."""
    events, catalog = _typed_inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.build_songplays(events=events, catalog=catalog)
    return wh.table("songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    events, _ = _typed_inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.build_users(events=events)
    return wh.table("users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog = _typed_inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.build_songs(catalog=catalog)
    return wh.table("songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    _, catalog = _typed_inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.build_artists(catalog=catalog)
    return wh.table("artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension, computed from the stored fact table."""
    events, catalog = _typed_inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.build_songplays(events=events, catalog=catalog)
    wh.build_time()
    return wh.table("time")


def refreshed_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    events, catalog = _inputs(spark, data_dir)
    wh = Warehouse(spark, new_database())
    wh.full_refresh(events, catalog)
    return wh


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset, stage, build the star and report the seven tables' row counts."""
    return refreshed_warehouse(spark, data_dir).counts()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five star tables after a full refresh."""
    return refreshed_warehouse(spark, data_dir).counts(S.STAR_TABLES)


def count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the seven tables right after the reset and after the load."""
    events, catalog = _inputs(spark, data_dir)
    wh = new_warehouse(spark)
    before = reports.snapshot_counts(spark, {t.name: wh.table(t.name) for t in S.ALL_TABLES})
    wh.load(events, catalog)
    return reports.count_changes(before, wh.counts())


def rerun_without_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and build twice without a reset; every table holds each row twice."""
    events, catalog = _inputs(spark, data_dir)
    wh = new_warehouse(spark)
    wh.load(events, catalog)
    wh.load(events, catalog)
    return wh.table("songplays")


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full refresh stopped after the songs build, then resumed to the end."""
    events, catalog = _inputs(spark, data_dir)
    wh = Warehouse(spark, new_database())
    run_id = wh.full_refresh(events, catalog, stop_after="songs")
    wh.full_refresh(events, catalog, run_id=run_id)
    return wh.counts()


# The day whose newly arrived log files are appended by ``append_day_file``.
APPEND_DAY = "2026-10-15"


def file_date(source_file) -> F.Column:
    """The ``YYYY-MM-DD`` date written in a log file's name."""
    return F.to_date(F.regexp_extract(source_file, r"(\d{4}-\d{2}-\d{2})", 1))


def append_day_file(spark: SparkSession, data_dir: str, day: str = APPEND_DAY) -> DataFrame:
    """Build the star from files dated before ``day``, then append that day's files.

    Returns the appended fact rows; their IDs continue after the stored maximum.
    """
    events, catalog = _inputs(spark, data_dir)
    when = file_date(F.col("source_file"))
    wh = Warehouse(spark, new_database())
    wh.full_refresh(events.where(when < F.lit(day).cast("date")), catalog)
    first_new = wh.append_log(events.where(when == F.lit(day).cast("date")))
    return wh.table("songplays").where(F.col("songplay_id") >= first_new)


def erase_cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase every user who cancelled from a refreshed warehouse; rows before, removed and after per table."""
    wh = refreshed_warehouse(spark, data_dir)
    return wh.erase_users(activity.cancelled_users(tables.listen_events(spark, data_dir)))


def star_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that would break the star's not-null and length rules, per rule."""
    events, catalog = _typed_inputs(spark, data_dir)
    return constraints.violations({
        "songplays": star.songplay_rows(events, catalog),
        "songs": star.songs(catalog),
        "artists": star.artists(catalog),
        "users": star.users(events),
    })


def star_integrity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the stored star after a full refresh; every count should be 0."""
    wh = refreshed_warehouse(spark, data_dir)
    return constraints.integrity_checks(
        wh.table("songplays"), wh.table("users"), wh.table("songs"), wh.table("artists"), wh.table("time"))


# Files written for each month of an export of many months: size it so that one holds a comfortable task's rows.
EXPORT_FILES_PER_MONTH = 8
# Months for each of which every task may write a file of its own.
MONTHS_PER_TASK = 12


def export_fact_by_month(fact: DataFrame, path: str, files_per_month: int = EXPORT_FILES_PER_MONTH) -> DataFrame:
    """Write the fact partitioned by year and month of play, and read it back.

    Up to ``MONTHS_PER_TASK`` months are written by the tasks that read the fact,
    each with a file for every month that it holds. With more, that would be many
    small files, and a month's rows are first brought to ``files_per_month`` tasks by
    their IDs. So the busiest month is never one task's. A rerun replaces the months that it
    writes. If ``path`` holds a month that ``fact`` lacks, nothing is written
    and a ``ValueError`` names it, because old rows would stay in the export.
    """
    spark = fact.sparkSession
    out = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    months = {tuple(r) for r in out.select("year", "month").distinct().collect()}
    try:
        stored = spark.read.parquet(path).select("year", "month").distinct()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        stale = {tuple(r) for r in stored.collect()} - months
        if stale:
            raise ValueError(f"{path} holds months that the fact lacks: {sorted(stale)}")
    if len(months) > MONTHS_PER_TASK:
        out = out.repartition("year", "month", F.pmod(F.xxhash64("songplay_id"), F.lit(files_per_month)))
    (out.write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("year", "month").parquet(path))
    return spark.read.parquet(path)


def partitioned_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact written to a folder with one sub-folder per year and month, read back."""
    back = export_fact_by_month(build_songplays(spark, data_dir), scratch_path(spark, "songplays_by_month"))
    return back.select(*S.SONGPLAYS.columns, "year", "month")


def table_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of each star and staging table, in a fixed order per table."""
    wh = refreshed_warehouse(spark, data_dir)
    names = [t.name for t in S.ALL_TABLES]
    order = {t.name: t.columns for t in S.ALL_TABLES}
    return reports.readable_previews(spark, names, wh.table, 5, order)


# A sample analysis batch over the star, run by ``user_sql_batch``.
SAMPLE_ANALYSIS = (
    "SELECT level, count(*) AS plays FROM songplays GROUP BY level ORDER BY level",
    "SELECT s.year, count(*) AS plays FROM songplays p JOIN (SELECT DISTINCT song_id, year FROM songs) s "
    "ON p.song_id = s.song_id GROUP BY s.year ORDER BY s.year",
    "SELECT weekday, count(*) AS plays FROM songplays p JOIN time t ON p.start_time = t.start_time "
    "GROUP BY weekday ORDER BY weekday",
)


def user_sql_batch(spark: SparkSession, data_dir: str, queries: tuple[str, ...] = SAMPLE_ANALYSIS) -> DataFrame:
    """Run user SQL over the refreshed warehouse, in order, returning every row."""
    wh = refreshed_warehouse(spark, data_dir)
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(wh.database)
    try:
        return reports.query_rows(spark, list(queries))
    finally:
        spark.catalog.setCurrentDatabase(before)


def bucketed_sorted_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored layout of each table: bucket and sort columns, bucket count, files."""
    wh = refreshed_warehouse(spark, data_dir)
    return wh.layout()


__all__ = ["LoadError"]
