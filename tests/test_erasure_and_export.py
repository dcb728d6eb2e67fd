"""Erasing users, late plays, resets of filled tables, monthly exports and artist groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame
from helpers import rows_of
from playmart import schemas as S
from playmart.jobs import warehouse
from playmart.jobs.warehouse import export_fact_by_month, new_warehouse
from playmart.operators import activity, catalog, ordered, star


@pytest.fixture
def filled(spark):
    wh = new_warehouse(spark)
    wh.load(log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG))
    return wh


def test_erasing_a_user_leaves_all_other_rows(spark, filled):
    kept = rows_of(filled.table("songplays").where("user_id IS NULL OR user_id != 1"))
    ids = spark.createDataFrame([(1,), (1,), (None,), (99,)], "user_id int")
    report = {r.table_name: (r.rows_before, r.rows_removed, r.rows_after) for r in filled.erase_users(ids).collect()}
    assert set(report) == {t.name for t in S.ALL_TABLES}
    assert report["events_staging"] == (8, 3, 5) and report["songs"][1] == 0
    assert all(before == removed + after for before, removed, after in report.values())
    assert rows_of(filled.table("songplays")) == kept
    assert rows_of(filled.table("time")) == rows_of(star.time(filled.table("songplays")))
    assert {r.rows_removed for r in filled.erase_users(ids).collect()} == {0}
    assert not spark.catalog.listTables(filled.database, "*rewrite*")


def test_an_erasure_stopped_during_a_rewrite_loses_no_row(spark, filled, monkeypatch):
    kept = {name: rows_of(filled.table(name).where(f"NOT ({column} <=> 1)")) for name, column in (("songplays", "user_id"), ("users", "user_id"), ("events_staging", "userId"))}
    ids = spark.createDataFrame([(1,)], "user_id int")
    append = filled.append

    def stop(name, rows, overwrite=False):
        if overwrite and name == "songplays":
            append(name, rows.limit(0), overwrite=True)  # the table is emptied, then the run stops
            raise KeyboardInterrupt
        append(name, rows, overwrite)

    with monkeypatch.context() as stopped:
        stopped.setattr(filled, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            filled.erase_users(ids)
    assert filled.table("songplays").count() == 0
    filled.erase_users(ids)
    assert {name: rows_of(filled.table(name)) for name in kept} == kept
    assert not spark.catalog.listTables(filled.database, "*rewrite*")


def test_a_reset_empties_filled_tables(filled):
    filled.reset()
    assert {r.row_count for r in filled.counts().collect()} == {0}


def test_late_plays_continue_the_ids_and_add_only_new_times(spark, filled):
    n, times = filled.table("songplays").count(), filled.table("time").count()
    row = filled.table("songplays").where("songplay_id = 0").select(*star.FACT_COLUMNS)
    rows = spark.createDataFrame(row.collect(), row.schema)
    filled.append_late_plays(rows)
    assert filled.max_songplay_id() == n and filled.table("time").count() == times


def test_appended_logs_add_songs_staged_since_the_build(spark, filled):
    new = (1, "AR7", None, None, None, "Late", "SO7", "Dawn", 10.0, 2020)
    filled.stage_songs(catalog_frame(spark, [new]))
    before = filled.table("songs").count()
    filled.append_log(log_frame(spark, GOLDEN_LOG[:1]))
    assert filled.table("songs").count() == before + 1
    assert filled.table("artists").where("artist_id = 'AR7'").count() == 1


def test_an_export_is_replaced_or_refused(spark, filled, tmp_path):
    fact, path = filled.table("songplays"), str(tmp_path / "export")
    for _ in range(2):
        assert rows_of(export_fact_by_month(fact, path), fact.columns) == rows_of(fact)
    with pytest.raises(ValueError, match="months that the fact lacks"):
        export_fact_by_month(fact.where("month(start_time) = 11"), path)
    assert export_fact_by_month(fact, path).count() == fact.count()


def test_a_shared_duration_is_one_row_of_the_percentile_scan(spark, monkeypatch):
    values = spark.range(1000).selectExpr("CASE WHEN id < 500 THEN 0.0D ELSE CAST(id AS DOUBLE) END AS v")
    scanned = []
    number_rows = ordered.number_rows
    monkeypatch.setattr(ordered, "number_rows", lambda df, *rest: scanned.append(df.count()) or number_rows(df, *rest))
    got = activity.exact_percentiles(values, "v", {"p50": 50.0, "p51": 51.0, "p99": 99.0}).first()
    assert tuple(got) == (1000, 0.0, 509.0, 989.0) and scanned == [501]
    assert tuple(activity.exact_percentiles(values.limit(0), "v", {"p50": 50.0}).first()) == (0, None)


def test_artists_are_grouped_through_chains_of_names(spark):
    # Made-up names: A-B share one, B-C another in a different accent encoding; E has only blank names.
    names = [("D", "Solo"), ("C", "CAFÉ"), ("B", " Café "), ("B", "Nova"), ("A", "nova"), ("E", " "), ("F", None), (None, "Nova")]
    rows = spark.createDataFrame(names, "artist_id string, artist_name string")
    assert rows_of(catalog.artist_identity_groups(rows)) == [
        ("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1), ("F", "F", 1)]


def test_released_jobs_leave_no_database(spark, sf0001):
    job = warehouse.build_users(spark, sf0001)
    assert job.count() > 0
    warehouse.release(spark)
    assert not [d.name for d in spark.catalog.listDatabases("playmart_*")]


def test_a_hot_song_is_written_by_several_tasks(spark):
    wh = new_warehouse(spark)
    row = (1, "AR1", None, None, None, "Hot", "SO1", "Hit", 10.0, 2020)
    # Spark joins small partitions, which would hide how the rows are spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.stage_songs(catalog_frame(spark, [row]).crossJoin(spark.range(400)).withColumn("year", F.col("id").cast("int")))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = wh.table("songs_staging").groupBy(F.input_file_name()).count().count()
    assert wh.table("songs_staging").count() == 400 and 1 < files <= 8


def test_an_erasure_filters_tables_where_their_rows_lie(spark, filled, monkeypatch):
    append, plans = filled.append, {}

    def look(name, rows, overwrite=False):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        append(name, rows, overwrite)

    monkeypatch.setattr(filled, "append", look)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        filled.erase_users(spark.createDataFrame([(1,)], "user_id int"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for name in ("events_staging", "songplays"):
        assert "BroadcastHashJoin" in plans[name] and "Exchange hashpartitioning" not in plans[name]


@pytest.mark.parametrize(("months", "files"), [(1, {10}), (13, set(range(1, 9)))])
def test_few_months_are_written_by_all_tasks_and_many_in_few_files(spark, tmp_path, months, files):
    day = F.date_add(F.lit("2020-01-15").cast("date"), (F.col("id") % months * 30).cast("int"))
    fact = spark.range(0, 130 * 10, 1, 10).select(F.col("id").alias("songplay_id"), day.cast("timestamp_ntz").alias("start_time"))
    # Spark joins small partitions, which would hide how the rows are spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = export_fact_by_month(fact, str(tmp_path / "export"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = back.select("year", "month", F.col("_metadata.file_path").alias("file")).distinct()
    written = found.groupBy("year", "month").agg(F.count("file").alias("files")).collect()
    assert back.count() == 1300 and len(written) == months
    assert {r.files for r in written} <= files
