"""Plan checks: pushdown, pruning, no Python evaluation, co-located joins."""

from __future__ import annotations

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame
from playmart.operators import activity, constraints, plays, staging, star
from playmart.plans.warehouse import Warehouse
from playmart.session import unique_name
from playmart.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_scan_pushes_the_page_filter_and_prunes_columns(spark, sf0001):
    events = staging.typed_events(tables.listen_events(spark, sf0001))
    catalog = staging.typed_songs(tables.song_catalog(spark, sf0001))
    plan = plan_of(star.songplay_rows(events, catalog))
    assert "EqualTo(page,NextSong)" in plan
    scan = [line for line in plan.splitlines() if "listen_events" in line and "ReadSchema" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("auth", "firstName", "registration", "method", "status", "itemInSession"):
        assert unused not in read_schema


def test_core_builds_run_no_python(spark, sf0001):
    events = staging.typed_events(tables.listen_events(spark, sf0001))
    catalog = staging.typed_songs(tables.song_catalog(spark, sf0001))
    for df in (star.songplay_rows(events, catalog), star.users(events), star.songs(catalog),
               plays.top_songs(star.songplay_rows(events, catalog)),
               activity.daily_active_users(tables.listen_events(spark, sf0001))):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_is_not_a_full_sort(spark, sf0001):
    events = staging.typed_events(tables.listen_events(spark, sf0001))
    catalog = staging.typed_songs(tables.song_catalog(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_of(plays.top_songs(star.songplay_rows(events, catalog)))


def test_bucketed_fact_to_song_join_needs_no_shuffle(spark):
    wh = Warehouse(spark, unique_name("plans"), buckets=4)
    wh.full_refresh(log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG))
    joined = wh.table("songplays").join(wh.table("songs"), "song_id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_integrity_checks_read_no_bucket_in_one_task(spark):
    wh = Warehouse(spark, unique_name("plans"), buckets=4)
    wh.full_refresh(log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG))
    checks = constraints.integrity_checks(*map(wh.table, ("songplays", "users", "songs", "artists", "time")))
    scans = [line for line in plan_of(checks).splitlines() if "FileScan" in line and "songplays" in line]
    assert scans and not any("SelectedBucketsCount" in line for line in scans)
    assert {r.failures for r in checks.collect()} == {0}
