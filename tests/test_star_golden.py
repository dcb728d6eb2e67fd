"""The whole load on hand-written rows: staging, the five star tables, reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame
from playmart import schemas as S
from playmart.plans.warehouse import Warehouse
from playmart.session import unique_name


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def golden(spark):
    wh = Warehouse(spark, unique_name("golden"), buckets=4)
    wh.full_refresh(log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG))
    return wh


def test_songplays(golden):
    got = [tuple(r) for r in golden.table("songplays").orderBy("songplay_id").select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id").collect()]
    assert got == [
        (0, ts("2018-11-04 00:00:00"), 1, "free", "SO1", "AR1", 10),
        (1, ts("2018-11-05 23:59:59"), 1, "paid", "SO2", "AR1", 11),
        (2, ts("2018-11-05 23:59:59"), 1, "paid", "SO3", "AR1", 11),
        (3, ts("2018-12-31 12:00:00"), 2, "free", None, "AR2", 20),
        (4, ts("2021-01-01 08:30:00"), None, "free", "SO4", None, 30),
    ]


def test_time(golden):
    got = [tuple(r) for r in golden.table("time").orderBy("start_time").collect()]
    assert got == [
        (ts("2018-11-04 00:00:00"), 0, 4, 44, 11, 2018, 0),
        (ts("2018-11-05 23:59:59"), 23, 5, 45, 11, 2018, 1),
        (ts("2018-12-31 12:00:00"), 12, 31, 1, 12, 2018, 1),
        (ts("2021-01-01 08:30:00"), 8, 1, 53, 1, 2021, 5),
    ]


def test_dimensions(golden):
    users = sorted((r.user_id, r.level) for r in golden.table("users").collect())
    assert users == [(1, "free"), (1, "paid"), (2, "free"), (3, "free")]
    songs = sorted((r.song_id, int(r.duration)) for r in golden.table("songs").collect())
    assert songs == [("SO1", 218), ("SO2", 100), ("SO3", 99), ("SO4", 30)]
    artists = sorted((r.artist_id, r.location or "") for r in golden.table("artists").collect())
    assert artists == [("AR1", "Bergen"), ("AR1", "Oslo"), ("AR2", "")]


def test_counts_report(golden):
    counts = {r.table_name: r.row_count for r in golden.counts().collect()}
    assert counts == {"events_staging": 8, "songs_staging": 6, "songplays": 5, "users": 4, "songs": 4,
                      "artists": 3, "time": 4}


def test_rerun_without_reset_appends_everything(spark):
    wh = Warehouse(spark, unique_name("rerun"), buckets=4)
    wh.reset()
    events, catalog = log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG)
    wh.load(events, catalog)
    wh.load(events, catalog)
    counts = {r.table_name: r.row_count for r in wh.counts().collect()}
    assert counts == {"events_staging": 16, "songs_staging": 12, "songplays": 10, "users": 8, "songs": 8,
                      "artists": 6, "time": 8}
    ids = sorted(r.songplay_id for r in wh.table("songplays").collect())
    assert ids == list(range(10))
    first = {r.songplay_id: tuple(r)[1:] for r in wh.table("songplays").collect()}
    assert all(first[i] == first[i + 5] for i in range(5))


def test_resume_after_stop_matches_one_run(spark, golden):
    events, catalog = log_frame(spark, GOLDEN_LOG), catalog_frame(spark, GOLDEN_CATALOG)
    wh = Warehouse(spark, unique_name("resume"), buckets=4)
    run = wh.full_refresh(events, catalog, stop_after="songplays")
    # A half-written users table, as left by a write that stopped midway.
    wh.append("users", wh.spark.createDataFrame([(99, "X", "Y", "F", "free")], S.USERS.ddl.replace(
        "VARCHAR(1)", "STRING")))
    wh.full_refresh(events, catalog, run_id=run)
    for spec in S.ALL_TABLES:
        got = sorted(map(tuple, wh.table(spec.name).collect()), key=repr)
        want = sorted(map(tuple, golden.table(spec.name).collect()), key=repr)
        assert got == want, spec.name


def test_layout_is_bucketed_and_sorted(golden):
    layout = {r.table_name: r for r in golden.layout().collect()}
    for name in ("songs_staging", "songplays", "songs"):
        assert layout[name].num_buckets == 4
        assert "song_id" in layout[name].bucket_columns
    assert "songplay_id" in layout["songplays"].sort_columns
