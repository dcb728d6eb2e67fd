"""Write rules of the star tables and the typing check of staging."""

from __future__ import annotations

import pytest

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame, log_row
from playmart.operators import constraints, staging, star
from playmart.plans.warehouse import LoadError, Warehouse
from playmart.session import unique_name


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, unique_name("rules"), buckets=2)
    w.reset()
    return w


def test_song_without_title_fails_the_songs_write(spark, wh):
    catalog = catalog_frame(spark, GOLDEN_CATALOG + [(1, "AR9", None, None, None, "X", "SO9", None, 10.0, 1)])
    with pytest.raises(Exception, match="NOT NULL"):
        wh.build_songs(catalog=staging.typed_songs(catalog))


def test_long_artist_name_fails(spark, wh):
    catalog = catalog_frame(spark, [(1, "AR9", None, None, None, "n" * 501, "SO9", "T", 10.0, 1)])
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        wh.build_artists(catalog=staging.typed_songs(catalog))


def test_two_letter_gender_fails(spark, wh):
    events = log_frame(spark, [log_row("Home", None, None, "5", "free", 1, 1000, gender="XY")])
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        wh.build_users(events=staging.typed_events(events))


def test_untypable_user_id_refuses_staging(spark, wh):
    events = log_frame(spark, GOLDEN_LOG + [log_row("Home", None, None, "abc", "free", 1, 1000)])
    with pytest.raises(LoadError):
        wh.stage_events(events)
    assert wh.table("events_staging").count() == 0
    errors = wh.table("load_errors").collect()
    assert [(e.column_name, e.raw_value) for e in errors] == [("userId", "abc")]


def test_violation_counts(spark):
    catalog = staging.typed_songs(catalog_frame(spark, GOLDEN_CATALOG + [
        (1, "AR9", None, None, None, None, "SO9", None, None, 1),
        (1, "AR8", None, None, None, "é" * 500, "SO8", "T", 1.0, 1),
    ]))
    events = staging.typed_events(log_frame(spark, GOLDEN_LOG + [
        log_row("Home", None, None, "5", "free", 1, 1000, gender="XY")]))
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in constraints.violations({
        "songplays": star.songplay_rows(events, catalog), "songs": star.songs(catalog),
        "artists": star.artists(catalog), "users": star.users(events)}).collect()}
    assert got == {
        ("songplays", "start_time", "not_null"): 0, ("songs", "title", "not_null"): 1,
        ("songs", "duration", "not_null"): 1, ("artists", "name", "not_null"): 1,
        ("artists", "name", "max_length"): 0, ("users", "gender", "max_length"): 1,
    }
