"""Star tables fed by streams equal the batch builds, whatever arrives first."""

from __future__ import annotations

import json

import pytest

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame
from helpers import rows_of
from playmart import schemas as S
from playmart.operators import staging, star
from playmart.session import unique_name
from playmart.streaming import events as ev
from playmart.streaming import star_tables


def catalog_files(spark, songs, name):
    """Made-up catalog files of ``songs``, and one that is deliberately cut short."""
    rows = [(f"{name}/{i}.json", json.dumps(dict(zip(S.SONG_COLUMNS, song, strict=True)))) for i, song in enumerate(songs)]
    return spark.createDataFrame([*rows, (f"{name}/bad.json", '{"song_id": "SO1"')], star_tables.FILES_SCHEMA)


@pytest.mark.parametrize("songs_first", [True, False])
def test_plays_and_songs_meet_in_any_order(spark, tmp_path, songs_first):
    log, files, database = str(tmp_path / "log"), str(tmp_path / "files"), unique_name("star_stream")
    half, nameless = len(GOLDEN_CATALOG) // 2, (1, "AR9", None, None, None, None, "SO9", None, 5.0, 2001)
    events = log_frame(spark, GOLDEN_LOG)
    events = events.select(*[events[c] if c in events.columns else None for c in ev.EVENT_COLUMNS])
    deliveries = [
        lambda: catalog_files(spark, GOLDEN_CATALOG[:half], "a").write.mode("append").parquet(files),
        lambda: events.limit(5).write.mode("append").parquet(log),
        lambda: events.write.mode("append").parquet(log),
        lambda: catalog_files(spark, [*GOLDEN_CATALOG, nameless], "b").write.mode("append").parquet(files),
    ]
    for path in (log, files):
        (tmp_path / path).mkdir()
    seen = {}
    for deliver in deliveries if songs_first else deliveries[::-1]:
        deliver()
        ev.await_all(star_tables.start(ev.read_landing(spark, log), star_tables.read_catalog_landing(spark, files), database, str(tmp_path / "state"), spread=2))
        ids = {r.songplay_id: tuple(r)[1:] for r in star_tables.stored(spark, database, "songplays").collect()}
        assert sorted(ids) == list(range(len(ids))) and seen.items() <= ids.items()
        seen = ids

    typed, catalog = staging.typed_events(events), staging.typed_songs(catalog_frame(spark, GOLDEN_CATALOG))
    expected = star.songplay_rows(typed, catalog)
    assert sorted(seen.values(), key=repr) == sorted(map(tuple, expected.collect()), key=repr) and seen
    for name, rows in {"users": star.users(typed), "songs": star.songs(catalog), "artists": star.artists(catalog), "time": star.time(expected)}.items():
        assert rows_of(star_tables.stored(spark, database, name)) == rows_of(rows)
    assert spark.table(f"{database}.songs_quarantine").count() == 2
    refused = star_tables.refused(spark, database)
    assert sorted((r.table_name, *r.rules) for r in refused.collect()) == [("artists", "name not_null"), ("songs", "title not_null")]


def test_a_replayed_batch_gives_the_same_rows_and_ids(spark):
    database = unique_name("star_replay")
    star_tables.create_tables(spark, database)
    writer = star_tables.BatchWriter(database)
    rows = star.songplay_rows(staging.typed_events(log_frame(spark, GOLDEN_LOG)), staging.typed_songs(catalog_frame(spark, GOLDEN_CATALOG)))
    first, second = rows.where("song_id = 'SO1'"), rows.where("NOT (song_id <=> 'SO1')")
    writer.facts(first, 0)
    writer.facts(second, 1)
    before = rows_of(star_tables.stored(spark, database, "songplays"))
    writer.facts(second.repartition(3), 1)
    assert rows_of(star_tables.stored(spark, database, "songplays")) == before and len(before) == rows.count()


def test_waiting_plays_and_songs_are_stored_and_not_held_by_executors(spark, tmp_path):
    log, files, database = str(tmp_path / "log"), str(tmp_path / "files"), unique_name("star_waiting")
    events = log_frame(spark, GOLDEN_LOG)
    events = events.select(*[events[c] if c in events.columns else None for c in ev.EVENT_COLUMNS])
    counts = []
    for _ in range(2):  # the second time, every event and file comes again
        events.write.mode("append").parquet(log)
        catalog_files(spark, GOLDEN_CATALOG, "a").write.mode("append").parquet(files)
        ev.await_all(star_tables.start(ev.read_landing(spark, log), star_tables.read_catalog_landing(spark, files), database, str(tmp_path / "state")))
        counts.append(star_tables.stored(spark, database, "songplays").count())
    assert counts[0] == counts[1] > 0
    assert not list((tmp_path / "state").glob("*/state/*/*"))
