"""Nested folders of JSON files load into staging and the star; what cannot be loaded is kept."""

from __future__ import annotations

import json

import pytest

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG
from playmart import schemas as S
from playmart.jobs.warehouse import new_warehouse
from playmart.operators import star
from playmart.plans.warehouse import LoadError
from playmart.sources import json_folders


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_a_warehouse_loads_from_nested_folders(spark, tmp_path):
    log = [{c: row[c] for c in S.LOG_COLUMNS} for row in GOLDEN_LOG]
    write(tmp_path / "logs/2018/11/a.json", "\n".join(json.dumps(r) for r in log[:4]) + "\r\n\n")
    # The last line is deliberately cut short.
    write(tmp_path / "logs/2018/b.json", "\n".join(json.dumps(r) for r in log[4:]) + '\n{"ts": 1')
    songs = [dict(zip(S.SONG_COLUMNS, row)) for row in GOLDEN_CATALOG]
    write(tmp_path / "lines/x/all.json", "\n".join(json.dumps(s) for s in songs[:3]))
    for i, song in enumerate(songs[3:]):
        write(tmp_path / f"files/A/B{i}/{i}.json", json.dumps(song, indent=2))
    nameless = songs[0] | {"artist_id": "AR9", "artist_name": None, "song_id": "SO9", "title": None}
    write(tmp_path / "files/A/nameless.json", json.dumps(nameless, indent=2))
    write(tmp_path / "paths.json", json.dumps({"jsonpaths": [f"$['{c}']" for c in S.LOG_COLUMNS]}, indent=1))

    wh = new_warehouse(spark)
    wh.load_folders(*[str(tmp_path / name) for name in ("logs", "paths.json", "lines", "files")])

    assert wh.table("events_staging").count() == len(log)
    assert wh.table("songs_staging").count() == len(songs) + 1
    bad = wh.table("events_quarantine").collect()
    assert [(r.raw_record, r.line_no, r.file_path.endswith("logs/2018/b.json")) for r in bad] == [('{"ts": 1', len(log) - 3, True)]
    refused = {(r.table_name, tuple(r.rules)): json.loads(r.row_json) for r in wh.table("star_quarantine").collect()}
    assert set(refused) == {("songs", ("title not_null",)), ("artists", ("name not_null",))}
    assert refused["songs", ("title not_null",)]["song_id"] == "SO9"
    fact = wh.table("songplays")
    expected = star.songplays(wh.table("events_staging"), wh.table("songs_staging"))
    assert sorted(map(str, fact.collect())) == sorted(map(str, expected.collect())) and fact.count() == 5
    assert wh.table("time").count() == fact.select("start_time").distinct().count()


def test_errors_name_the_line_of_a_file_read_in_many_blocks(spark, tmp_path):
    # Every hundredth line is deliberately no JSON object; others hold a lone carriage return.
    for name, size in (("a", 3000), ("sub/b", 777)):
        lines = [f"bad {i}" if i % 100 == 0 else "\r" if i % 7 == 1 else json.dumps({"ts": 1, "song": "s" * (i % 90)}) for i in range(1, size + 1)]
        write(tmp_path / f"logs/{name}.json", "\n".join(lines))
    write(tmp_path / "paths.json", json.dumps({"jsonpaths": [f"$['{c}']" for c in S.LOG_COLUMNS]}))
    wh = new_warehouse(spark)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000b")
    try:
        lines = json_folders.log_records(spark, str(tmp_path / "logs"))
        assert lines.select("block_start").distinct().count() > 10
        with pytest.raises(LoadError) as failure:
            wh.load_log_json(lines, json_folders.mapping_file(spark, str(tmp_path / "paths.json")))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    errors = wh.errors_of("events_staging", failure.value.load_time).collect()
    assert {(r.raw_record, r.line_no) for r in errors} == {(f"bad {i}", i) for i in range(100, 3001, 100)}
    assert len(errors) == 37 and wh.table("events_staging").count() == 0
