"""Strict and quarantining loads of raw JSON records.

The records below are made up for the tests; some are deliberately broken.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import schemas as S
from playmart.functions import typing
from playmart.plans.warehouse import LoadError, Warehouse
from playmart.session import unique_name
from playmart.sources import json_load

PATHS = [f"$['{c}']" for c in S.LOG_COLUMNS]


def lines_frame(spark, lines):
    rows = [("log_data/t.json", i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def mapping_frame(spark, paths=PATHS):
    return spark.createDataFrame(list(enumerate(paths, start=1)), "position int, path string")


def errors_of(spark, lines):
    parsed = json_load.parse_log_lines(lines_frame(spark, lines), PATHS)
    return sorted((r.line_no, r.column_name, r.raw_value) for r in json_load.record_errors(
        parsed, ["file_path", "line_no"]).collect())


def test_malformed_records_give_one_error_each(spark):
    bad = ['{bad', '{"ts":1}{"ts":2}', '[{"ts":1}]', '5', 'null', '{"ts": 1', '{"a":1},{"b":2}',
           '{"ts":1}] {"ts":2}', '{"ts":1}]{', '{"ts":1}, 5] {}']
    assert errors_of(spark, bad) == [(i, None, None) for i in range(1, len(bad) + 1)]


def test_blank_lines_and_unknown_keys_are_ignored(spark):
    assert errors_of(spark, ["", "   \t", '{"appVersion": "1.0", "ts": 5}']) == []


def test_value_typing(spark):
    lines = ['{"userId": "abc"}', '{"userId": 3000000000}', '{"userId": 1.5}', '{"userId": " 42 "}',
             '{"userId": ""}', '{"itemInSession": "7.0"}', '{"itemInSession": "n/a"}', '{"registration": 1.5E12}']
    assert errors_of(spark, lines) == [
        (1, "userId", "abc"), (2, "userId", "3000000000"), (3, "userId", "1.5"), (7, "itemInSession", "n/a")]
    parsed = json_load.parse_log_lines(lines_frame(spark, lines), PATHS)
    good = {r.line_no: r for r in json_load.good_records(parsed, S.LOG_COLUMNS, ["line_no"]).collect()}
    assert good[4].userId == 42 and good[5].userId is None
    assert good[6].itemInSession == 7
    assert good[8].registration == 1_500_000_000_000


def test_strings_take_json_text_of_other_values(spark):
    parsed = json_load.parse_log_lines(lines_frame(spark, ['{"artist": 12, "song": {"a": [1]}, "page": null}']),
                                       PATHS)
    row = json_load.good_records(parsed, S.LOG_COLUMNS, ["line_no"]).first()
    assert (row.artist, row.song, row.page) == ("12", '{"a":[1]}', None)


def test_mapping_with_wrong_path_count_is_refused(spark):
    wh = Warehouse(spark, unique_name("ingest"))
    wh.reset()
    with pytest.raises(json_load.MappingError):
        wh.load_log_json(lines_frame(spark, ['{"ts": 1}']), mapping_frame(spark, PATHS[:17]))


def test_strict_load_refuses_and_records(spark):
    wh = Warehouse(spark, unique_name("ingest"))
    wh.reset()
    with pytest.raises(LoadError) as failure:
        wh.load_log_json(lines_frame(spark, ['{"ts": 1}', '{bad']), mapping_frame(spark))
    assert wh.table("events_staging").count() == 0
    assert wh.errors_of("events_staging", failure.value.load_time).count() == 1


def test_quarantine_load_keeps_good_lines(spark):
    wh = Warehouse(spark, unique_name("ingest"))
    wh.reset()
    lines = ['{"ts": 1, "userId": "7"}', '{bad', '', '{"ts": 2, "userId": "x"}', '{"ts": 3}']
    report = wh.load_log_json(lines_frame(spark, lines), mapping_frame(spark), strict=False)
    assert sorted(r.line_no for r in report.good().collect()) == [1, 5]
    assert wh.table("events_staging").count() == 2
    assert sorted(r.line_no for r in wh.table("events_quarantine").collect()) == [2, 4]


def test_song_files_by_name(spark):
    files = spark.createDataFrame([
        ("a.json", '{"song_id": "S1", "title": "T", "duration": "218.93", "year": "1999", "track_id": "x"}'),
        ("b.json", '{\n  "song_id": "S2",\n  "duration": -0.5\n}'),
        ("c.json", "  "),
        ("d.json", '[{"song_id": "S3"}]'),
        ("e.json", '{"song_id": "S4", "year": 1999.5}'),
    ], "file_path string, content string")
    parsed = json_load.parse_song_files(files)
    errors = sorted((r.file_path, r.column_name) for r in json_load.record_errors(parsed, ["file_path"]).collect())
    assert errors == [("d.json", None), ("e.json", "year")]
    good = {r.file_path: r for r in json_load.good_records(parsed, S.SONG_COLUMNS, ["file_path"]).collect()}
    assert sorted(good) == ["a.json", "b.json"]
    assert int(good["a.json"].duration) == 218 and good["a.json"].year == 1999
    assert int(good["b.json"].duration) == 0 and good["b.json"].title is None


def test_numbers_are_decimal_and_whole_to_the_last_digit(spark):
    lines = ['{"length": "12d"}', '{"length": "0x1p3"}', '{"length": "NaN"}', '{"userId": "5.0000000000000000001"}',
             '{"length": " -1.5e2 "}', '{"userId": "5.000"}']
    assert errors_of(spark, lines) == [
        (1, "length", "12d"), (2, "length", "0x1p3"), (3, "length", "NaN"), (4, "userId", "5.0000000000000000001")]


def test_catalog_files_follow_the_same_rules(spark):
    files = spark.createDataFrame(
        [("a.json", '{"year":1}] {"year":2}'), ("b.json", '{"duration":"12d"}')], "file_path string, content string")
    errors = json_load.record_errors(json_load.parse_song_files(files), ["file_path"]).collect()
    assert sorted((r.file_path, r.column_name) for r in errors) == [("a.json", None), ("b.json", "duration")]


def test_fractions_written_with_an_exponent_are_no_whole_numbers(spark):
    texts = {"1e-19": None, "5.0000000000000000001e0": None, "15e-1": None, "1.5E12": 1500000000000, "120e-1": 12, "0.00e-5": 0, "-2.50e+1": -25, "7.0": 7, "7.5": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    value, failed = typing.whole_number(F.col("t"), "bigint")
    assert {r.t: (r.v, r.f) for r in rows.select("t", value.alias("v"), failed.alias("f")).collect()} == {t: (v, v is None) for t, v in texts.items()}
