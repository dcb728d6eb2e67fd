"""Reports keep what a table holds, and iterative results are complete or an error."""

from __future__ import annotations

import json

import pytest

from playmart.operators import models, quality
from playmart.plans import reports


def test_previews_keep_nulls_and_take_a_count_per_table(spark):
    tables = {"a": spark.createDataFrame([(1, None), (2, "x")], "i int, s string"), "b": spark.range(9).toDF("i")}
    rows = reports.previews_as_rows(tables, {"a": 1, "b": 3}, {"a": ["i"], "b": ["i"]}).collect()
    assert [json.loads(r.row_json) for r in rows if r.table_name == "a"] == [{"i": 1, "s": None}]
    assert [r.row_no for r in rows if r.table_name == "b"] == [1, 2, 3]


def test_user_queries_keep_order_nulls_and_repeated_names(spark):
    rows = reports.query_rows(spark, ["SELECT id, id, null AS n FROM range(300) ORDER BY id DESC"]).orderBy("row_order").collect()
    assert [json.loads(r.row_json)["id"] for r in rows] == list(range(299, -1, -1))
    assert json.loads(rows[0].row_json) == {"id": 299, "id_2": 299, "n": None}


def test_a_user_who_played_nearly_all_songs_gets_the_others(spark):
    # Made-up plays: user 1 has played all but ten of 150 songs, user 2 only three.
    plays = [(1, f"S{i:03}") for i in range(140)] + [(2, "S000"), (2, "S001"), (2, "S149")] + [(3, f"S{i:03}") for i in range(130, 150)]
    fact = spark.createDataFrame(plays, "user_id int, song_id string")
    got = models.song_recommendations(fact, k=10).where("user_id = 1").collect()
    assert sorted(r.song_id for r in got) == [f"S{i:03}" for i in range(140, 150)]


def test_previews_go_on_after_a_table_that_cannot_be_read(spark):
    tables = {"good": spark.range(2).toDF("i"), "failing": spark.range(1).selectExpr("raise_error('broken file') AS i")}
    open_table = lambda name: tables[name] if name in tables else spark.table(name)
    rows = reports.readable_previews(spark, ["absent", "failing", "good"], open_table, order_by={"good": ["i"]}).collect()
    assert [(r.table_name, r.row_no) for r in rows] == [("absent", None), ("failing", None), ("good", 1), ("good", 2)]
    assert "absent" in rows[0].error and "broken file" in rows[1].error and rows[2].error is None


def test_copies_are_counted_without_moving_whole_rows(spark):
    # Made-up rows: the second repeats the first, as -0.0 is 0.0; the others differ in NULL, blank text or where a value ends.
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("ab", None, 0.0), (None, "ab", 0.0), ("a", "b", None)]
    events = spark.createDataFrame([(*r, 0) for r in rows], "userAgent string, location string, length double, ts long")
    report = quality.duplicate_events_report(events)
    assert [tuple(r)[1:] for r in report.collect()] == [(6, 5, 1)]
    moved = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("userAgent" in line for line in moved)
