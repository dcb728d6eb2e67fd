"""Arriving log files reach ``events_staging`` exactly once, also when a batch is stored again."""

from __future__ import annotations

import json

from playmart import schemas as S
from playmart.session import unique_name
from playmart.sources.json_load import by_name_paths
from playmart.streaming import log_files


def lines(spark, rows):
    return spark.createDataFrame(rows, log_files.LINES_SCHEMA)


def test_a_replayed_batch_is_stored_once(spark):
    database = unique_name("stream")
    log_files.create_tables(spark, database)
    write = log_files.batch_writer(by_name_paths(S.LOG_COLUMNS), database)
    # The second line is deliberately cut short.
    first = lines(spark, [("a", 1, json.dumps({"ts": 1, "userId": "7"})), ("a", 2, '{"ts": 2'), ("a", 3, " ")])
    write(first, 0)
    write(first, 0)
    write(lines(spark, [("b", 1, json.dumps({"ts": 3}))]), 1)
    assert sorted((r.file_path, r.ts, r.userId) for r in log_files.staged(spark, database).collect()) == [("a", 1, 7), ("b", 3, None)]
    assert [(r.line_no, r.raw_record) for r in spark.table(f"{database}.events_quarantine").collect()] == [(2, '{"ts": 2')]
