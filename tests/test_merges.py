"""Stored tables that grow by merges end the same however the input is split."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import log_frame, log_row
from helpers import rows_of
from playmart.jobs.warehouse import new_merged_table
from playmart.operators import activity, ordered

# Made-up events: user 1 upgrades, returns and upgrades again; user 2 stays; user 3 comes late.
EVENTS = [
    log_row("Home", None, None, user, level, 1, ts, firstName=name)
    for user, level, ts, name in [
        ("1", "free", 1000, "Ann"), ("1", "paid", 2000, "Ann"), ("2", "free", 2500, "Bo"), ("1", "paid", 3000, "Anne"),
        ("1", "free", 4000, "Anne"), ("2", "free", 5000, None), ("3", "paid", 5500, "Cy"), ("1", "free", 6000, "Anne"), ("1", "paid", 7000, "Anne"),
    ]
]


@pytest.mark.parametrize("cuts", [[], [2], [1, 3, 4], [4, 7]])
def test_user_tables_do_not_depend_on_the_split(spark, cuts):
    bounds = [0, *cuts, len(EVENTS)]
    batches = [log_frame(spark, EVENTS[a:b]) for a, b in zip(bounds, bounds[1:])]
    users = new_merged_table(spark, "users", activity.LATEST_PROFILES_DDL)
    history = new_merged_table(spark, "history", activity.LEVEL_HISTORY_DDL)
    for batch in batches:
        users.merge(lambda stored: activity.merge_latest_profiles(stored, batch))
        history.merge(lambda stored: activity.merge_level_periods(stored, batch))
    whole = log_frame(spark, EVENTS)
    assert rows_of(history.read().drop("last_seen")) == rows_of(activity.level_periods(whole))
    assert rows_of(users.read()) == rows_of(activity.latest_profiles(whole))
    assert users.read().where("user_id = 2").first()["first_name"] is None


def test_level_history_refuses_older_events_and_keeps_its_rows(spark):
    history = new_merged_table(spark, "history", activity.LEVEL_HISTORY_DDL)
    history.merge(lambda stored: activity.merge_level_periods(stored, log_frame(spark, EVENTS[4:])))
    before = rows_of(history.read())
    with pytest.raises(Exception, match="older than the stored level history"):
        history.merge(lambda stored: activity.merge_level_periods(stored, log_frame(spark, EVENTS[:4])))
    assert rows_of(history.read()) == before


def day(n):
    return dt.date(2026, 9, n)


# Made-up deliveries: S1 changes, changes back and is sent twice; S2 has two versions in one batch; one record has no title.
RECORDS = [
    (day(1), "S1", "A", "AR1", 2000, 100.9, "Nova"), (day(1), "S2", "B", "AR1", None, 50.0, "Nova"), (day(1), "S2", "B", "AR1", 1999, 50.0, "Nova"),
    (day(2), "S1", "A", "AR1", 2000, 100.1, "Nova"), (day(3), "S1", "A", "AR2", 2000, 100.0, "Echo"), (day(3), "S3", None, "AR3", 0, 1.0, "Solo"),
    (day(4), "S1", "A", "AR1", 2000, 100.0, "Nova"), (day(4), None, "X", "AR4", 0, 1.0, "None"),
]
RECORD_SCHEMA = "batch_date date, song_id string, title string, artist_id string, year int, duration double, artist_name string"


def test_level_periods_move_only_what_they_need(spark, monkeypatch):
    number_rows, plans = ordered.number_rows, []

    def look(df, *rest, **named):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return number_rows(df, *rest, **named)

    monkeypatch.setattr(ordered, "number_rows", look)
    events = log_frame(spark, EVENTS)
    assert rows_of(activity.level_periods(events.union(events))) == rows_of(activity.level_periods(events))
    assert not any("Exchange" in plan for plan in plans[::2])
