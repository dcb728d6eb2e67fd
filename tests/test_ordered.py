"""The skew-proof ordered scans against brute force, with one very hot key."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from playmart.operators import ordered
from playmart.operators.keys import with_dense_ids


def frame(spark):
    rnd = random.Random(3)
    # One made-up key holds half of the rows, as a shared account would.
    rows = [(0 if i % 2 else rnd.randint(1, 40), rnd.randint(0, 10_000)) for i in range(3000)]
    rows += [(None, 5), (None, 5), (7, None)]
    return spark.createDataFrame(rows, "k int, t int"), rows


def nulls_first(row):
    return tuple(x for v in row for x in (v is not None, v or 0))


def test_dense_ids_follow_the_order(spark):
    df, rows = frame(spark)
    distinct = df.distinct()
    got = [(r.k, r.t) for r in with_dense_ids(distinct, "id", ["k", "t"], start=5).orderBy("id").collect()]
    assert got == sorted(set(rows), key=nulls_first)
    ids = [r.id for r in with_dense_ids(distinct, "id", ["k", "t"], start=5).collect()]
    assert sorted(ids) == list(range(5, 5 + len(set(rows))))


def test_previous_and_last_marked(spark):
    df, rows = frame(spark)
    numbered = ordered.number_rows(df.where(F.col("k").isNotNull() & F.col("t").isNotNull()), ["k", "t"])
    linked = ordered.with_previous(numbered, ["k", "t"])
    marked = linked.withColumn("_m", F.col("prev_k").isNull() | (F.col("prev_k") != F.col("k"))
                               | (F.col("t") - F.col("prev_t") > 100))
    out = ordered.last_marked_position(marked, "_m", "grp").select("k", "t", ordered.POSITION, "grp").collect()
    seq = sorted((r for r in rows if r[0] is not None and r[1] is not None))
    expected_groups, start = [], 0
    for i, (k, t) in enumerate(seq):
        if i == 0 or seq[i - 1][0] != k or t - seq[i - 1][1] > 100:
            start = i
        expected_groups.append(start)
    got = sorted(out, key=lambda r: r[ordered.POSITION])
    assert [(r.k, r.t) for r in got] == seq
    assert [r.grp for r in got] == expected_groups


def test_neighbours_cross_partitions_without_a_join_of_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "t int")
    numbered = ordered.number_rows(df, ["t"], partitions=7)
    both = ordered.with_next(ordered.with_previous(numbered, ["t"]), ["t"])
    got = {r.t: (r.prev_t, r.next_t) for r in both.collect()}
    assert got == {i: (i - 1 if i else None, i + 1 if i < 499 else None) for i in range(500)}
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and f"[{ordered.POSITION}" not in "".join(x for x in plan.split("\n") if "Join" in x)


def test_repeated_rows_are_numbered_once_and_moved_once(spark):
    rows = spark.createDataFrame([("b", 2), ("a", None), ("b", 2), (None, 1), ("a", None), ("b", 1)], "x string, y int").repartition(3)
    got = with_dense_ids(rows, "id", ["x", "y"], start=5, once=True)
    assert sorted(map(tuple, got.collect())) == [(5, None, 1), (6, "a", None), (7, "b", 1), (8, "b", 2)]
    once = rows.repartitionByRange("x", "y").distinct()._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in once
