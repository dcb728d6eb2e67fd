"""Checks of the star's write rules and of a built star's integrity.

``violations`` counts, before anything is written, the candidate rows that a
table's ``NOT NULL`` or ``VARCHAR(n)`` rule would refuse. ``integrity_checks``
verifies a stored star: dense unique fact IDs, every fact key present in its
dimension, and time rows matching the fact's start times. Each check is one
aggregate; key lookups are anti-joins of the distinct keys of both sides, so a
hot key is one row by the time it is moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart import schemas as S


def _rules() -> list[tuple[str, str, str, int | None]]:
    """(table, column, rule, limit) for every write rule of the star tables."""
    rules = []
    for spec in S.STAR_TABLES:
        for col in spec.not_null:
            rules.append((spec.name, col, "not_null", None))
        for col, limit in spec.length_limits.items():
            rules.append((spec.name, col, "max_length", limit))
    return rules


def broken_rules(table: str) -> Column:
    """The write rules that a row of ``table`` breaks, as texts like ``name not_null``."""
    broken = [F.when(_breaks(col, rule, limit), f"{col} {rule}") for name, col, rule, limit in _rules() if name == table]
    return F.array_compact(F.array(*broken)).cast("array<string>")


def _breaks(col: str, rule: str, limit: int | None) -> Column:
    return F.col(col).isNull() if rule == "not_null" else F.char_length(col) > F.lit(limit)


def violations(candidates: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, rule, violations), one row per rule, zeros included."""
    parts = []
    for table, col, rule, limit in _rules():
        df = candidates[table]
        parts.append(df.agg(F.count(F.when(_breaks(col, rule, limit), 1)).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
            "violations",
        ))
    return reduce(DataFrame.unionByName, parts)


def _check(name: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint"))


def _missing_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose key the dimension lacks, counted per key before they are moved.

    The key is packed into a struct: grouping a bucketed table by its plain key
    gives each bucket to one task, and with it all rows of a hot song.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    counts = fact.where(F.col(key).isNotNull()).groupBy(F.struct(key).alias("packed")).agg(F.count(F.lit(1)).alias("rows"))
    # An anti-join would be pushed below the count.
    missing = counts.select(f"packed.{key}", "rows").join(keys.withColumn("known", F.lit(True)), key, "left").where("known IS NULL")
    return missing.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("failures"))


def integrity_checks(fact: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame,
                     time: DataFrame) -> DataFrame:
    """(check_name, failures) for the five checks of a built star."""
    n = fact.count()
    dense = fact.agg(
        (F.count(F.when((F.col("songplay_id") < 0) | (F.col("songplay_id") >= F.lit(n)), 1))
         + F.lit(n) - F.count_distinct("songplay_id")).alias("failures"))
    fact_times = fact.select("start_time").distinct()
    time_times = time.select("start_time")
    extra_time = time_times.join(fact_times, "start_time", "left_anti")
    missing_time = fact_times.join(time_times.distinct(), "start_time", "left_anti")
    time_check = extra_time.unionAll(missing_time).agg(F.count(F.lit(1)).alias("failures"))
    return reduce(DataFrame.unionByName, [
        _check("ids_dense", dense),
        _check("user_in_users", _missing_keys(fact, users, "user_id")),
        _check("song_in_songs", _missing_keys(fact, songs, "song_id")),
        _check("artist_in_artists", _missing_keys(fact, artists, "artist_id")),
        _check("time_matches_fact", time_check),
    ])
