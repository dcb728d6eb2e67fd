"""Typing of the decoded inputs into the two staging schemas.

The decoded activity log keeps ``userId`` as text and ``registration`` as a
floating-point number; the staging table wants an int and a bigint. The
catalog's ``duration`` becomes whole seconds. ``typing_failures`` lists every
value that cannot be typed so that a load can record and refuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import typing as ty
from playmart.schemas import EVENTS_STAGING, LOG_COLUMNS, SONG_COLUMNS, SONGS_STAGING


def _event_checks() -> dict[str, tuple[Column, Column, Column]]:
    """Per failing column: (typed value, failure flag, raw text)."""
    uid, uid_bad = ty.whole_number(F.col("userId").cast("string"), "int")
    reg_raw = F.col("registration")
    reg, reg_bad = ty.whole_double(reg_raw.cast("double"), "bigint")
    return {
        "userId": (uid, uid_bad, F.col("userId").cast("string")),
        "registration": (reg, reg_bad, reg_raw.cast("string")),
    }


def typed_events(events: DataFrame) -> DataFrame:
    """Decoded log rows in the staging schema; untypable values become NULL."""
    checks = _event_checks()
    cols = []
    for name in LOG_COLUMNS:
        if name in checks:
            cols.append(checks[name][0].alias(name))
        else:
            cols.append(F.col(name).cast(EVENTS_STAGING.type_of(name)).alias(name))
    return events.select(*cols)


def event_typing_failures(events: DataFrame) -> DataFrame:
    """One row per value of the decoded log that cannot be typed.

    Columns: file_path (the delivering file), column_name, raw_value, reason.
    Only the checked columns and the file name are read from the scan.
    """
    checks = _event_checks()
    failures = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value")))
        for name, (_, bad, raw) in checks.items()
    ]))
    file_col = F.col("source_file") if "source_file" in events.columns else F.lit(None).cast("string")
    return (
        events.select(file_col.alias("file_path"), F.explode(failures).alias("f"))
        .select(
            "file_path",
            F.col("f.column_name").alias("column_name"),
            F.col("f.raw_value").alias("raw_value"),
            F.concat(F.lit("cannot type value as "), F.col("f.column_name")).alias("reason"),
        )
    )


def typed_songs(catalog: DataFrame) -> DataFrame:
    """Decoded catalog rows in the staging schema; duration truncated to whole seconds."""
    cols = []
    for name in SONG_COLUMNS:
        if name == "duration":
            cols.append(ty.truncate_decimal(F.col("duration")).alias(name))
        else:
            cols.append(F.col(name).cast(SONGS_STAGING.type_of(name)).alias(name))
    return catalog.select(*cols)


# Reference SQL (DuckDB dialect) over the decoded inputs.
STAGE_EVENTS_SQL = r"""
SELECT * EXCLUDE (source_file, userId, registration),
  CAST(registration AS BIGINT) AS registration,
  TRY_CAST(NULLIF(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '') AS INTEGER) AS userId
FROM listen_events"""

STAGE_SONGS_SQL = r"""
SELECT * REPLACE (CAST(trunc(CAST(duration AS DECIMAL(38,18))) AS DECIMAL(18,0)) AS duration)
FROM song_catalog"""
