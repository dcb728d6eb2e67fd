"""Strict JSON loading of raw log lines and raw catalog files.

Raw records are parsed on the executors with ``try_parse_json`` into Spark's
VARIANT type, and each staging column is pulled out with ``try_variant_get``:

- The activity log is loaded through a path mapping: the n-th JSON path feeds
  the n-th staging column. The catalog is loaded by field name.
- A record must be exactly one JSON object. ``try_parse_json`` alone accepts
  trailing content (``{"a":1}{"a":2}``), so the trimmed record must start with
  ``{``, end with ``}`` and, wrapped in ``[ ]`` with its own hash behind it,
  parse as an array of just these two; a record that closes the array itself
  leaves the hash outside.
  Anything else is one *malformed* error with no column.
- Values are typed by the rules of :mod:`playmart.functions.typing`; each value
  that cannot be typed is one error naming its column and raw text.

Both loaders return one DataFrame with the typed columns plus an ``errors``
array, so callers choose between a strict load (any error fails the load) and
a quarantining load (bad records are set aside).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import typing as ty
from playmart.schemas import EVENTS_STAGING, LOG_COLUMNS, SONG_COLUMNS, SONGS_STAGING


class MappingError(ValueError):
    """The log's path mapping does not give exactly one path per staging column."""


def read_path_mapping(mapping: DataFrame) -> list[str]:
    """The mapping's paths in column order, checked against the 18 log columns.

    The mapping is configuration, a handful of rows; more rows than columns
    are refused without collecting the rest.
    """
    rows = mapping.select("position", "path").orderBy("position").limit(len(LOG_COLUMNS) + 1).collect()
    if len(rows) != len(LOG_COLUMNS):
        raise MappingError(f"the path mapping has {len(rows)} paths for {len(LOG_COLUMNS)} columns")
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(LOG_COLUMNS) + 1)):
        raise MappingError(f"the path mapping's positions are not 1..{len(LOG_COLUMNS)}: {positions}")
    return [r["path"] for r in rows]


def by_name_paths(columns: tuple[str, ...]) -> list[str]:
    """JSON paths that read each column from the key of the same name."""
    return [f"$['{c}']" for c in columns]


def parse_record(text: Column) -> tuple[Column, Column, Column]:
    """(blank, well_formed, variant) of one raw record."""
    trimmed = ty.strip_ws(text)
    blank = trimmed == ""
    mark = F.xxhash64(trimmed)
    wrapped = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(","), mark.cast("string"), F.lit("]")))
    elements = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>"))
    well_formed = (
        trimmed.startswith("{") & trimmed.endswith("}") & (elements == 2) & (F.try_variant_get(wrapped, "$[1]", "bigint") == mark)
    )
    return blank, F.coalesce(well_formed, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant")


def _typed_value(raw: Column, type_name: str) -> tuple[Column, Column]:
    """Typed value and failure flag of one raw JSON value given as text."""
    if type_name == "string":
        return raw, F.lit(False)
    if type_name in ("int", "bigint"):
        return ty.whole_number(raw, type_name)
    if type_name == "double":
        return ty.any_double(raw)
    if type_name.startswith("decimal"):
        return ty.duration_from_text(raw)
    raise ValueError(f"no typing rule for {type_name}")


def parse_records(records: DataFrame, text_column: str, columns: tuple[str, ...], paths: list[str],
                  types: dict[str, str]) -> DataFrame:
    """Parse and type raw records.

    Keeps every input column except ``text_column`` (renamed ``raw_record``)
    and adds ``blank``, the typed ``columns`` and ``errors``: an array of
    ``struct(column_name, raw_value, reason)``, empty for a good record.
    """
    keep = [c for c in records.columns if c != text_column]
    blank, well_formed, variant = parse_record(F.col(text_column))
    parsed = records.select(
        *keep,
        F.col(text_column).alias("raw_record"),
        blank.alias("blank"),
        well_formed.alias("well_formed"),
        variant.alias("_v"),
    )
    raws = parsed.select(
        *keep, "raw_record", "blank", "well_formed",
        *[F.try_variant_get(F.col("_v"), path, "string").alias(f"_raw_{c}") for c, path in zip(columns, paths)],
    )
    typed_cols, flags = [], []
    for c in columns:
        value, failed = _typed_value(F.col(f"_raw_{c}"), types[c])
        typed_cols.append(F.when(F.col("well_formed"), value).alias(c))
        flags.append((F.col("well_formed") & failed).alias(f"_bad_{c}"))
    typed = raws.select(*keep, "raw_record", "blank", "well_formed", *typed_cols,
                        *[F.col(f"_raw_{c}") for c in columns], *flags)
    failures = [
        F.when(F.col(f"_bad_{c}"), F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_raw_{c}").alias("raw_value"),
            F.lit(f"value cannot be typed as {types[c]}").alias("reason"),
        ))
        for c in columns
    ]
    malformed = F.struct(
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("raw_value"),
        F.lit("record is not exactly one JSON object").alias("reason"),
    )
    errors = (
        F.when(F.col("blank"), F.array().cast("array<struct<column_name:string,raw_value:string,reason:string>>"))
        .when(~F.col("well_formed"), F.array(malformed))
        .otherwise(F.array_compact(F.array(*failures)))
    )
    return typed.select(*keep, "raw_record", "blank", *columns, errors.alias("errors"))


def _types(spec, columns: tuple[str, ...]) -> dict[str, str]:
    return {c: spec.type_of(c).simpleString() for c in columns}


def parse_log_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Parse raw log lines (file_path, line_no, line) through the path mapping."""
    return parse_records(lines, "line", LOG_COLUMNS, paths, _types(EVENTS_STAGING, LOG_COLUMNS))


def parse_song_files(files: DataFrame) -> DataFrame:
    """Parse raw catalog files (file_path, content), keys matched by column name."""
    return parse_records(files, "content", SONG_COLUMNS, by_name_paths(SONG_COLUMNS),
                         _types(SONGS_STAGING, SONG_COLUMNS))


def record_errors(parsed: DataFrame, key_columns: list[str]) -> DataFrame:
    """One row per error: the record's key columns, column_name, raw_value, reason."""
    return parsed.select(*key_columns, "raw_record", F.explode("errors").alias("e")).select(
        *key_columns, "e.column_name", "e.raw_value", "e.reason", "raw_record",
    )


def good_records(parsed: DataFrame, columns: tuple[str, ...], key_columns: list[str]) -> DataFrame:
    """Non-blank records without any error, with their key and typed columns."""
    return parsed.where(~F.col("blank") & (F.size("errors") == 0)).select(*key_columns, *columns)


def bad_records(parsed: DataFrame, key_columns: list[str]) -> DataFrame:
    """Records with at least one error, with the raw record and all reasons."""
    reasons = F.transform("errors", lambda e: F.concat_ws(": ", e["column_name"], e["reason"]))
    return parsed.where(F.size("errors") > 0).select(*key_columns, "raw_record", reasons.alias("reasons"))

