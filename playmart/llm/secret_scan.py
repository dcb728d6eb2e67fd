"""Secrets in whole texts, told apart by how widely each value is copied.

Three patterns find credentials that are written as such: assignments, access
keys and long hexadecimal runs. A fourth, ``bare``, finds long unlabelled
tokens that mix capitals, small letters and digits, as issued keys do. Every
found value is hashed, and the distinct repositories and owners that hold the
hash are counted over the whole corpus. A value held by ``copied_owners``
owners or more, or by ``copied_repositories`` repositories or more of however
few owners, is a widely copied example; the rest look live. ``bare`` tokens count
as secrets only where they look live.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import bounded
from playmart.session import reliable_checkpoint

KINDS = ("assign", "access", "hex", "bare")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
BARE = re.compile(r"[A-Za-z0-9+/_-]{24,}")
MARK = "[secret removed]"

SPAN = T.StructType([
    T.StructField("start", T.IntegerType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("value", T.LongType()),
])
JUDGED = T.StructType([*SPAN.fields, T.StructField("owners", T.LongType()), T.StructField("repositories", T.LongType())])


def find(text: str) -> list[tuple[int, int, int, int]]:
    """The spans of one text as (start, kind, end, hash of the value), in order; positions are code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end, _ in found)
    starts, reach = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in BARE.finditer(text):
        mixed = re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])
        before = bisect_left(starts, m.end())
        if mixed and not (before and reach[before - 1] > m.start()):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(start, kind, end, xxhash.xxh64_intdigest(value) - (1 << 63)) for start, kind, end, value in sorted(found)]


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def scan(
    docs: DataFrame, copied_owners: int = 3, copied_repositories: int = 10, id_col: str = "doc_id", text_col: str = "text",
    repository_col: str = "doc_id", owner_col: str = "source",
) -> DataFrame:
    """The secrets of every whole text.

    Returns one row per input row, repeated rows included: ``doc_id``,
    ``text_hash`` (of the text), ``secrets`` (array of start, kind, end, value
    in order; code points, end exclusive; and how many ``owners`` and
    ``repositories`` hold the value) and ``copied`` (how many of them are
    widely copied examples). A NULL text has none. A NULL repository or owner
    counts as one of its own.
    """
    named = docs.select(
        F.col(id_col).alias("doc_id"), F.col(repository_col).cast("string").alias("repository"),
        F.col(owner_col).cast("string").alias("owner"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"),
    )
    schema = T.StructType([*named.drop("text").schema.fields, T.StructField("spans", T.ArrayType(SPAN))])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
        for batch in bounded(batches, "text"):
            spans = [[dict(zip(SPAN.names, s, strict=True)) for s in find(t or "")] for t in batch.column("text").to_pylist()]
            kept = [batch.column(c) for c in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(spans, kind)], names=schema.names)

    found = reliable_checkpoint(named.mapInArrow(search, schema).withColumn("row", F.monotonically_increasing_id()))
    each = found.where(F.size("spans") > 0).select("row", "repository", "owner", F.inline("spans"))
    held = (
        each.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
        .groupBy("value").agg(F.count("repositories").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = each.join(held, "value").withColumn("example", (F.col("owners") >= copied_owners) | (F.col("repositories") >= copied_repositories))
    secrets = judged.groupBy("row").agg(
        F.sort_array(F.collect_list(F.when((F.col("kind") < 3) | ~F.col("example"), F.struct(*JUDGED.names)))).alias("secrets"),
        F.count_if(F.col("example") & (F.col("kind") < 3)).alias("copied"),
    )
    return found.join(secrets, "row", "left").select(
        "doc_id", "text_hash",
        F.coalesce("secrets", F.array().cast(T.ArrayType(JUDGED))).alias("secrets"), F.coalesce("copied", F.lit(0)).alias("copied"),
    )


def span_report(scanned: DataFrame) -> DataFrame:
    """Counts and written spans of scanned documents; ``base_sha256`` covers the three labelled kinds."""
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scanned.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"), F.col("copied").alias("n_copied_examples"),
    )


def without_spans(text: str, starts: Iterable[int], ends: Iterable[int]) -> str:
    """``text`` with a mark for each span, given by start; overlapping ones share a mark."""
    pieces, at = [], 0
    for start, end in zip(starts, ends, strict=True):
        if start >= at:
            pieces += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, scanned: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every secret in ``docs`` with a mark; all other text, all rows and columns stay.

    ``scanned`` is what :func:`scan` found in the same documents. ``n_chars``,
    where there is such a column, follows the new text.
    """
    spans = scanned.where(F.size("secrets") > 0).select(
        F.col("doc_id").alias("_secret_doc"), F.col("text_hash").alias("_secret_hash"), F.col("secrets").alias("_secret_spans")
    ).dropDuplicates(["_secret_doc", "_secret_hash"])
    joined = docs.join(
        spans, F.col(id_col).eqNullSafe(F.col("_secret_doc")) & (F.xxhash64(text_col) == F.col("_secret_hash")), "left"
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else without_spans(t, s, e) for t, s, e in zip(texts, starts, ends, strict=True)], dtype=object)

    # Only texts with a secret are sent to Python.
    clean_text = cut(F.when(F.col("_secret_spans").isNotNull(), F.col(text_col)), F.col("_secret_spans.start"), F.col("_secret_spans.end"))
    clean = joined.withColumn(text_col, F.when(F.col("_secret_spans").isNull(), F.col(text_col)).otherwise(clean_text))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_secret_spans").isNull(), F.col("n_chars")).otherwise(F.length(text_col)))
    return clean.select(docs.columns)
