"""Removing every passage that occurs again, in the same text or in another.

Of all suffixes of all texts only their first ``depth`` bytes matter: texts
repeat exactly where suffixes agree that far. They are ordered by a radix sort
that starts with the most significant digit, stops at that depth, and drops a
suffix as soon as it is alone. A digit is the hash of ``DIGIT`` bytes.

The first pass runs on the whole cluster. Its digit is not the suffix's first
bytes but its *anchor*, the ``DIGIT`` bytes with the least hash within the
depth: equal suffixes have equal anchors, and about 80 neighbouring suffixes
share one and travel as one row. Suffixes whose anchor occurs once are done.
So are those whose whole surroundings occur again as they are, as in copied
documents. The others meet the suffixes of the same anchor in one task, one of
each kind of surroundings, and are sorted there digit by digit. An anchor with
more than ``GROUP`` kinds, such as a phrase that most texts use, is too much for
one task: the later digits of its suffixes are counted by the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import bounded, whole_groups
from playmart.session import scratch_path

DIGIT = 40
#: The most kinds of surroundings of one anchor that are sorted in one task.
GROUP = 5_000
#: Suffixes of one text that are looked at together.
PIECE = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64)


class Hasher:
    """Hashes of any stretch of up to ``size`` bytes from one running total, modulo 2 to the 64."""

    def __init__(self, size: int) -> None:
        up, down = np.full(size + 1, BASE, np.uint64), np.full(size + 1, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def totals(self, data: np.ndarray) -> np.ndarray:
        """Running totals along the last axis, from 0."""
        out = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
        np.cumsum(BYTES[data] * self.up[: data.shape[-1]], axis=-1, out=out[..., 1:])
        return out

    def between(self, low: np.ndarray, high: np.ndarray, start: np.ndarray | slice) -> np.ndarray:
        """The hash of the bytes from ``start``, given the totals at both ends."""
        x = (high - low) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def anchors(text: np.ndarray, hasher: Hasher, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one anchor: its hash, the hash of all their bytes, the first suffix and their number."""
    total = hasher.totals(text)
    many = len(text) - depth + 1
    digits = hasher.between(total[:-DIGIT], total[DIGIT:], slice(0, len(text) - DIGIT + 1))
    reach = depth - DIGIT + 1
    ranked = (digits & ~PLACE) | np.arange(len(digits), dtype=np.uint64)
    # The least of each stretch of ``reach``: blocks of that length hold running minima from either side.
    blocks = np.r_[ranked, np.full(-len(ranked) % reach, ~np.uint64(0))].reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1 : reach - 1 + many]
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:many]
    anchor = np.minimum(ahead, back) & PLACE
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    end = np.r_[start[1:], many]
    return digits[anchor[start].astype(np.int64)], hasher.between(total[start], total[end + depth - 1], start), start, end - start


def find_anchors(texts: DataFrame, depth: int) -> DataFrame:
    """``anchor``, ``surroundings``, ``text_key`` and ``spot`` (first suffix and number) of every run of suffixes."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(PIECE + depth)
        for batch in bounded(batches, "text"):
            found = []
            for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text"), strict=True):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                for at in range(0, len(data) - depth + 1, PIECE):
                    anchor, around, start, many = anchors(data[at : at + PIECE + depth - 1], hasher, depth)
                    found.append(np.stack([anchor.view(np.int64), around.view(np.int64), np.full(len(start), key), (start + at) << 8 | many]))
            columns = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "surroundings", "text_key", "spot"])

    return texts.select("text_key", "text").mapInArrow(find, "anchor long, surroundings long, text_key long, spot long")


def cut_surroundings(texts: DataFrame, depth: int) -> DataFrame:
    """One row with its bytes for each of ``spots`` of the texts."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = []
            for key, text, spots in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist(), batch.column("spots").to_pylist(), strict=True):
                for s in spots:
                    start, many = s["spot"] >> 8, s["spot"] & 255
                    rows.append((s["anchor"], key, start, many, s["copies"], s["crowded"], text[start : start + many + depth - 1]))
            if rows:
                kinds = [pa.int64()] * 5 + [pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    names = ["anchor", "text_key", "start", "many", "copies", "crowded", "bytes"]
    return texts.mapInArrow(cut, "anchor long, text_key long, start long, many long, copies long, crowded boolean, bytes binary")


def equal_suffixes(rows: pa.BinaryArray, many: np.ndarray, group: np.ndarray, depth: int, hasher: Hasher) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of each of the first ``many`` suffixes that agrees with another of its group up to ``depth``."""
    row = np.repeat(np.arange(len(many)), many)
    place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
    group = group[row]
    for start in range(0, depth, DIGIT):
        size = min(DIGIT, depth - start)
        digit = np.empty(len(row), np.uint64)
        for at in range(0, len(many), 4096):
            part = slice(*np.searchsorted(row, [at, at + 4096]))
            if part.start < part.stop:
                some = rows.slice(at, 4096).to_pylist()
                width = max(map(len, some))
                total = hasher.totals(np.frombuffer(b"".join(b.ljust(width, b"\0") for b in some), np.uint8).reshape(-1, width))
                r, p = row[part] - at, place[part] + start
                digit[part] = hasher.between(total[r, p], total[r, p + size], p)
        order = np.lexsort((digit, group))
        new = np.r_[True, (group[order][1:] != group[order][:-1]) | (digit[order][1:] != digit[order][:-1])]
        number = np.cumsum(new) - 1
        shared = np.bincount(number)[number] > 1
        kept = np.zeros(len(row), bool)
        kept[order[shared]] = True
        group = np.empty(len(row), np.int64)
        group[order] = number
        row, place, group = row[kept], place[kept], group[kept]
        if not len(row):
            break
    return row, place


def sort_suffixes(surroundings: DataFrame, depth: int) -> DataFrame:
    """Stretches of text (``text_key``, ``start``, ``end``) that occur again, of all surroundings found once."""

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(2 * depth + 256)
        for batch, starts in whole_groups(batches, ["anchor"]):
            group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, batch.num_rows]))
            column = lambda name: batch.column(name).to_numpy()
            row, place = equal_suffixes(batch.column("bytes"), column("many"), group, depth, hasher)
            once = column("copies")[row] == 1
            row, place = row[once], place[once]
            first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)][: len(row)])
            last = np.r_[first[1:], len(row)][: len(first)] - 1
            start = column("start")[row]
            found = [column("text_key")[row[first]], start[first] + place[first], start[last] + place[last] + depth]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["text_key", "start", "end"])

    ordered = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(sort, "text_key long, start long, end long")


def row_totals(rows: list[bytes], hasher: Hasher) -> np.ndarray:
    """The running totals of each row, as a matrix."""
    width = max(map(len, rows))
    return hasher.totals(np.frombuffer(b"".join(b.ljust(width, b"\0") for b in rows), np.uint8).reshape(-1, width))


def next_digits(anchor: np.ndarray, many: np.ndarray, rows: list[bytes], depth: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Cut runs of suffixes by the distance to their anchor: row, first and last suffix and digit of each part.

    A part holds up to ``DIGIT`` distances. Its digit is the hash of all bytes
    that suffixes at these distances have in common, the anchor among them.
    """
    total = row_totals(rows, hasher)
    place = np.arange(total.shape[1] - DIGIT)
    here = hasher.between(total[:, :-DIGIT], total[:, DIGIT:], place) == anchor[:, None]
    at = (here & (place >= many[:, None] - 1)).argmax(axis=1)
    parts = []
    for near in range(0, depth - DIGIT + 1, DIGIT):
        far = min(near + DIGIT - 1, depth - DIGIT)
        first, last = np.maximum(at - far, 0), np.minimum(at - near, many - 1)
        row = np.flatnonzero(first <= last)
        low, high = at[row] - near, at[row] - far + depth
        parts.append((row, first[row], last[row], hasher.between(total[row, low], total[row, high], low)))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def count_suffixes(surroundings: DataFrame, depth: int) -> DataFrame:
    """What :func:`sort_suffixes` returns, one suffix a row, by groupings that no task has to hold.

    The second digit leaves parts of runs that agree with others in all but the
    last few bytes of ``depth``; only these are taken apart into suffixes, for
    the third.
    """

    def second(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(2 * depth + 256)
        for batch in bounded(batches, "bytes", 1 << 20):
            rows, column = batch.column("bytes").to_pylist(), lambda name, b=batch: b.column(name).to_numpy()
            row, first, last, digit = next_digits(column("anchor").view(np.uint64), column("many"), rows, depth, hasher)
            cut = [rows[r][a : b + depth] for r, a, b in zip(row.tolist(), first.tolist(), last.tolist(), strict=True)]
            numbers = [column("anchor")[row], digit.view(np.int64), column("text_key")[row], column("start")[row] + first, column("copies")[row]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, numbers), pa.array(cut, pa.binary())], names=[*names, "bytes"])

    def third(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(2 * depth + 256)
        for batch in bounded(batches, "bytes", 1 << 20):
            rows = batch.column("bytes").to_pylist()
            total = row_totals(rows, hasher)
            many = np.fromiter(map(len, rows), np.int64) - depth + 1
            row = np.repeat(np.arange(len(rows)), many)
            place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            digit = hasher.between(total[row, place], total[row, place + depth], place)
            column = lambda name, b=batch, r=row: b.column(name).to_numpy()[r]
            numbers = [column("anchor"), digit.view(np.int64), column("text_key"), column("start") + place, column("copies")]
            yield pa.RecordBatch.from_arrays([*map(pa.array, numbers)], names=names)

    def shared(rows: DataFrame) -> DataFrame:
        again = rows.groupBy("anchor", "digit").agg(F.count("*").alias("rows")).where("rows > 1")
        return rows.join(again, ["anchor", "digit"], "left_semi")

    names = ["anchor", "digit", "text_key", "start", "copies"]
    fields = ", ".join(f"{name} long" for name in names)
    parts = shared(surroundings.mapInArrow(second, f"{fields}, bytes binary"))
    found = shared(parts.mapInArrow(third, fields)).where("copies = 1")
    return found.select("text_key", "start", (F.col("start") + depth).alias("end"))


def without_repeats(docs: DataFrame, depth: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a stretch of ``depth`` bytes that also starts anywhere else.

    Stretches are judged on the texts as given, never cross texts and may
    overlap. Returns one row per input row, repeated rows included, as they
    repeat each other: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the remaining bytes). A NULL text is empty.
    Works with a ``depth`` of ``DIGIT`` to 255 bytes beyond that.
    """
    if not DIGIT <= depth < DIGIT + 255:
        raise ValueError(f"depth must lie between {DIGIT} and {DIGIT + 254}")
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        df.write.parquet(path := scratch_path(spark, label))
        return spark.read.parquet(path)

    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("text_key"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    spots = find_anchors(texts, depth)
    again = spots.groupBy("anchor").agg(F.count("*").alias("spots")).where("spots > 1").select("anchor")
    shared = stored(spots.join(again, "anchor", "left_semi"), "anchors")
    kinds = stored(
        shared.groupBy("anchor", "surroundings").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "spot")).alias("first")), "surroundings"
    )
    copied = shared.join(kinds.where("copies > 1").select("anchor", "surroundings"), ["anchor", "surroundings"], "left_semi")
    start = F.shiftright("spot", 8)
    whole = copied.select("text_key", start.alias("start"), (start + F.col("spot").bitwiseAND(255) + depth - 1).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > GROUP).alias("crowded"))
    open_ = kinds.join(several, "anchor").select("first.text_key", F.struct("anchor", "first.spot", "copies", "crowded").alias("spot"))
    wanted = open_.groupBy("text_key").agg(F.collect_list("spot").alias("spots"))
    around = stored(cut_surroundings(texts.join(wanted, "text_key"), depth), "open")
    partly = sort_suffixes(around.where("not crowded"), depth).union(count_suffixes(around.where("crowded"), depth))

    removed = whole.union(partly).groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))
    fields = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                kept, at, runs = [], 0, 0
                for span in spans or ():
                    if span["start"] > at or not runs:
                        kept.append(text[at : span["start"]])
                        runs += 1
                    at = max(at, span["end"])
                kept.append(text[at:])
                left = b"".join(kept)
                rows.append((len(text), len(text) - len(left), runs, left))
            kinds_ = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds_, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(removed, "text_key", "left").mapInArrow(remove, fields)
