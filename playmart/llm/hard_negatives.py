"""Hard negatives for contrastive training, mined from labelled vectors.

A hard negative of an anchor and one of its positives is a vector of another
label that scores nearly as high as the positive does. Anchors meet all vectors
in blocks, twice: first to find each anchor's best positives, then, with their
scores as bounds, to keep the few negatives of each block that can still count.

What is left is packed into keys of (anchor, descending score, id) and shuffled
with a secondary sort. One pass over each sorted partition opens a window at
every positive and hands out the negatives that follow until the window is full
or the score too low, so no anchor's pairs are ever held together.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import reliable_checkpoint

ROWS, ANCHORS = 4096, 512
#: Vector components are compared as whole multiples of 1 / SCALE.
SCALE = 256
#: With components up to this size, scores of up to 16384 dimensions are exact in floating point.
LARGEST = 1 << 18
NEVER = np.iinfo(np.int64).min
#: Anchor, descending score, positives before negatives, id; big-endian, so that keys sort as their bytes do.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
UNPACK = struct.Struct(">QQBQ").unpack
FLIP = 1 << 63


def usable_rows(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label`` and the scaled ``vector`` of every row that can be compared, once per id."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * SCALE))
    whole = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < LARGEST / SCALE))
    return (
        vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(whole, F.lit(False)))
        .groupBy(F.col(id_col).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
        .select("id", "row.label", "row.vector")
    )


def blocks(rows: DataFrame, most: int) -> DataFrame:
    """Pack rows of equal vector length into blocks of up to ``most``, ordered by id."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                which = np.flatnonzero(lengths == length)
                which = which[np.argsort(ids[which])]
                for start in range(0, len(which), most):
                    part = batch.take(pa.array(which[start : start + most]))
                    packed = [part.column(c) for c in ("id", "label")] + [part.column(c).flatten() for c in ("vector", "bars")]
                    values = [pa.array([c.to_numpy().astype(kind).tobytes()]) for c, kind in zip(packed, ("i8", "i8", "i4", "i8"), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), *values], names=["length", "ids", "labels", "vectors", "bars"])

    bars = [] if "bars" in rows.columns else [F.array().cast("array<long>").alias("bars")]
    # Blocks should be full, as every block of anchors meets every block of rows in a task.
    rows = rows.coalesce(max(1, math.ceil(rows.count() / most)))
    return rows.select("*", *bars).mapInArrow(pack, "length int, ids binary, labels binary, vectors binary, bars binary")


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` highest allowed scores of each row; of equal ones, the leftmost come first."""
    width = scores.shape[1]
    ranked = np.where(allowed, scores * width + np.arange(width)[::-1], NEVER)
    if width > most:
        at = np.argpartition(ranked, width - most, axis=1)[:, width - most :]
    else:
        at = np.broadcast_to(np.arange(width), scores.shape)
    row, place = np.nonzero(np.take_along_axis(ranked, at, 1) > NEVER)
    return row, at[row, place]


def compare(anchors: DataFrame, rows: DataFrame, choose) -> DataFrame:
    """``anchor``, ``id`` and ``score`` of the pairs that ``choose`` takes from each two blocks.

    Every block of ``anchors``, the stated query set, meets every block of ``rows``.
    """
    names = ("length", "ids", "labels", "vectors", "bars")

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                length, other = (batch.column(side + "length")[pair].as_py() for side in ("a_", "b_"))
                if length != other:
                    continue
                a, b = ({c: batch.column(side + c)[pair].as_buffer() for c in names[1:]} for side in ("a_", "b_"))
                ids, other_ids = np.frombuffer(a["ids"], "i8"), np.frombuffer(b["ids"], "i8")
                left, right = (np.frombuffer(x["vectors"], "i4").reshape(n, length).astype(np.float64) for x, n in ((a, len(ids)), (b, len(other_ids))))
                scores = (left @ right.T).astype(np.int64)
                same = np.frombuffer(a["labels"], "i8")[:, None] == np.frombuffer(b["labels"], "i8")
                i, j = choose(scores, same, ids[:, None] != other_ids, np.frombuffer(a["bars"], "i8").reshape(len(ids), -1))
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(other_ids[j]), pa.array(scores[i, j])], names=["anchor", "id", "score"])

    sides = [side.select(*[F.col(c).alias(prefix + c) for c in names]) for side, prefix in ((anchors, "a_"), (rows, "b_"))]
    return sides[0].crossJoin(sides[1]).mapInArrow(meet, "anchor long, id long, score long")


def packed_keys(pairs: DataFrame, negative: bool) -> DataFrame:
    """Each pair as one binary ``key``."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(batch.num_rows, KEY)
            for name, flip in (("anchor", FLIP), ("score", FLIP - 1), ("id", FLIP)):
                keys[name] = batch.column(name).to_numpy().view(np.uint64) ^ np.uint64(flip)
            keys["negative"] = negative
            whole = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys)])
            yield pa.RecordBatch.from_arrays([whole.cast(pa.binary())], names=["key"])

    return pairs.mapInArrow(pack, "key binary")


def open_windows(keys: Iterable[tuple[bytes, None]], negatives: int, least: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The negatives of each positive, from keys in order."""
    anchor, windows = None, []
    for key, _ in keys:
        of, score, negative, row = UNPACK(key)
        score = FLIP - 1 - score
        if of != anchor:
            anchor, windows = of, []
        if not negative:
            windows.append([row - FLIP, score, 0])
            continue
        windows = [w for w in windows if w[2] < negatives and 100 * score >= least * w[1]]
        for window in windows:
            window[2] += 1
            yield of - FLIP, window[0], window[2], row - FLIP, window[1], score


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """The hard negatives of every anchor and positive.

    An anchor's positives are the ``positives`` other rows of its label with
    the highest scores; a positive's negatives are the first ``negatives`` rows
    of other labels that score between ``least`` percent of its score and its
    score. Scores are inner products of components scaled by ``SCALE`` and
    rounded down; of equal scores the smaller id comes first. ``is_anchor`` may
    use the columns of ``vectors`` only through ``id``, the row's id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives or
    negatives has no row. Ids and labels are whole numbers. Rows with a NULL
    id, label or vector, or with a component that is NULL, not finite or
    beyond ``LARGEST / SCALE`` take no part, and vectors of different lengths
    never meet. Of rows that repeat an id, the one with the smallest label, then
    the smallest vector, stands for all.
    """
    rows = reliable_checkpoint(usable_rows(vectors, id_col, vector_col, label_col))
    packed = reliable_checkpoint(blocks(rows, ROWS))
    anchors = rows.where(is_anchor)
    near = compare(blocks(anchors, ANCHORS), packed, lambda scores, same, other, bars: best(scores, same & other, positives))
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    chosen = reliable_checkpoint(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))

    def within(scores: np.ndarray, same: np.ndarray, other: np.ndarray, bars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.zeros(scores.shape, bool)
        for bar in bars.T[:, :, None]:
            taken[best(scores, ~same & (scores <= bar) & (100 * scores >= least * bar), negatives)] = True
        return np.nonzero(taken)

    scores = F.sort_array(F.collect_list("score"), asc=False)
    missing = F.array_repeat(F.lit(int(NEVER)), positives)
    bars = chosen.groupBy(F.col("anchor").alias("id")).agg(F.slice(F.concat(scores, missing), 1, positives).alias("bars"))
    far = compare(blocks(reliable_checkpoint(anchors.join(bars, "id")), ANCHORS), packed, within)

    spark = vectors.sparkSession
    keys = packed_keys(chosen, negative=False).union(packed_keys(far, negative=True))
    found = (
        keys.rdd.map(lambda row: (bytes(row.key), None))
        .repartitionAndSortWithinPartitions(int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8]))
        .mapPartitions(lambda part: open_windows(part, negatives, least))
    )
    return spark.createDataFrame(found, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long", verifySchema=False)
