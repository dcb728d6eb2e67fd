"""Near-copies of documents by SimHash fingerprints that differ in few bits.

A 64-bit fingerprint is cut into eight bytes. Two fingerprints within
``radius`` bits agree in at least ``8 - radius`` of them, so each choice of
that many bytes makes one table of buckets, and every link falls into a bucket
of at least one table. Only distinct fingerprints enter the tables: a bucket
holds at most ``2 ** (8 * radius)`` of them, however often a text is copied.

Within buckets fingerprints are compared bit-sliced: bit plane ``p`` holds bit
``p`` of many fingerprints, 64 to a machine word. The planes of two sides are
XORed one after another and added into bitwise counters with carry-save steps,
which counts 64 distances at once; queries whose every distance has passed the
radius are given up early.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import bounded, whole_groups
from playmart.operators.components import connected_components
from playmart.session import reliable_checkpoint

SEED = 42
BITS = 64
#: Buckets of up to so many fingerprints are compared pair by pair, many buckets at once.
SMALL_BUCKET = 32
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 if it has no words."""
    words = text.lower().split()  # on bytes both know ASCII only
    count = np.zeros(BITS, np.int64)
    n = max(min(len(words), 1), len(words) - shingle + 1)
    for start in range(0, n, 1 << 16):
        part = words[start : start + (1 << 16) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text; a NULL text counts as empty."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])

    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [fingerprint((t or "").encode(), shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], names=schema.names)

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(of, schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit ``p`` of all ``values`` as row ``p`` of 64, packed into words."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def near_lanes(planes: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Mark the lanes whose distance is at most ``radius``.

    ``planes`` has shape (64, words); ``others`` (64, queries, words or 1).
    Returns (queries, words) of packed marks.
    """
    queries, words = others.shape[1], planes.shape[1]
    near = np.zeros((queries, words), np.uint64)
    active = np.arange(queries)
    digits = [np.zeros((queries, words), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros((queries, words), np.uint64)
    beyond = over
    for p in range(BITS):
        carry = planes[p] ^ others[p]
        for k, digit in enumerate(digits):
            digits[k], carry = digit ^ carry, digit & carry
        over |= carry
        if p % 8 == 7:
            beyond, equal = over.copy(), ~over
            for k in reversed(range(len(digits))):
                if radius >> k & 1:
                    equal &= digits[k]
                else:
                    beyond |= equal & digits[k]
                    equal &= ~digits[k]
            open_ = (beyond != ALL).any(axis=1)
            if not open_.all():
                active, over, beyond = active[open_], over[open_], beyond[open_]
                digits, others = [d[open_] for d in digits], others[:, open_]
                if not len(active):
                    return near
    near[active] = ~beyond
    return near


def marks(near: np.ndarray, lanes: int) -> np.ndarray:
    """Packed marks as booleans, one column per lane."""
    return np.unpackbits(near.view(np.uint8), axis=1, bitorder="little", count=lanes).astype(bool)


def large_bucket_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join one bucket's components: each new member is searched against those not yet reached."""
    left = np.arange(len(values))
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = np.array([root])
        while len(front) and len(left):
            planes = bit_planes(values[left])
            reached = np.zeros(len(left), bool)
            for start in range(0, len(front), 256):
                some = values[front[start : start + 256]]
                bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.astype(np.uint64)
                reached |= marks(near_lanes(planes, (np.uint64(0) - bits)[:, :, None], radius), len(left)).any(axis=0)
            front, left = left[reached], left[~reached]
            yield from ((int(root), int(x)) for x in front)


def small_bucket_links(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, radius: int) -> np.ndarray:
    """All links within many small buckets; each lane is one pair of bucket mates."""
    pairs = []
    for size in np.unique(sizes[sizes > 1]):
        i, j = np.triu_indices(size, 1)
        at = starts[sizes == size][:, None]
        pairs.append(np.stack([(at + i).ravel(), (at + j).ravel()], axis=1))
    if not pairs:
        return np.zeros((0, 2), np.int64)
    found = []
    lanes = np.concatenate(pairs)
    for start in range(0, len(lanes), 1 << 18):
        some = lanes[start : start + (1 << 18)]
        near = near_lanes(bit_planes(values[some[:, 0]]), bit_planes(values[some[:, 1]])[:, None, :], radius)
        found.append(some[marks(near, len(some))[0]])
    return np.concatenate(found)


def links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between the ids in ``distinct`` (``fingerprint``, ``first_id``) that join all within ``radius`` bits."""
    byte_masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - radius)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in byte_masks])
    members = (
        distinct.select("fingerprint", "first_id", F.posexplode(masks).alias("bucket_table", "mask"))
        .select("bucket_table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint", "first_id")
        .repartition("bucket_table", "bucket").sortWithinPartitions("bucket_table", "bucket")
    )
    id_type = distinct.schema["first_id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, ["bucket_table", "bucket"]):
            values = batch.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
            sizes = np.diff(np.r_[starts, len(values)])
            small = sizes <= SMALL_BUCKET
            found = [small_bucket_links(values, starts[small], sizes[small], radius)]
            for start, size in zip(starts[~small], sizes[~small], strict=True):
                found.append(start + np.array([*large_bucket_links(values[start : start + size], radius)], np.int64).reshape(-1, 2))
            pairs = np.concatenate(found)
            ids = batch.column("first_id")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(pairs[:, 0])), ids.take(pa.array(pairs[:, 1]))], names=["a", "b"])

    return members.mapInArrow(compare, schema)


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest id reachable over fingerprints that
    differ in at most ``radius`` (0 to 4) bits. A text without words, NULL
    included, has fingerprint zero. Rows that repeat an id are documents of
    their own with that id; a NULL id is never a component's id.
    """
    if not 0 <= radius <= 4:
        raise ValueError("radius must lie between 0 and 4")
    prints = reliable_checkpoint(fingerprints(docs, shingle, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Several fingerprints may share an id only if ids repeat; then the id joins them.
    groups = connected_components(links(distinct.where("first_id IS NOT NULL"), radius))
    labelled = distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first_copies(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Keep one document of each group of ``groups`` (see :func:`near_copies`), the one with the smallest id.

    Of rows that repeat that id one stays; rows without an id stay.
    """
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(first, id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).union(docs.where(F.col(id_col).isNull()))
