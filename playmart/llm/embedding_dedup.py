"""Near-copies among embeddings by cosine similarity.

Random hyperplanes give every vector a sign per plane; ``BITS`` signs make its
key in one table, and ``tables`` tables are used, so that a pair at the
threshold misses every table with a chance of about one in ten thousand. Pairs
that share a key are checked by their exact cosine.

Equal vectors are compared as one and counted as many. A bucket with more than
``TILE`` vectors is cut into tiles, and each pair of tiles is compared in a task
of its own, so a crowded bucket spreads over the cluster. What leaves a task is
a count of links per vector and one link per vector that holds its component
together, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.llm.batches import list_array, whole_groups
from playmart.operators.components import connected_components
from playmart.session import reliable_checkpoint

BITS = 18
TILE = 2048
SEED = 11


def tables_for(threshold: float, missed: float = 1e-4) -> int:
    """How many tables find a pair at ``threshold`` but for a chance of ``missed``."""
    shared = (1 - math.acos(threshold) / math.pi) ** BITS
    return math.ceil(math.log(missed) / math.log1p(-shared))


def rows_of(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def signed(vectors: DataFrame, tables: int) -> DataFrame:
    """Add ``keys``, each table's signs of the vector as a number."""
    kind = T.StructType([*vectors.schema.fields, T.StructField("keys", T.ArrayType(T.IntegerType()))])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column("vector")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            keys = np.zeros((batch.num_rows, tables), np.int32)
            for length in np.unique(lengths).tolist():
                if length not in planes:
                    planes[length] = np.random.default_rng([SEED, length]).normal(size=(length, tables * BITS))
                which = np.flatnonzero(lengths == length)
                values = rows_of(column.take(pa.array(which))).astype(np.float64)
                bits = (values / np.abs(values).max(axis=1, keepdims=True)) @ planes[length] > 0
                keys[which] = bits.reshape(len(which), tables, BITS) @ (1 << np.arange(BITS))
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(keys.ravel(), [tables] * len(keys))], names=kind.names)

    return vectors.mapInArrow(sign, kind)


def join_roots(root: np.ndarray, i: int, near: np.ndarray) -> None:
    """Merge the components of ``i`` and of all in ``near``."""
    roots = np.unique(root[np.r_[i, near]])
    if len(roots) > 1:
        root[np.isin(root, roots[1:])] = roots[0]


def compare_bucket(unit: np.ndarray, keys: np.ndarray, copies: np.ndarray, tile: np.ndarray, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier table has counted, and the first vector of its component.

    Vectors of one tile are compared with each other if the tile came alone, else only with the other tile's.
    """
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    alone = tile[0] == tile[-1] and (tile == tile[0]).all()
    for start in range(0, len(unit), 256):
        near = unit[start : start + 256] @ unit.T >= threshold
        place = np.arange(start, start + len(near))
        near &= (place[:, None] != np.arange(len(unit))) if alone else (tile[place][:, None] != tile)
        i, j = np.nonzero(near)
        first = ~(keys[start + i, :table] == keys[j, :table]).any(axis=1)
        i, j = i[first], j[first]
        np.add.at(links, start + i, copies[j])
        for row, near_row in zip(*group(i, j), strict=True):
            join_roots(root, start + row, near_row)
    return links, root


def group(i: np.ndarray, j: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Split ``j`` by the ordered values of ``i``."""
    rows, starts = np.unique(i, return_index=True)
    return rows.tolist(), np.split(j, starts[1:]) if len(rows) else []


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    Returns one row per input row, repeated rows included: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable over links) and ``kept`` (it is that id). Vectors of different
    lengths are never linked, nor is a row whose label, id or vector is NULL,
    or whose vector is zero, empty or has a NULL or non-finite component.
    """
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = named.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    tables = tables_for(threshold)
    known = reliable_checkpoint(signed(classes, tables))

    place = ["label", "length", "bucket_table", "bucket"]
    members = known.select("first_id", "label", F.size("vector").alias("length"), F.posexplode("keys").alias("bucket_table", "bucket"))
    shared = members.groupBy(*place).agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    placed = (
        members.join(shared, place).withColumn("tiles", tiles)
        .withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("first_id", "bucket_table", "tile", F.xxhash64(*place).alias("task"), F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))
    )
    order = ["task", "low", "high"]
    together = placed.join(known, "first_id").repartition(*order).sortWithinPartitions(*order)
    id_type = named.schema["vec_id"].dataType.simpleString()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, order):
            counts, roots = np.zeros(batch.num_rows, np.int64), np.arange(batch.num_rows)
            copies, tile = batch.column("copies").to_numpy(), batch.column("tile").to_numpy()
            keys, table = rows_of(batch.column("keys")), batch.column("bucket_table").to_numpy()
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows], strict=True):
                part = slice(start, end)
                if end - start > 1 and (batch.column("low")[start] == batch.column("high")[start] or tile[part].min() < tile[part].max()):
                    values = rows_of(batch.column("vector").slice(start, end - start)).astype(np.float64)
                    values /= np.abs(values).max(axis=1, keepdims=True)
                    values /= np.linalg.norm(values, axis=1, keepdims=True)
                    counts[part], root = compare_bucket(values, keys[part], copies[part], tile[part], int(table[start]), threshold)
                    roots[part] = start + root
            found = pa.array(np.flatnonzero(counts))
            ids = batch.column("first_id")
            yield pa.RecordBatch.from_arrays(
                [ids.take(found), ids.take(pa.array(roots)).take(found), pa.array(counts).take(found)], names=["first_id", "joined_to", "links"]
            )

    links = reliable_checkpoint(together.mapInArrow(compare, f"first_id {id_type}, joined_to {id_type}, links long"))
    groups = connected_components(links.select("first_id", "joined_to")).withColumnRenamed("node", "first_id")
    totals = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    judged = (
        known.join(totals, "first_id", "left").join(groups, "first_id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    linked = named.where(usable).join(judged, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = named.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
