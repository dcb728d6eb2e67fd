"""Shards of nearly equal size by histogram sort.

Every document gets a 63-bit sort key: a hash of its text, then a hash of its
id, so that equal texts lie side by side and yet a text of any number of copies
can be cut. Shards are ranges of that key. To find where they meet, the exact
bytes below evenly spaced probe keys are counted over all partitions; each
splitter takes the nearest probe, or, while that is off by more than the
tolerance, has the cell around it probed again more finely. The documents then
move once, ordered by key.
"""

from __future__ import annotations

import bisect

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.ordered import POSITION, number_rows
from playmart.session import reliable_checkpoint

KEY = "_shard_key"
SIZE = "_shard_size"
TEXT_BITS, ID_BITS = 39, 24
KEY_BITS = TEXT_BITS + ID_BITS
#: Key bits told apart by one count; of each splitter's cell, 2 ** PROBE_BITS sums reach the driver.
PROBE_BITS = 9


def sort_key(text: Column, doc_id: Column) -> Column:
    """Hash of the text, then of the id, as one number of ``KEY_BITS`` bits."""
    of_text = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(of_text, ID_BITS) + F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITS)


def count_cells(keys: DataFrame, cells: set[int], bits: int) -> dict[int, list[tuple[int, int, int]]]:
    """Rows and bytes of the finer cells inside each of ``cells``, named by their upper ``bits`` key bits.

    A finer cell is ``PROBE_BITS`` bits longer; those without rows are left out.
    """
    finer = min(bits + PROBE_BITS, KEY_BITS)
    outer = F.shiftright(KEY, KEY_BITS - bits)
    counted = (
        keys.where(outer.isin(*cells)).groupBy(F.shiftright(KEY, KEY_BITS - finer).alias("cell"))
        .agg(F.count("*").alias("rows"), F.sum(SIZE).alias("bytes"))
    )
    found: dict[int, list[tuple[int, int, int]]] = {cell: [] for cell in cells}
    for cell, rows, size in sorted(map(tuple, counted.collect())):
        found[cell >> (finer - bits)].append((cell, rows, size))
    return found


def splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The first key of every shard but the first one.

    ``keys`` holds ``KEY`` and ``SIZE``. A splitter's share of bytes below is
    exact to ``tolerance`` of a shard, or to half of the row that it meets.
    """
    total = keys.agg(F.sum(SIZE)).first()[0] or 0
    targets = [total * i / shards for i in range(1, shards)]
    chosen: dict[int, int] = {}
    # Each open splitter's cell of the key range, with the bytes below the cell.
    open_cells = {i: (0, 0) for i in range(len(targets))} if total else {}
    bits = 0
    while open_cells:
        finer = min(bits + PROBE_BITS, KEY_BITS)
        counts = count_cells(keys, {cell for cell, _ in open_cells.values()}, bits)
        still_open = {}
        for i, (outer, below) in open_cells.items():
            inner = counts[outer]
            edges = [below]
            for _, _, size in inner:
                edges.append(edges[-1] + size)
            at = min(bisect.bisect_right(edges, targets[i]), len(inner)) - 1
            cell, rows, _ = inner[at]
            upper = targets[i] - edges[at] > edges[at + 1] - targets[i]
            missed = abs(edges[at + upper] - targets[i])
            if missed <= tolerance * total / shards or rows == 1 or finer == KEY_BITS:
                chosen[i] = (cell + upper) << (KEY_BITS - finer)
            else:
                still_open[i] = (cell, edges[at])
        open_cells, bits = still_open, finer
    return [chosen[i] for i in sorted(chosen)]


def shard(
    docs: DataFrame, shards: int = 16, tolerance: float = 0.001, columns: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Deal the documents into ``shards`` of nearly equal size, ordered by key.

    Returns the named ``columns`` (default: all) and ``size`` (UTF-8 bytes of
    the text plus one), ``shard`` (from 0) and ``slot`` (from 0 without gaps
    in each shard); columns of ``docs`` with these names are replaced. The same
    documents get the same shards. Equal texts, NULL counting as empty, follow
    each other and stay in one shard unless a splitter needs to cut them to
    meet ``tolerance``. Rows equal in text and id cannot be cut apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    added = {SIZE: F.octet_length(text).cast("long") + 1, KEY: sort_key(text, F.col(id_col)), "_shard_id": F.col(id_col)}
    kept = [c for c in columns or docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.withColumns(added).select(*kept, *added)
    keys = reliable_checkpoint(keyed.select(KEY, SIZE))
    starts = splitters(keys, shards, tolerance)
    in_shard = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col(KEY))) if starts else F.lit(0)
    ordered = number_rows(keyed.withColumn("shard", in_shard), [KEY, "_shard_id"])
    firsts = ordered.groupBy("shard").agg(F.min(POSITION).alias("_shard_first"))
    return (
        ordered.join(F.broadcast(firsts), "shard")  # one row per shard
        .select(*kept, F.col(SIZE).alias("size"), "shard", (F.col(POSITION) - F.col("_shard_first")).alias("slot"))
    )
