"""Ordered scans that no hot key can pin to one task.

Analyses such as sessions, level histories and song-to-song transitions need
each event's neighbour in a per-user or per-session order. A window
partitioned by user sends all of a user's rows to one task, and one shared
account can hold a tenth of the log. These helpers instead order the whole
input once:

1. ``repartitionByRange`` on the full ordering balances partitions by
   sampling, however the rows spread over users, and the partitions are
   contiguous in that order;
2. each row gets its global position (see :func:`with_dense_ids`);
3. a neighbour is the next row of the same range partition; only the outermost
   rows look it up in a broadcast table of one row per partition;
4. running values (the last marked row so far) are computed per range
   partition and completed with a broadcast carry of one row per partition.

The input must have a total order on ``order_columns`` wherever neighbours
matter; rows tied on all of them get arbitrary but distinct positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import reliable_checkpoint

POSITION = "_position"


def number_rows(df: DataFrame, order_columns: list[str], partitions: int | None = None, once: bool = False) -> DataFrame:
    """Add ``_position`` (0..n-1) by ``order_columns`` ascending, NULLs first.

    Adds ``_part`` too: the range partition of the row, whose positions form
    one contiguous block. Without ``partitions`` the range count is left to
    adaptive execution, which merges only neighbouring ranges, so the blocks
    stay contiguous. With ``once``, repeated rows count once; as equal rows share
    a range, they are found without moving the rows again.
    """
    order = [F.col(c).asc_nulls_first() for c in order_columns]
    repartitioned = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (
        (repartitioned.distinct() if once else repartitioned)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_local") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(POSITION, F.col("_offset") + local)
        .drop("_offset", "_local")
    )


def _with_neighbour(numbered: DataFrame, columns: list[str], prefix: str, before: bool) -> DataFrame:
    """Add ``columns`` of the row before or after each row, NULL at the ends.

    Within a range partition that is a window; a partition's outermost row gets
    its neighbour from a broadcast table of one row per partition.
    """
    row = F.struct(*columns)
    inside = Window.partitionBy("_part").orderBy(POSITION)
    outer = F.max_by(row, POSITION) if before else F.min_by(row, POSITION)
    parts = Window.orderBy("_part")
    edges = numbered.groupBy("_part").agg(outer.alias("_own")).select(
        "_part", (F.lag("_own") if before else F.lead("_own")).over(parts).alias("_edge"))
    beside = (F.lag(row) if before else F.lead(row)).over(inside)
    joined = numbered.withColumn("_beside", beside).join(F.broadcast(edges), "_part")
    near = F.coalesce("_beside", "_edge")
    return joined.select(*numbered.columns, *[near[c].alias(prefix + c) for c in columns])


def with_previous(numbered: DataFrame, columns: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``columns`` (by position) as ``prefix + column``."""
    return _with_neighbour(numbered, columns, prefix, before=True)


def with_next(numbered: DataFrame, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the next row's ``columns`` (by position) as ``prefix + column``."""
    return _with_neighbour(numbered, columns, prefix, before=False)


def last_marked_position(numbered: DataFrame, mark: str, out: str) -> DataFrame:
    """Add ``out``: the greatest position at or before each row whose ``mark`` is true.

    Computed inside each range partition, then completed by the greatest
    marked position of all earlier partitions (one row per partition,
    broadcast).
    """
    marked = F.when(F.col(mark), F.col(POSITION))
    inside = Window.partitionBy("_part").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    local = numbered.withColumn("_local_last", F.max(marked).over(inside))
    per_part = numbered.groupBy("_part").agg(F.max(marked).alias("_part_last"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", F.max("_part_last").over(earlier).alias("_carry"))
    return (
        local.join(F.broadcast(carry), "_part")
        .withColumn(out, F.coalesce(F.col("_local_last"), F.col("_carry")))
        .drop("_local_last", "_carry")
    )


def running_total(numbered: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``column`` over each row and all rows before it.

    Summed inside each range partition, then completed by the total of all
    earlier partitions (one row per partition, broadcast).
    """
    inside = Window.partitionBy("_part").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = numbered.groupBy("_part").agg(F.sum(column).alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    return (
        numbered.withColumn("_local", F.sum(column).over(inside))
        .join(F.broadcast(carry), "_part")
        .withColumn(out, F.col("_local") + F.col("_carry"))
        .drop("_local", "_carry")
    )
