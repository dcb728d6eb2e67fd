"""Dense surrogate keys without a single-partition sort.

A global ``row_number()`` window moves every row into one task. Instead the
rows are numbered by :func:`playmart.operators.ordered.number_rows`: range
partitions on the ordering columns (contiguous in that order and balanced by
sampling), sorted inside, fixed by a reliable checkpoint, and offset by the
running total of the partitions' row counts, a table of one row per
partition that is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ordered import POSITION, number_rows


def with_dense_ids(
    df: DataFrame,
    id_column: str,
    order_columns: list[str],
    start: int = 0,
    step: int = 1,
    partitions: int | None = None,
    once: bool = False,
) -> DataFrame:
    """Number the rows ``start, start + step, ...`` by ``order_columns`` ascending, NULLs first.

    The ordering should be total (rows distinct on ``order_columns``) for the
    numbering to be repeatable; ``once`` drops repeated rows first. The result keeps the range partitioning and
    is sorted by the new ID inside each partition.
    """
    numbered = number_rows(df, order_columns, partitions, once)
    ids = (F.lit(start) + F.col(POSITION) * F.lit(step)).cast("long")
    return numbered.select(ids.alias(id_column), *df.columns)
