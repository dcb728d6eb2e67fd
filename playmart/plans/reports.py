"""Reports over the warehouse: row counts, before-and-after counts, previews,
the latest load error and batches of user SQL.

Each report returns a lazy DataFrame. ``table_counts`` is one job whose scans
each end in a global count; only the small before-counts of
``count_changes`` are collected, because a lazy plan would count the tables
after the load.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows of a table, repeated rows included, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count), one row per table, in the given order."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def snapshot_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts taken now, held as a small local table (one row per table)."""
    rows = [(r["table_name"], int(r["row_count"])) for r in table_counts(tables).collect()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two count reports: (table_name, rows_before, rows_after)."""
    b = before.select("table_name", F.col("row_count").alias("rows_before"))
    a = after.select("table_name", F.col("row_count").alias("rows_after"))
    return b.join(a, "table_name", "full_outer").select(
        "table_name",
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
    )


def row_json(df: DataFrame) -> Column:
    """A row as JSON with its NULL columns."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json")


def previews(tables: dict[str, DataFrame], n: int | dict[str, int] = 5, order_by: dict[str, list[str]] | None = None
             ) -> dict[str, DataFrame]:
    """Up to ``n`` rows of each table, or as many as ``n`` gives for it (else 5).

    With ``order_by`` they are the first in that order.
    """
    out = {}
    for name, df in tables.items():
        cols = (order_by or {}).get(name)
        out[name] = (df.orderBy(*cols) if cols else df).limit(n.get(name, 5) if isinstance(n, dict) else n)
    return out


def previews_as_rows(tables: dict[str, DataFrame], n: int | dict[str, int] = 5, order_by: dict[str, list[str]] | None = None
                     ) -> DataFrame:
    """All previews in one frame: (table_name, row_no, row_json)."""
    parts = []
    for name, df in previews(tables, n, order_by).items():
        cols = (order_by or {}).get(name) or df.columns
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            row_json(df),
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(cols)],
        ).select(
            "table_name",
            F.row_number().over(
                Window.partitionBy("table_name").orderBy(*[f"_o{i}" for i in range(len(cols))])
            ).alias("row_no"),
            "row_json",
        ))
    return reduce(DataFrame.unionByName, parts)


def readable_previews(spark: SparkSession, names: list[str], open_table: Callable[[str], DataFrame],
                      n: int | dict[str, int] = 5, order_by: dict[str, list[str]] | None = None) -> DataFrame:
    """Previews that go on after a table that cannot be read: (table_name, row_no, row_json, error).

    Each table is opened and previewed by itself, and only the rows shown are
    collected. A failing table gives one row with its error.
    """
    rows = []
    for name in names:
        try:
            shown = previews_as_rows({name: open_table(name)}, n, order_by)
            rows += [(r["table_name"], r["row_no"], r["row_json"], None) for r in shown.collect()]
        except PySparkException as failure:
            rows.append((name, None, None, str(failure)))
    return spark.createDataFrame(rows, "table_name string, row_no int, row_json string, error string")


def latest_load_error(load_errors: DataFrame, table_name: str | None = None) -> DataFrame:
    """The error with the greatest load time (a top-1, not a sort of the table)."""
    errors = load_errors if table_name is None else load_errors.where(F.col("table_name") == table_name)
    return errors.orderBy(
        F.desc("load_time"), "file_path", "line_no", F.col("column_name").asc_nulls_first(), "raw_value"
    ).limit(1)


def run_queries(spark: SparkSession, queries: list[str]) -> list[DataFrame]:
    """Run user-written Spark SQL in order; an empty list gives no results."""
    return [spark.sql(q) for q in queries]


def query_rows(spark: SparkSession, queries: list[str]) -> DataFrame:
    """Every row of every query as JSON: (query_no, row_json, row_order).

    Queries are numbered from 1; ``row_order`` rises in the order in which the
    query returns its rows, with gaps. A column name that a query gives more
    than once gets a number from its second use on.
    """
    parts = []
    for i, df in enumerate(run_queries(spark, queries), start=1):
        named = df.toDF(*[c if (uses := df.columns[: at + 1].count(c)) == 1 else f"{c}_{uses}" for at, c in enumerate(df.columns)])
        parts.append(named.select(F.lit(i).alias("query_no"), row_json(named), F.monotonically_increasing_id().alias("row_order")))
    if not parts:
        return spark.createDataFrame([], "query_no int, row_json string, row_order long")
    return reduce(DataFrame.unionByName, parts)
