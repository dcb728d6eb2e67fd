"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Its documents, ordered by size,
each bring the same expected number of copies; those are summed along the
order from one random offset per source, and a document is taken once for
every whole number that the sum crosses. As neighbours in that order are of
about equal size, the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ordered import POSITION, number_rows
from playmart.session import reliable_checkpoint

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Each source's ``source_size`` and ``target``.

    The targets divide ``share`` of all words by weight; none exceeds ``most``
    times its source's words, and what that leaves over is divided again among
    the others. Sources reach their limit in the order of limit to weight, so
    running totals in that order give every round at once. The windows run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"), F.min(POSITION).alias("first"))
    weighed = totals.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    later, earlier = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    fair = weighed.withColumn("per_weight", left / F.sum("weight").over(later)).withColumn(
        "full", F.col("limit") <= F.col("per_weight") * F.col("weight")
    )
    first_open = F.min_by(F.when(~F.col("full"), F.col("per_weight")), F.when(~F.col("full"), F.col("limit") / F.col("weight"))).over(whole)
    return fair.select(
        "source", "source_size", "documents", "first",
        F.when(F.col("full"), F.col("limit")).otherwise(first_open * F.col("weight")).alias("target"),
    )


def mix_plan(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row, repeated rows included: ``doc_id``,
    ``size`` (words of the whole text, 0 if NULL), ``source_size``, ``target``,
    ``copies`` and ``taken`` (their words). A NULL source is a source of its
    own. The same documents give the same plan.
    """
    sizes = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ))
    numbered = number_rows(sizes, ["source", "size", "doc_id"])
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    before = F.col(POSITION) - F.col("first")
    copies = F.floor((before + 1) * F.col("rate") + F.col("offset")) - F.floor(before * F.col("rate") + F.col("offset"))
    targets = source_targets(numbered, weights, share, most).withColumn("rate", rate).withColumn("offset", offset)
    named = targets.withColumnRenamed("source", "of_source")
    return (
        numbered.join(named, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("copies", copies.cast("int"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mix(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as often as ``plan`` takes them, each copy a row of its own.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    copies = plan.groupBy(F.col("doc_id").alias("_mix_doc")).agg(F.max("copies").alias("_mix_copies")).where("_mix_copies > 0")
    return (
        docs.join(copies, F.col(id_col).eqNullSafe(F.col("_mix_doc")))
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
        .select(docs.columns)
    )
