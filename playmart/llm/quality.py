"""Quality rules for whole texts: fixed limits, then robust outliers.

A text fails outright if it is very short or repeats itself too much. The
others are judged among texts of their language and source, or, where these are
few, of their language, or else among all texts: their statistics are
transformed to be roughly normal, and the minimum covariance determinant finds
the centre and spread of the tightest ``SHARE`` of each such pool. A text whose
Mahalanobis distance from that centre is beyond ``LIMIT`` is rejected.

All of it is built-in column functions. Statistics of a text come from its own
arrays of words; the estimates come from grouped sums, so a pool of any size
is summed where its rows lie and only one row per task and pool moves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import reliable_checkpoint

SPACE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Share of each pool that the estimate rests on.
SHARE = 0.75
STEPS = 4
#: Squared distance beyond which a text is an outlier: what one in 10**12 normal texts exceeds, by the chi-squared distribution with a degree of freedom for each axis.
LIMIT = 65.24
#: Groups of fewer texts are judged by the next larger pool that they belong to.
LEAST_TEXTS = 50
#: Parts that the rows of a larger pool are dealt over wherever they meet its estimate.
PARTS = 64
#: The transformed statistics, each with the least spread it counts with, so that texts which all agree in one don't make it a rule.
AXES = {"log_words": 0.5, "word_length": 0.1, "symbols": 0.2, "copied_lines": 0.5, "repeats": 0.5}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it within loops over arrays."""
    return F.get(F.transform(F.array(value), use), 0)


def high(value: Column, bits: Column) -> Column:
    """``value`` without its lowest ``bits``."""
    return F.call_function("shiftright", value, bits)


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of ``WINDOW`` words that occurs twice or more in the text.

    The hash of each run gives its low bits to the run's place, just as many as
    the text needs. Sorted, equal runs are neighbours; the places of those that
    have an equal neighbour are laid over each other, and each word counts once.
    """
    last = F.size(words) - WINDOW

    def marked(bits: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.call_function("shiftleft", high(F.xxhash64(F.slice(words, i + 1, WINDOW)), bits), bits) + i,
        ))

    def places(runs: Column, bits: Column) -> Column:
        twice = F.filter(runs, lambda x, i: (high(x, bits) == high(F.get(runs, i - 1), bits)) | (high(x, bits) == high(F.get(runs, i + 1), bits)))
        return F.sort_array(F.transform(twice, lambda x: x - F.call_function("shiftleft", high(x, bits), bits)))

    zero = F.lit(0).cast("long")
    covered = lambda at: F.aggregate(
        at, F.struct(zero.alias("words"), (zero - WINDOW).alias("last")),
        lambda so_far, place: F.struct(
            (so_far["words"] + F.least(F.lit(WINDOW).cast("long"), place - so_far["last"])).alias("words"), place.alias("last")
        ),
        lambda done: done["words"],
    )
    count = bound(F.length(F.bin(F.size(words))), lambda bits: bound(marked(bits), lambda runs: covered(places(runs, bits))))
    return F.when(last > 0, count).otherwise(zero)


def statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of every whole text, NULL counting as empty, and ``group``, the values of ``group_cols``.

    ``word_chars`` are code points in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` as in :func:`repeated_words`.
    """
    without = lambda characters: F.length(F.translate("text", characters, ""))
    words = F.when(F.length("trimmed") > 0, F.split("trimmed", "[ \\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))
    return (
        docs.select(
            F.col(id_col).alias("doc_id"), F.struct(*[F.col(c).alias(f"by_{i}") for i, c in enumerate(group_cols)]).alias("group"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        )
        .withColumn("trimmed", F.btrim("text", F.lit(SPACE)))
        .withColumn("words", words)
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0))
        .select(
            "doc_id", "group",
            F.size("words").cast("long").alias("n_words"),
            without(SPACE).cast("long").alias("word_chars"),
            (F.length("text") - without(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_words(F.col("words")).alias("n_repeat_words"),
        )
    )


def whitened(centre: DataFrame, axes: dict[str, float]) -> DataFrame:
    """Add to each pool's covariance ``c_*`` the matrix ``w_*`` that makes its rows uncorrelated with unit spread.

    That is the inverse of the covariance's Cholesky factor, worked out one
    entry at a time on the table of pools.
    """
    zero = F.lit(0.0)
    for i, least in enumerate(axes.values()):
        for j in range(i + 1):
            rest = F.col(f"c_{j}_{i}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), zero)
            entry = F.sqrt(F.greatest(rest, F.lit(least**2))) if i == j else rest / F.col(f"l_{j}_{j}")
            centre = centre.withColumn(f"l_{i}_{j}", entry)
        for j in range(i + 1):
            ahead = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), zero)
            centre = centre.withColumn(f"w_{i}_{j}", ((F.lit(1.0) if i == j else zero) - ahead) / F.col(f"l_{i}_{i}"))
    means = [f"m_{i}" for i in range(len(axes))]
    return reliable_checkpoint(centre.select("pool", *means, *[c for c in centre.columns if c.startswith("w_")]))


def distance(axes: dict[str, float]) -> Column:
    """Squared Mahalanobis distance of a row from its pool's centre."""
    off = [F.col(axis) - F.col(f"m_{i}") for i, axis in enumerate(axes)]
    return sum((F.pow(sum((F.col(f"w_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(0.0)), F.lit(2.0)) for i in range(len(axes))), F.lit(0.0))


def estimate(rows: DataFrame, axes: list[str]) -> DataFrame:
    """Centre and covariance of each pool's rows."""
    pairs = [(i, j) for i in range(len(axes)) for j in range(i, len(axes))]
    return rows.groupBy("pool").agg(
        *[F.avg(a).alias(f"m_{i}") for i, a in enumerate(axes)],
        *[F.covar_pop(axes[i], axes[j]).alias(f"c_{i}_{j}") for i, j in pairs],
    )


def pools(group: Column, columns: list[str]) -> Column:
    """The pools that ``group`` belongs to: itself, then with one column less each time, and last all texts."""
    return F.array(*[
        F.struct(F.lit(depth).alias("depth"), *[F.when(F.lit(i < depth), group[c]).alias(c) for i, c in enumerate(columns)])
        for depth in range(len(columns), -1, -1)
    ])


def choose_pools(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``pool`` that judges each group: the smallest one with ``LEAST_TEXTS`` texts, or else all texts."""
    groups = rows.groupBy("group").agg(F.count("*").alias("texts")).select("group", "texts", F.explode(pools(F.col("group"), columns)).alias("pool"))
    enough = groups.groupBy("pool").agg(F.sum("texts").alias("held")).where((F.col("held") >= LEAST_TEXTS) | (F.col("pool.depth") == 0))
    return reliable_checkpoint(groups.join(enough, "pool").groupBy("group").agg(F.max("pool").alias("pool")))


def meet(rows: DataFrame, table: DataFrame, finest: int) -> DataFrame:
    """Join ``rows`` with a table of pools; those of a larger pool than a group meet in ``PARTS`` places."""
    larger = F.col("pool.depth") < finest
    part = F.when(larger, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(F.lit(0)).cast("int")
    parts = F.sequence(F.lit(0), F.when(larger, F.lit(PARTS - 1)).otherwise(F.lit(0)))
    return rows.withColumn("part", part).join(table.withColumn("part", F.explode(parts)), ["pool", "part"]).drop("part")


def outlier_distances(rows: DataFrame, axes: dict[str, float]) -> DataFrame:
    """Add ``distance``, squared and robust, to ``rows``.

    The first estimate is each pool's medians and quartile spreads. Every step
    then keeps the ``SHARE`` of each pool that lies nearest and estimates anew,
    which never raises the determinant. In the end distances are scaled so that
    half of a pool lies where half of a normal sample would.
    """
    columns = rows.schema["group"].dataType.names
    chosen = choose_pools(rows, columns)
    members = meet(
        rows.select("doc_id", *axes, F.explode(pools(F.col("group"), columns)).alias("pool")), chosen.select("pool").distinct(), len(columns)
    )
    measured = lambda centre: meet(members, centre, len(columns)).withColumn("distance", distance(axes))
    quartiles = members.groupBy("pool").agg(*[F.percentile_approx(a, [0.25, 0.5, 0.75], 10000).alias(f"q_{i}") for i, a in enumerate(axes)])
    spread = lambda i: F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2.0))
    centre = quartiles.select(
        "pool", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(axes))],
        *[(spread(i) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in range(len(axes)) for j in range(i, len(axes))],
    )
    for _ in range(STEPS):
        near = measured(whitened(centre, axes))
        reach = near.groupBy("pool").agg(F.percentile_approx("distance", SHARE, 10000).alias("reach"))
        centre = estimate(meet(near, reach, len(columns)).where("distance <= reach"), list(axes))
    centre = whitened(centre, axes)
    # About the median of a chi-squared variable with as many degrees of freedom as there are axes.
    usual = len(axes) * (1 - 2 / (9 * len(axes))) ** 3
    scale = measured(centre).groupBy("pool").agg((F.percentile_approx("distance", 0.5, 10000) / usual).alias("scale"))
    judged = meet(rows.join(chosen, "group"), centre.join(scale, "pool"), len(columns))
    return judged.withColumn("distance", distance(axes) / F.greatest("scale", F.lit(1.0))).select(*rows.columns, "distance")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """The counts of every whole text and what the rules make of it.

    Returns one row per input row, repeated rows included: ``doc_id``, the
    counts of :func:`statistics`, ``base_failed`` (under 10 words, or over a
    fifth of them repeated), ``distance`` (NULL if that failed) and ``kept``.
    NULL languages and sources form groups of their own.
    """
    counted = reliable_checkpoint(statistics(docs, id_col, text_col, group_cols))
    rate = lambda count: F.log1p(100 * F.col(count) / F.greatest("n_words", F.lit(1)))
    rows = counted.select(
        "*", ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        F.log1p("n_words").alias("log_words"), F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))).alias("word_length"),
        rate("n_symbols").alias("symbols"), rate("n_dup_lines").alias("copied_lines"), rate("n_repeat_words").alias("repeats"),
    )
    sound = outlier_distances(rows.where(~F.col("base_failed")), AXES)
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return sound.unionByName(failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).alias("kept"), "distance",
    )
