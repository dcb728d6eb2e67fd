"""Text helpers: match-key normalisation, location states, device platforms."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from playmart.functions.typing import strip_ws


def _make_normaliser():
    """Build the normalising UDF as a closure, so executors need no copy of this package."""

    def normalise(values: pd.Series) -> pd.Series:
        import unicodedata

        def one(v):
            if v is None:
                return None
            return " ".join(unicodedata.normalize("NFC", v).lower().split())

        return values.map(one)

    return pandas_udf(normalise, T.StringType())


# Unicode NFC, full lower case, trim and collapse inner white space. Spark has
# no built-in Unicode normalisation, so this one step runs as an Arrow-batched
# pandas UDF; NULL stays NULL.
normalise_key = _make_normaliser()


def row_digest(rows: DataFrame) -> Column:
    """SHA-256 over all columns of ``rows``, the same for rows that ``distinct`` takes for equal."""
    texts = [(F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)).cast("string") for c, kind in rows.dtypes]  # -0.0 is 0.0
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def state_of(location: Column) -> Column:
    """The text after the last ``", "`` of a location, trimmed; NULL if absent."""
    return F.when(F.instr(location, ", ") > 0, strip_ws(F.substring_index(location, ", ", -1)))


# Device platform rules, checked in this order; the first substring found wins.
PLATFORM_RULES = (
    ("iOS", ("iPhone", "iPad")),
    ("Android", ("Android",)),
    ("Windows", ("Windows NT",)),
    ("Mac", ("Macintosh",)),
    ("Linux", ("Linux",)),
)


def platform_of(user_agent: Column) -> Column:
    """Platform name from a user-agent string; ``Other`` when no rule matches."""
    expr = None
    for name, needles in PLATFORM_RULES:
        cond = None
        for needle in needles:
            hit = user_agent.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return F.when(user_agent.isNull(), None).otherwise(expr.otherwise("Other"))
