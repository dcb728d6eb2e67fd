"""Comparable rows of results."""

from __future__ import annotations


def normalise(value):
    """Comparable form of a result value: decimals and floats rounded, NaN as None."""
    import decimal
    import math

    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of(df, columns=None):
    """Sorted, normalised rows of a Spark DataFrame."""
    columns = columns or df.columns
    return sorted((tuple(normalise(r[c]) for c in columns) for r in df.collect()), key=repr)
