"""Typing of raw values on load.

Raw values arrive as text: a decoded log keeps ``userId`` as a string, and the
raw JSON loaders read every field as the text of its JSON value. These helpers
turn such text into the staging column's type and flag the values that cannot
be typed, all as built-in expressions that stay inside whole-stage codegen.

Rules:

- Surrounding white space is ignored. Text that is empty after trimming is a
  NULL for numeric columns, not an error.
- Integer columns take any number (``7``, ``"7"``, ``"7.0"``, ``1.5E12``)
  whose value is whole and fits the column type; anything else is an error.
- Floating-point columns take any number or numeric text.
- The catalog's duration is truncated toward zero to whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.schemas import DURATION_TYPE

# Wide enough for every 64-bit integer plus a fraction, so that whole-number
# checks happen on exact decimal values.
_EXACT = T.DecimalType(38, 18)

_INTEGER_BOUNDS = {
    "int": (-(2 ** 31), 2 ** 31 - 1),
    "bigint": (-(2 ** 63), 2 ** 63 - 1),
}


# A decimal number: Spark's casts alone also take "12d", "0x1p3" and "NaN".
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Digits alone, too few to overflow any integer column; most numbers are such.
DIGITS = r"^[0-9]{1,9}\z"
# A number without exponent whose fraction, however long, has another digit than 0.
FRACTION = r"^[^eE]*\.[0-9]*[1-9][0-9]*$"


# The characters trimmed as white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True when the text is NULL or holds only white space."""
    return text.isNull() | (strip_ws(text) == "")


def number_text(text: Column) -> Column:
    """The trimmed text if it is a decimal number, else NULL."""
    return F.when(strip_ws(text).rlike(NUMBER), strip_ws(text))


def has_fraction(number: Column) -> Column:
    """Whether a decimal number given as trimmed text has a fraction, however small or long."""
    mantissa = F.regexp_replace(number, "[eE].*$", "")
    places = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)$", 1))
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    significant = F.rtrim(digits, F.lit("0"))
    exponent = F.regexp_extract(number, "[eE](.*)$", 1).try_cast("int")
    # The last digit that is not 0 stands this many places left of the point.
    place = exponent - places + F.length(digits) - F.length(significant)
    return F.when(number.rlike("[eE]"), (significant != "") & (place < 0)).otherwise(number.rlike(FRACTION))


def whole_number(text: Column, type_name: str) -> tuple[Column, Column]:
    """Type text as a whole number of ``type_name`` (``int`` or ``bigint``).

    Returns ``(value, failed)``: ``value`` is NULL for blank or failing text and
    ``failed`` is true exactly for non-blank text that is no whole number in range.
    """
    low, high = _INTEGER_BOUNDS[type_name]
    exact = number_text(text).try_cast(_EXACT)
    good = (
        exact.isNotNull()
        & ~has_fraction(strip_ws(text))
        & (exact == F.floor(exact))
        & (exact >= F.lit(low).cast(_EXACT))
        & (exact <= F.lit(high).cast(_EXACT))
    )
    blank = is_blank(text)
    plain = text.rlike(DIGITS)
    value = F.when(plain, text.try_cast(type_name)).when(~blank & good, exact.cast(type_name))
    failed = F.when(plain, False).otherwise(~blank & ~F.coalesce(good, F.lit(False)))
    return value, failed


def whole_double(number: Column, type_name: str = "bigint") -> tuple[Column, Column]:
    """Type a floating-point value as a whole number, flagging fractions and overflow."""
    low, high = _INTEGER_BOUNDS[type_name]
    good = (
        ~F.isnan(number)
        & (number == F.floor(number))
        & (number >= F.lit(float(low)))
        & (number < F.lit(float(high) + 1.0))
    )
    value = F.when(good, number.cast(type_name))
    failed = number.isNotNull() & ~F.coalesce(good, F.lit(False))
    return value, failed


def any_double(text: Column) -> tuple[Column, Column]:
    """Type text as a double; blank text is NULL, non-numeric text fails."""
    value = number_text(text).try_cast(T.DoubleType())
    blank = is_blank(text)
    failed = ~blank & value.isNull()
    return F.when(~blank, value), failed


def truncate_decimal(number: Column) -> Column:
    """Truncate toward zero to the duration type (218.93 -> 218, -0.5 -> 0)."""
    exact = number.try_cast(_EXACT)
    whole = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact))
    return whole.try_cast(DURATION_TYPE)


def duration_from_text(text: Column) -> tuple[Column, Column]:
    """Type a duration given as text: any number, truncated to whole seconds."""
    exact = number_text(text).try_cast(_EXACT)
    value = truncate_decimal(exact)
    blank = is_blank(text)
    failed = ~blank & value.isNull()
    return F.when(~blank, value), failed


def user_id(text: Column) -> Column:
    """The typed user ID of a decoded log row: an int, or NULL when blank or invalid."""
    return whole_number(text, "int")[0]
