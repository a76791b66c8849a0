"""Number checks that stay inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX = 1.7976931348623157e308

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def is_finite(c: Column) -> Column:
    """True for non-null, non-NaN, non-infinite doubles (NaN sorts above all)."""
    return c.isNotNull() & c.between(-_MAX, _MAX)


def decimal_or_null(s: Column) -> Column:
    """Parse a plain decimal string to double; anything else is null."""
    return F.when(s.rlike(DECIMAL_RE), s.try_cast("double"))


def integer_or_null(s: Column, type_: str = "bigint") -> Column:
    """Parse an integer string; non-integers and overflow give null."""
    return F.when(s.rlike(INTEGER_RE), s.try_cast(type_))


def plain_decimal(number: Column) -> Column:
    """A finite double as text with a fractional part and no exponent; all digits stay."""
    text = number.cast("double").cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.split_part(text, F.lit("E"), F.lit(1)), "[-.]", "")
    exponent = F.split_part(text, F.lit("E"), F.lit(2)).try_cast("int")
    whole = exponent + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), whole + 1), "0")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    large = F.concat(sign, F.substr(padded, F.lit(1), whole), F.lit("."), F.substr(padded, whole + 1))
    return F.when(exponent.isNull(), text).when(exponent < 0, small).otherwise(large)
