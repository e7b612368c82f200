"""Guarded parsing of all-text ERP values.

The ERP exports every value as text, and one malformed row must never fail a
refresh: numbers are cast only when the trimmed text has the expected shape,
and anything else becomes null (or zero, where the rule says so).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned amount such as 24.99 or 12 (no sign, no exponent, no commas).
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]+)?$"
# A signed quantity such as -3 or 12.000.
SIGNED_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

PRICE = "decimal(12,4)"
MONEY = "decimal(12,2)"
QUANTITY = "decimal(24,6)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim spaces only (tabs and newlines stay), like SQL ``btrim``."""
    return F.trim(col(c))


def blank_to_null(c) -> Column:
    """Space-trimmed text, or null when nothing is left."""
    t = strip(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    return col(c).isNull() | (strip(c) == "")


def is_amount(c) -> Column:
    """True when the space-trimmed text is an unsigned amount (null stays null)."""
    return strip(c).rlike(AMOUNT_PATTERN)


def amount(c, dtype: str = PRICE) -> Column:
    """The space-trimmed text as a decimal when it is a valid amount, else null."""
    t = strip(c)
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast(dtype))


def exact_amount(c, dtype: str = PRICE) -> Column:
    """The text as a decimal only when it is an amount exactly as written."""
    return F.when(col(c).rlike(AMOUNT_PATTERN), col(c).try_cast(dtype))


def signed_or_zero(c, dtype: str = QUANTITY) -> Column:
    """A signed decimal read from trimmed text; blank or malformed counts as 0."""
    t = strip(c)
    return F.coalesce(F.when(t.rlike(SIGNED_PATTERN), t.try_cast(dtype)), F.lit(0).cast(dtype))


def norm_key(c) -> Column:
    """Upper-cased, space-trimmed key used to match codes typed by people."""
    return F.upper(strip(c))


#: Closes the array in which a text is parsed; no real text holds it.
_END = "<end of json text>"


def with_end(c) -> Column:
    """The text parsed as the first element of an array that ``_END`` closes, or null.

    Parsing alone accepts text after the value; then ``_END`` isn't the second
    element. Repeated keys are valid JSON; sessions need
    ``spark.sql.variant.allowDuplicateKeys`` for that.
    """
    return F.try_parse_json(F.concat(F.lit("["), col(c), F.lit(f',"{_END}"]')))


def is_whole(parsed: Column) -> Column:
    """True when the text of ``with_end`` was exactly one JSON value; null text is not."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _END, F.lit(False))


def is_json(c) -> Column:
    """True when the text is exactly one JSON value."""
    return is_whole(with_end(c))
