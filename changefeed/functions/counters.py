"""Reading counter values stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a stored counter before it is read.
_BLANKS = " \t\n\r\f\u000b"


def parse_count(text: Column) -> Column:
    """Base-10 integer held in ``text`` after trimming white space; null when it is none.

    An optional sign is allowed; decimals, exponents, ``NaN`` and empty text
    give null, as does a value beyond the range of a bigint.
    """
    trimmed = F.trim(text, F.lit(_BLANKS))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast("bigint"))


def parse_count_or_zero(text: Column) -> Column:
    """:func:`parse_count`, with 0 in place of anything that is not an integer."""
    return F.coalesce(parse_count(text), F.lit(0).cast("bigint"))
