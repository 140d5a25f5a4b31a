"""Lenient reading of a year stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a number: optional sign, digits, optional fraction.
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# White space stripped before reading: ASCII control characters and space.
_EDGE_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_year(text: Column | str) -> Column:
    """Integer part of ``text`` when it reads as a number, else NULL.

    Leading and trailing white space is ignored, so ' 2017.0' gives 2017;
    '', 'unknown' and 'N/A' give NULL, as does a value outside the 32-bit
    integer range.
    """
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(text, _EDGE_SPACE, "")
    whole = F.regexp_extract(stripped, r"^[+-]?[0-9]+", 0)
    return F.when(stripped.rlike(_NUMBER), whole.try_cast("int"))
