"""Column expressions shared by the analyses."""

from tally.functions.labels import percent_label
from tally.functions.rounding import round_ratio
from tally.functions.words import WORD_PATTERN, word_tokens
from tally.functions.years import parse_year

__all__ = [
    "WORD_PATTERN",
    "parse_year",
    "percent_label",
    "round_ratio",
    "word_tokens",
]
