"""Word tokens as produced by splitting on runs of non-word characters.

Word characters are the ASCII letters, digits and underscore, so 'café'
yields 'caf' and "it's" yields 'it' and 's'.  Splitting a line on runs of
other characters keeps one empty leading part when the line is empty or
starts with separators followed by a word, and drops trailing empty parts,
so a line of separators only yields nothing.  The helpers reproduce exactly
that, on the JVM, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of these characters (ASCII word characters).
WORD_PATTERN = "[A-Za-z0-9_]+"
# A line whose first word follows at least one separator.
_LEADING_SEPARATORS = "^[^A-Za-z0-9_]+[A-Za-z0-9_]"


def word_tokens(line: Column | str, keep_empty: bool = True, lower: bool = True) -> Column:
    """Array of the words of ``line``, in order.

    With ``keep_empty`` an empty line, or one whose first word follows
    leading separators, contributes one empty word ``''`` first.  With
    ``lower`` words are lower-cased after splitting (the words are ASCII, so
    folding before or after makes no difference to the letters kept).
    """
    line = F.col(line) if isinstance(line, str) else line
    words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
    if lower:
        words = F.transform(words, lambda w: F.lower(w))
    if keep_empty:
        leading = (line == F.lit("")) | line.rlike(_LEADING_SEPARATORS)
        words = F.when(leading, F.concat(F.array(F.lit("")), words)).otherwise(words)
    return words
