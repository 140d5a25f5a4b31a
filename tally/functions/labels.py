"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(pct: Column | str) -> Column:
    """``pct`` as its shortest round-trip decimal text followed by '%'.

    A double always prints with a digit after the point ('50.0%', '55.56%').
    """
    pct = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(pct.cast("double").cast("string"), F.lit("%"))
