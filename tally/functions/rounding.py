"""Exact decimal rounding of integer ratios.

Dividing two integers in floating point and rounding the result can land on
the wrong side of a tie (23/40 is 0.575 exactly, but not in binary).  These
expressions round the exact quotient with integer arithmetic, then produce
the nearest double to the rounded decimal, so every engine that follows the
same recipe returns the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MODES = ("half_even", "half_up")


def round_ratio(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    scale: int = 1,
    mode: str = "half_even",
    wide: bool = False,
) -> Column:
    """Round ``scale * num / den`` to ``places`` decimals from the exact quotient.

    ``num`` and ``den`` are integer columns.  ``mode`` is ``half_even``
    (banker's rounding) or ``half_up`` (ties away from zero).  The result is a
    double; it is NULL when either input is NULL or ``den`` is 0.

    ``num`` times ``scale * 10**places`` must fit 64 bits, or 38 digits with
    ``wide``, which computes in decimals.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}, got {mode!r}")
    if places < 0:
        raise ValueError("places must be non-negative")
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    factor = scale * 10**places
    n = num.cast("decimal(38,0)") * F.lit(factor).cast("decimal(10,0)") if wide else num.cast("long") * F.lit(factor).cast("long")
    d = den.cast("decimal(38,0)" if wide else "long")
    negative = (n < 0) != (d < 0)
    a = F.abs(n)
    b = F.abs(d)
    q = F.call_function("div", a, F.when(b != 0, b))
    r = a % F.when(b != 0, b)
    if mode == "half_even":
        tie_up = (q % 2) == 1
    else:
        tie_up = F.lit(True)
    up = F.when((r > b - r) | ((r == b - r) & tie_up), F.lit(1)).otherwise(F.lit(0))
    magnitude = (q + up).cast("double") / F.lit(float(10**places))
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed)
