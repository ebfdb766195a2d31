"""Exact ratios rounded half away from zero.

Rounding a floating-point quotient can disagree between engines on values
that sit on a tie; integer arithmetic cannot.  With ``n`` and ``d`` exact
integers and ``d > 0``, ``round(n / d, k)`` half away from zero equals
``sign(n) * ((2 * 10^k * |n| + d) div (2 * d)) / 10^k``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio_sql(num: str, den: str, digits: int, num_scale: int = 0,
                      as_decimal: bool = False) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` may be a decimal with ``num_scale`` fractional digits; ``den`` is a
    positive whole count.  NULL when ``den`` is NULL or not positive.  The
    result is a double, or ``decimal(38, digits)`` when ``as_decimal``.
    """
    w = "decimal(38,0)"
    n = f"CAST(abs({num}) * {10 ** num_scale} AS {w})"
    d = f"CAST(CAST({den} AS {w}) * {10 ** num_scale} AS {w})"
    top = f"(CAST({2 * 10 ** digits} AS {w}) * {n} + {d})"
    bottom = f"(CAST(2 AS {w}) * {d})"
    # Exact floor division of non-negative decimals: subtract the remainder first.
    q = f"CAST(({top} - {top} % {bottom}) / {bottom} AS {w})"
    signed = f"CASE WHEN {num} < 0 THEN -{q} ELSE {q} END"
    out_type = f"decimal(38,{digits})" if as_decimal else "double"
    return (f"CASE WHEN {den} > 0 THEN CAST(CAST({signed} AS {w}) / {10 ** digits} "
            f"AS {out_type}) END")


def rounded_ratio(num: str, den: str, digits: int, num_scale: int = 0,
                  as_decimal: bool = False) -> Column:
    return F.expr(rounded_ratio_sql(num, den, digits, num_scale, as_decimal))
