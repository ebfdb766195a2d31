"""Exact numeric parsing for raw strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.config import DECIMAL
from stayline.functions.text import sql_of

# Optional sign, digits, optional point with digits; white space around them is ignored, by the cast too.
PLAIN_NUMBER = r"^\s*+[+-]?\d++(\.\d++)?\s*+$"


def parse_decimal_sql(c: str) -> str:
    """A plain decimal number as ``decimal(18,4)``; words, symbols and blanks give NULL."""
    t = sql_of(c)
    pattern = "'" + PLAIN_NUMBER.replace("\\", "\\\\") + "'"
    return f"CASE WHEN {t} RLIKE {pattern} THEN try_cast({t} AS {DECIMAL}) END"


def parse_decimal(c: str) -> Column:
    return F.expr(parse_decimal_sql(c))


def whole_number_sql(value_sql: str) -> str:
    """The value as a long when it is a whole number (``3.0`` is 3), else NULL."""
    v = sql_of(value_sql)
    return f"CASE WHEN {v} = floor({v}) THEN CAST({v} AS BIGINT) END"


def whole_number_of(c: str) -> Column:
    """Parse ``c`` as a decimal and keep it only when whole, as a long."""
    return F.expr(whole_number_sql("(" + parse_decimal_sql(c) + ")"))
