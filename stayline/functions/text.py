"""String clean-up expressions.

Expressions are written as Spark SQL text and turned into columns with one
call, which keeps plan construction cheap for wide tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.config import NULL_TOKENS


def quote(s: str) -> str:
    """A Spark SQL string literal for ``s``."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted Spark SQL column reference."""
    return "`" + name.replace("`", "``") + "`"


def sql_of(c) -> str:
    """SQL text for a column name (quoted) or pass SQL text through when wrapped in parentheses."""
    return c if c.startswith("(") else ident(c)


def strip_outer_space_sql(c: str) -> str:
    """Remove white space at both ends (``trim`` alone leaves tabs and line breaks)."""
    return f"regexp_replace({sql_of(c)}, '^\\\\s+|\\\\s+$', '')"


def strip_outer_space(c: str) -> Column:
    return F.expr(strip_outer_space_sql(c))


def null_tokens_sql(c: str) -> str:
    """NULL when the raw value is exactly one of the export's null tokens."""
    tokens = ", ".join(quote(t) for t in NULL_TOKENS)
    return f"CASE WHEN {sql_of(c)} IN ({tokens}) THEN NULL ELSE {sql_of(c)} END"


def null_tokens_to_null(c: str) -> Column:
    return F.expr(null_tokens_sql(c))
