"""Reading a role-to-rate card held as a literal map in a string.

A rate card looks like ``{'Caregiver': 17.5, "Med Tech": 21}``: quoted keys,
literal values, an optional trailing comma.  One regular expression validates
the card as a whole and finds the last entry whose key equals the row's role,
which gives the rate.  Any other shape, a missing role or a non-numeric value
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.config import DECIMAL
from stayline.functions.text import sql_of

# What a key or value has taken is never given back (``*+``, ``++``), as no other split of a card could match.
_KEY = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_NUMBER = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"
_VALUE = rf"""(?:{_NUMBER}|None|True|False|'[^'\\]*+'|"[^"\\]*+")"""
_ENTRY = rf"{_KEY}\s*+:\s*+{_VALUE}"
# A role, the control character 1 and the card: the last entry under the role is found while the whole card is checked.
ROLE_IN_CARD = (rf"""^([\s\S]*?)\x01\s*+\{{\s*+(?:{_ENTRY}\s*+,\s*+)*(?={_KEY}\s*+:)(['"])\1\2\s*+:\s*+({_VALUE})"""
                rf"""\s*+(?:,\s*+{_ENTRY}\s*+)*+,?+\s*+\}}\s*+$""")


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def keyed_rate_sql(card: str, role: str) -> str:
    """The numeric value under ``role`` in a stringified map, as ``decimal(18,4)``."""
    found = f"regexp_extract(concat({sql_of(role)}, char(1), {sql_of(card)}), {_lit(ROLE_IN_CARD)}, 3)"
    return f"try_cast({found} AS {DECIMAL})"  # values that are no numbers, and no value, give NULL


def keyed_rate(card: str, role: str) -> Column:
    return F.expr(keyed_rate_sql(card, role))
