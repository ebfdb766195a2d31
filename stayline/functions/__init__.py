"""Column expressions for parsing and normalising raw export values.

All of them are built from Spark's own functions (written as SQL text, one
JVM call per expression), so they run inside whole-stage code generation
with no Python in the data path.
"""

from stayline.functions.dates import parse_mixed_date, period_end, period_start
from stayline.functions.labels import care_level_code
from stayline.functions.numbers import parse_decimal, whole_number_of
from stayline.functions.rates import keyed_rate
from stayline.functions.rounding import rounded_ratio
from stayline.functions.text import null_tokens_to_null, strip_outer_space

__all__ = [
    "care_level_code",
    "keyed_rate",
    "null_tokens_to_null",
    "parse_decimal",
    "parse_mixed_date",
    "period_end",
    "period_start",
    "rounded_ratio",
    "strip_outer_space",
    "whole_number_of",
]
