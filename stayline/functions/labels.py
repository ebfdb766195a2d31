"""Care-level label canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.config import CARE_LEVEL_CODES
from stayline.functions.text import quote, strip_outer_space_sql


def care_level_code_sql(c: str) -> str:
    """IL, AL or MC for a known label in any case and outer spacing, else NULL."""
    label = f"lower({strip_outer_space_sql(c)})"
    labels = {code: ", ".join(quote(k) for k, v in CARE_LEVEL_CODES.items() if v == code)
              for code in dict.fromkeys(CARE_LEVEL_CODES.values())}
    return "CASE " + " ".join(f"WHEN {label} IN ({known}) THEN {quote(code)}" for code, known in labels.items()) + " END"


def care_level_code(c: str) -> Column:
    return F.expr(care_level_code_sql(c))
