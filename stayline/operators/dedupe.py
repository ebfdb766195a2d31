"""Keeping one row per key: the latest delivery, or the latest state of an entity.

Both are written as a grouped ``max`` over a struct whose leading fields are
the ordering and whose remaining fields carry the row.  That is an ordinary
aggregate with a map-side partial step, so a key with millions of repeated
rows is reduced before the shuffle instead of being sorted in one task, as
a ``row_number`` window would require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import INGESTED_AT, SOURCE_FILE
from stayline.functions.text import ident


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULLs equal): the row greatest by ``order``, all columns kept.

    ``order`` items are column names or SQL expressions in parentheses.
    Remaining ties are broken by the other column values, so the choice is
    deterministic.  In the ordering a NULL ranks below every value.
    """
    keys = list(keys)
    # A column that orders the rows is not carried a second time.
    at = {c: f"__o{i}" for i, c in reversed(list(enumerate(order)))}
    carried = [c for c in df.columns if c not in keys and c not in at]
    fields = [f"{o if o.startswith('(') else ident(o)} AS __o{i}" for i, o in enumerate(order)]
    fields += [f"{ident(c)} AS {ident(c)}" for c in carried]
    best = df.groupBy(*keys).agg(F.expr(f"max(struct({', '.join(fields)}))").alias("__best"))
    out = [ident(c) if c in keys else f"__best.{ident(at.get(c, c))} AS {ident(c)}" for c in df.columns]
    return best.selectExpr(*out)


def dedupe_latest_by_key(df: DataFrame, keys: Sequence[str], few_repeats: bool = False) -> DataFrame:
    """Keep per key the row of the most recent delivery (greatest ingested_at, then source_file).

    ``few_repeats``: most keys stand on one row, so a step before the shuffle
    would sort all rows and leave nearly as many.  They are shuffled at once.
    """
    return latest_per_key(df.repartition(*keys) if few_repeats else df, keys, [INGESTED_AT, SOURCE_FILE])
