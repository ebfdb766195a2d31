"""Date parsing for exports that mix ISO and US month-first dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.functions.text import sql_of

ISO_FORM = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*$"
US_FORM = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"

# File names end in _YYYY_MM.csv; the period is that year and month.
PERIOD_SUFFIX = r"_(\d{4})_(0[1-9]|1[0-2])\.csv$"


def _re(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def parse_mixed_date_sql(c: str) -> str:
    """``YYYY-M-D`` or ``M/D/YYYY`` (outer white space ignored) as a date, else NULL.

    The text must match one of the two forms exactly and name a real
    calendar day; anything else is NULL rather than an error.
    """
    t = sql_of(c)
    return (f"CASE WHEN {t} RLIKE {_re(ISO_FORM)} THEN try_cast({t} AS DATE) "
            f"WHEN {t} RLIKE {_re(US_FORM)} THEN try_cast(regexp_replace({t}, {_re(US_FORM)}, '$3-$1-$2') AS DATE) END")


def parse_mixed_date(c: str) -> Column:
    return F.expr(parse_mixed_date_sql(c))


def _base_sql(c: str) -> str:
    return f"regexp_extract({sql_of(c)}, '([^/]*)$', 1)"


def period_start_sql(file_name: str) -> str:
    """First day of the period named by a file name's ``_YYYY_MM.csv`` suffix, else NULL."""
    base = _base_sql(file_name)
    return (f"CASE WHEN {base} RLIKE {_re(PERIOD_SUFFIX)} THEN try_to_date(concat("
            f"regexp_extract({base}, {_re(PERIOD_SUFFIX)}, 1), '-', "
            f"regexp_extract({base}, {_re(PERIOD_SUFFIX)}, 2), '-01'), 'yyyy-MM-dd') END")


def period_start(file_name: str) -> Column:
    return F.expr(period_start_sql(file_name))


def period_end(file_name: str) -> Column:
    """Last day of the period named by a file name, else NULL."""
    return F.expr(f"last_day({period_start_sql(file_name)})")


def table_of_file_sql(file_name: str) -> str:
    """The table part of a file name: its base name without ``_YYYY_MM.csv``."""
    base = _base_sql(file_name)
    return (f"CASE WHEN {base} RLIKE {_re(PERIOD_SUFFIX)} "
            f"THEN regexp_replace({base}, {_re(PERIOD_SUFFIX)}, '') END")


def table_of_file(file_name: str) -> Column:
    return F.expr(table_of_file_sql(file_name))
