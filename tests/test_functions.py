import datetime as dt
import time
from decimal import Decimal

from stayline.functions import (
    care_level_code,
    keyed_rate,
    parse_decimal,
    parse_mixed_date,
    rounded_ratio,
    whole_number_of,
)
from stayline.functions.dates import period_start, table_of_file


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr).collect()]


def test_mixed_dates(spark):
    got = one_column(spark, ["2025-01-02", "1/2/2025", "2025-02-30", None, " 2025-1-2\t",
                             "13/45/2025", "2025-001-02", "02/29/2024", "NA", "", "20250102"],
                     parse_mixed_date("x"))
    d = dt.date
    assert got == [d(2025, 1, 2), d(2025, 1, 2), None, None, d(2025, 1, 2), None, None,
                   d(2024, 2, 29), None, None, None]


def test_plain_decimals(spark):
    got = one_column(spark, ["7", "7.0", "7.5", "-4", " 4547.00 ", "five", "1,000", "$5", "", "7."],
                     parse_decimal("x"))
    assert got == [Decimal("7"), Decimal("7"), Decimal("7.5"), Decimal("-4"), Decimal("4547"),
                   None, None, None, None, None]


def test_whole_numbers(spark):
    got = one_column(spark, ["3", "3.0", "3.5", "NA", "0"], whole_number_of("x"))
    assert got == [3, 3, None, None, 0]


def test_care_levels(spark):
    got = one_column(spark, [" Memory Care ", "assisted", "hospice", "IL", "independent living",
                             " assisted\t", "assisted-living", "memory  care", "Mémoire"],
                     care_level_code("x"))
    assert got == ["MC", "AL", None, "IL", "IL", "AL", None, None, None]


def test_keyed_rate(spark):
    rows = [
        ("{'RN': 40}", "RN"), ("{'RN': 40}", "LPN"), ("18", "RN"),
        ("{'Caregiver': 17.5, \"Med Tech\": 21}", "Med Tech"), ("{'RN': 40,}", "RN"),
        ("{'RN': None}", "RN"), ("{}", "RN"), ("{'RN': 1, 'RN': 2}", "RN"), ("['RN', 40]", "RN"),
        ("{'RN' 40}", "RN"), ("{'rn': 40}", "RN"), (None, "RN"),
    ]
    df = spark.createDataFrame(rows, "card string, role string")
    got = [r[0] for r in df.select(keyed_rate("card", "role")).collect()]
    assert got == [Decimal("40"), None, None, Decimal("21"), Decimal("40"), None, None,
                   Decimal("2"), None, None, None, None]


def test_keyed_rate_reads_whole_entries(spark):
    rows = [
        ("{'x': \"'RN': 3}\"}", "RN"), ("{'RN': 1, 'RN': None}", "RN"), ("{'a\"b': 3}", 'a"b'), ("{'a'b': 3}", "a'b"),
        ("{'RN': '7'}", "RN"), ("{'RN': 40}", "RN\n"), ("{'': 4}", ""), ("{'RN': 40}", None), ("{'$1': 1e1,}", "$1"),
    ]
    df = spark.createDataFrame(rows, "card string, role string")
    got = [r[0] for r in df.select(keyed_rate("card", "role")).collect()]
    assert got == [None, None, Decimal("3"), None, None, None, Decimal("4"), None, Decimal("10")]


def test_values_are_read_without_lists_built_for_each_row(spark):
    df = spark.createDataFrame([], "card string, role string, level string, day string")
    typed = df.select(keyed_rate("card", "role"), care_level_code("level"), parse_mixed_date("day"))
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f in plan for f in ("map(", "regexp_extract_all", "lambdafunction", "gettimestamp"))


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 3), (0, 4), (1, 0), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 1.67, 0.0, None, 0.67]


def test_period_from_file_name(spark):
    df = spark.createDataFrame([("b/leads_2025_03.csv",), ("b/leads_2025_13.csv",), ("x.csv",)], "f string")
    got = df.select(period_start("f"), table_of_file("f")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 1), "leads"), (None, None), (None, None)]


def test_long_broken_values_are_rejected_at_once(spark):
    # Made-up values: numbers of 150,000 digits with a letter at their end.
    digits = "7" * 150_000
    df = spark.createDataFrame([("RN", f"{{'RN': {digits}x}}", f"{digits}x")], "role string, card string, hours string")
    start = time.monotonic()
    assert tuple(df.select(keyed_rate("card", "role"), parse_decimal("hours")).first()) == (None, None)
    assert time.monotonic() - start < 5
