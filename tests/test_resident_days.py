"""Resident-days that reports compute from the stays' dates, against the daily census."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stayline import catalog
from stayline.operators.intervals import clip_intervals, days_per_version, split_by_month
from stayline.plans import access, metrics

START, END = dt.date(2025, 3, 10), dt.date(2025, 4, 15)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def wh(spark, sf0001):
    return catalog.warehouse(spark, sf0001)


@pytest.fixture(scope="module")
def census(wh):
    return wh.resident_days.join(wh.dim_community, "community_key").withColumn(
        "month", F.trunc("date", "month")).cache()


@pytest.fixture(scope="module")
def some_ids(wh):
    return [r[0] for r in wh.communities.select("community_id").orderBy("community_id").limit(2).collect()]


def test_split_by_month_and_version(spark):
    stays = spark.sql("""SELECT * FROM VALUES
        ('a', DATE'2025-01-30', DATE'2025-03-02'), ('b', DATE'2025-02-28', DATE'2025-02-28')
        AS t(id, first, last)""")
    versions = spark.sql("""SELECT * FROM VALUES
        ('a', DATE'2025-01-31', DATE'2025-02-10', 'X'), ('a', DATE'2025-02-10', DATE'2025-02-10', 'Y'),
        ('a', DATE'2025-02-10', NULL, 'Z'), ('a', NULL, NULL, 'W') AS t(id, eff, end, level)""")
    months = split_by_month(stays, "first", "last")
    assert rows(months.select("id", F.month("month"), F.datediff("last", "first") + 1)) == [
        ("a", 1, 2), ("a", 2, 28), ("a", 3, 2), ("b", 2, 1)]
    levels = days_per_version(stays, versions, "id", "first", "last", "eff", "end", "level")
    assert rows(levels) == [("a", "X", 10), ("a", "Z", 21), ("a", None, 1), ("b", None, 1)]
    assert rows(clip_intervals(stays, "first", "last", dt.date(2025, 3, 1), None).select("id")) == [("a",)]


def test_monthly_days_equal_the_daily_census(wh, census):
    inside = census.where(F.col("date").between(*map(F.lit, wh.window)))
    by_month = inside.groupBy("community_id", "month").count()
    assert rows(metrics.monthly_occupancy(wh).select("community_id", "month", "occupied_resident_days")) == rows(by_month)
    by_level = inside.groupBy("community_id", "month", "care_level").count()
    assert rows(metrics.census_by_care_level_month(wh)) == rows(by_level)
    rates = metrics.incident_rate_by_care_level(wh).select("community_id", "care_level", "resident_days")
    assert rows(rates) == rows(census.groupBy("community_id", "care_level").count())


def test_scoped_reports_count_only_their_days(wh, census, some_ids):
    inside = census.where(F.col("community_id").isin(some_ids) & F.col("date").between(START, END))
    by_month = rows(inside.groupBy("community_id", "month").count())
    assert len(by_month) > 0
    occupancy = access.occupancy_scoped(wh, some_ids, START, END)
    assert rows(occupancy.select("community_id", "month", "occupied_resident_days")) == by_month
    incidents = access.incidents_summary(wh, some_ids, START, END)
    assert rows(incidents.select("community_id", "resident_days")) == rows(inside.groupBy("community_id").count())
    labor = access.labor_cost_scoped(wh, some_ids, START, END).select("community_id", "month", "resident_days")
    assert set(rows(labor)) <= set(by_month)
    for report in (access.occupancy_scoped, access.incidents_summary, access.labor_cost_scoped):
        assert report(wh, []).count() == 0, report.__name__


def test_requests_see_what_the_single_report_shows(spark, wh, some_ids):
    # Requests made up for this test: everything without dates, and one community for a part of two months.
    requests = spark.createDataFrame(
        [(1, "corporate_admin", None, None, None, None, None, None),
         (2, "corporate_admin", None, None, some_ids[0], None, START, END)],
        "request_id long, role string, grant_region string, grant_community_id string, "
        "req_community_id string, req_region string, start_date date, end_date date")
    found = access.scoped_occupancy_by_request(wh, requests).drop("occupancy_rate_pct")
    columns = ["community_id", "month", "occupied_resident_days"]
    for number, scope in ((1, (None,)), (2, ([some_ids[0]], START, END))):
        expected = access.occupancy_scoped(wh, *scope).select(*columns)
        assert rows(found.where(F.col("request_id") == number).select(*columns)) == rows(expected)


def test_no_report_expands_stays_to_days(wh):
    for report in (metrics.monthly_occupancy, metrics.incident_rate_by_care_level, access.incidents_summary):
        plan = report(wh)._jdf.queryExecution().optimizedPlan().toString()
        assert "sequence(admit_date" not in plan, report.__name__
