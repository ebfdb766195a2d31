"""A finished refresh as a source of reports, reading CSV exports, and landing by stream."""

import os

import pytest
from pyspark.sql import functions as F

from stayline import catalog
from stayline.plans import access, metrics, quality
from stayline.plans.refresh import Refresh, open_warehouse
from stayline.sources.tables import Inputs
from stayline.streaming.landing import newest_deliveries


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def published(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    Refresh(Inputs(spark, sf0001), root).run()
    return open_warehouse(spark, root)


def test_reports_on_published_tables_equal_a_fresh_build(spark, sf0001, published):
    fresh = catalog.warehouse(spark, sf0001)
    assert published.window == fresh.window
    for report in (metrics.monthly_occupancy, metrics.labor_cost_per_resident_day,
                   metrics.incident_rate_by_care_level, access.reviews_summary):
        assert same_rows(report(published), report(fresh)), report.__name__


def test_checks_on_published_tables(published):
    counts = quality.check_row_counts(published).collect()
    assert {r["status"] for r in counts} == {"pass"} and len(counts) == 8
    overlap = quality.check_interval_overlap(published).first()
    kept = published.spark.read.parquet(os.path.join(published.workdir, "lease_overlaps"))
    assert kept.columns == ["lease_id", "resident_id"] and kept.count() == overlap["violations"]


def test_row_counts_notice_a_lossy_deduplication(spark, sf0001):
    wh = catalog.warehouse(spark, sf0001)
    reviews = wh.reviews
    lost = reviews.clean.agg(F.min("review_id")).first()[0]
    wh.provide_cleaned("reviews", reviews.clean.where(F.col("review_id") != lost), reviews.rejects)
    failed = quality.check_row_counts(wh).where("status = 'fail'").collect()
    assert [(r["check"], r["violations"]) for r in failed] == [("row_count_reconciliation[reviews]", 1)]


def test_late_old_delivery_does_not_replace_a_newer_one(spark):
    schema = "id string, source_file string, ingested_at timestamp_ntz"
    day = "TIMESTAMP_NTZ'2025-01-0{}'".format
    rows = spark.sql(f"SELECT * FROM VALUES ('a', 'f', {day(1)}), ('b', 'f', {day(3)}), ('c', 'g', {day(1)}) "
                     "AS t(id, source_file, ingested_at)").to(spark.createDataFrame([], schema).schema)
    assert {r["id"] for r in newest_deliveries(rows, None).collect()} == {"b", "c"}
    landed = rows.where("id = 'b'").withColumn("source_file", F.lit("g"))
    assert {r["id"] for r in newest_deliveries(rows, landed).collect()} == {"b"}
