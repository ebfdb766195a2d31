"""Redelivered files: the records they change and the occupancy reported before them."""

import pytest
from pyspark.sql import functions as F

from stayline import catalog
from stayline.config import SOURCE_COLUMNS
from stayline.plans import revisions
from stayline.plans.refresh import declared_columns, scan_star_table
from stayline.sources.tables import Inputs

FILE = "b1/reviews_2025_01.csv"  # deliveries made up for these tests


def test_added_removed_and_changed_records(spark):
    columns = SOURCE_COLUMNS["reviews"]
    inputs = Inputs(spark, "unused")
    for table, names in SOURCE_COLUMNS.items():
        inputs.override(table, spark.createDataFrame([], ", ".join(f"{c} string" for c in names)
                                                     + ", source_file string, ingested_at timestamp"))

    def row(review, rating, day, **values):
        return {**dict.fromkeys(columns), "review_id": review, "rating": rating, "source_file": FILE, "day": day, **values}

    rows = [row("same", "4", 1), row("same", "4", 2), row("same", "4", 2), row("gone", "1", 1), row("new", "2", 2),
            row("worse", "5", 1), row("worse", "1", 2), row("token", "NA", 1), row("token", None, 2),
            row("oldest", "3", 0), row("gone", "1", 0)]
    schema = ", ".join(f"{c} string" for c in columns) + ", source_file string, day int"
    inputs.override("reviews", spark.createDataFrame(rows, schema).withColumn(
        "ingested_at", F.expr("timestamp'2025-02-01' + make_interval(0, 0, 0, day)")).drop("day"))
    deliveries = [(FILE, "reviews", d) for d in (0, 1, 2)] + [("b1/leads_2025_01.csv", "leads", 0)]
    inputs.override("export_files", spark.createDataFrame(deliveries, "file_name string, table_name string, day int").withColumn(
        "delivered_at", F.expr("timestamp'2025-02-01' + make_interval(0, 0, 0, day)")))
    found = {r["record_id"]: (r["change"], r["changed_columns"]) for r in revisions.revised_file_changes(inputs).collect()}
    assert found == {"gone": ("removed", None), "new": ("added", None), "worse": ("changed", ["rating"])}


def test_the_latest_unrevised_month_is_unchanged(spark, sf0001):
    rows = catalog.occupancy_restatement(spark, sf0001).collect()
    assert len({(r["community_id"], r["month"]) for r in rows}) == len(rows) and len({r["month"] for r in rows}) == 6
    last = [r for r in rows if r["month"] == max(r["month"] for r in rows)]
    assert all(r["reported_resident_days"] == r["current_resident_days"] and r["change_pct_points"] == 0 for r in last)


def test_missing_and_empty_tables_scan_as_empty(spark, tmp_path):
    columns = declared_columns("fact_lead")
    assert scan_star_table(spark, str(tmp_path), "fact_lead").schema == columns
    spark.createDataFrame([], columns).write.parquet(str(tmp_path / "gold" / "fact_lead"))
    assert scan_star_table(spark, str(tmp_path), "fact_lead").count() == 0
    (tmp_path / "gold" / "fact_review").mkdir()
    (tmp_path / "gold" / "fact_review" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception, match="not a Parquet file|FAILED_READ_FILE"):
        scan_star_table(spark, str(tmp_path), "fact_review").collect()


def test_offenders_add_up_to_what_the_checks_report(spark, sf0001):
    from stayline.plans import quality

    wh = catalog.warehouse(spark, sf0001)
    listed = {r["check"]: r["n"] for r in quality.check_offenders(wh).groupBy("check").agg(F.sum("violations").alias("n")).collect()}
    checks = [quality.check_interval_overlap(wh), quality.check_future_dates(wh), quality.check_severity_rating_range(wh),
              quality.check_key_uniqueness(wh).where(F.col("check") == quality.LEVEL_KEY)]
    reported = {r["check"]: r["violations"] for c in checks for r in c.collect()}
    assert {c: listed.get(c, 0) for c in reported} == reported
