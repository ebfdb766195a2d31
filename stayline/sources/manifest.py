"""Delivery metadata: the file manifest, the reporting window and change detection.

``export_files`` lists every delivery of every export file (name, time,
size, SHA-256 of the bytes, header line).  ``ingest_ledger`` is the state
the previous load saved: the hash of each file as it was last landed.
All results here are small (one row per file) but are still computed as
Spark aggregates so they grow with the delivery log, not the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.dates import period_start, table_of_file


def latest_delivery(export_files: DataFrame) -> DataFrame:
    """One row per file_name: its latest delivery and how many deliveries it had."""
    latest = F.max(F.struct("delivered_at", "sha256", "byte_size", "table_name", "header"))
    return (
        export_files.groupBy("file_name")
        .agg(latest.alias("d"), F.count(F.lit(1)).cast("int").alias("delivery_count"))
        .select(
            "file_name",
            F.coalesce(table_of_file("file_name"), F.col("d.table_name")).alias("table_name"),
            period_start("file_name").alias("period_start"),
            F.col("d.delivered_at").alias("delivered_at"),
            "delivery_count",
            F.col("d.sha256").alias("current_sha256"),
            F.col("d.byte_size").alias("byte_size"),
            F.col("d.header").alias("header"),
        )
    )


def file_manifest(export_files: DataFrame) -> DataFrame:
    """Each delivered export file whose name carries a period, with its latest delivery."""
    return (
        latest_delivery(export_files)
        .where(F.col("period_start").isNotNull())
        .select("file_name", "table_name", "period_start", "delivered_at", "delivery_count",
                "current_sha256", "byte_size")
    )


def reporting_window(export_files: DataFrame) -> DataFrame:
    """One row: the window spanned by all file periods together, and its as-of date."""
    periods = file_manifest(export_files)
    return periods.agg(
        F.min("period_start").alias("window_start"),
        F.last_day(F.max("period_start")).alias("window_end"),
    ).select(
        "window_start",
        "window_end",
        F.col("window_end").alias("as_of"),
        (F.months_between(F.trunc("window_end", "month"), "window_start").cast("int") + 1)
        .alias("month_count"),
    )


def window_bounds(export_files: DataFrame) -> tuple[dt.date, dt.date]:
    """The reporting window as two dates (one aggregated row brought to the driver)."""
    row = reporting_window(export_files).first()
    return row["window_start"], row["window_end"]


def file_change_detection(export_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Class each delivered file as new, updated or unchanged against the previous ledger."""
    current = latest_delivery(export_files)
    previous = ledger.select("file_name", F.col("file_hash").alias("previous_hash"))
    joined = current.join(previous, "file_name", "left")
    status = (
        F.when(F.col("previous_hash").isNull(), F.lit("new"))
        .when(F.col("previous_hash") != F.col("current_sha256"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "file_name",
        "table_name",
        status.alias("status"),
        F.col("current_sha256").alias("current_hash"),
        "previous_hash",
    )


def ingest_ledger_upsert(export_files: DataFrame, ledger: DataFrame) -> DataFrame:
    """The next ledger: current hashes of delivered files; vanished files keep their entry."""
    current = latest_delivery(export_files).select(
        "file_name", F.col("current_sha256").alias("new_hash"))
    previous = ledger.select("file_name", F.col("file_hash").alias("old_hash"))
    joined = current.join(previous, "file_name", "full_outer")
    changed = F.col("new_hash").isNotNull() & (
        F.col("old_hash").isNull() | (F.col("new_hash") != F.col("old_hash")))
    return joined.select(
        "file_name",
        F.coalesce("new_hash", "old_hash").alias("file_hash"),
        changed.alias("changed"),
    )
