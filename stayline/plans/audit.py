"""Audit records of a refresh: anomalies, per-layer row statistics and cleaning profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline import config as cfg
from stayline.functions.text import ident
from stayline.plans.model import Warehouse
from stayline.sources import manifest
from stayline.sources.tables import all_columns, landed_rows


def anomaly_summary(wh: Warehouse) -> DataFrame:
    """Quarantined rows counted by source table, reason and file, with severity and action."""
    rejects = reduce(DataFrame.unionByName, [
        wh.cleaned(t).rejects.select(F.lit(t).alias("table_name"),
                                     F.col("reject_reason").alias("reason"), cfg.SOURCE_FILE)
        for t in cfg.SOURCE_TABLES
    ])
    counted = rejects.groupBy("table_name", "reason", cfg.SOURCE_FILE).agg(
        F.count(F.lit(1)).cast("long").alias("rows_affected"))
    return counted.select(
        "table_name", "reason", cfg.SOURCE_FILE, "rows_affected",
        F.when(F.col("reason") == cfg.REASON_UNRESOLVABLE_RATE, "high").otherwise("medium")
        .alias("severity"),
        F.lit("quarantine").alias("action"),
    )


def revised_file_anomalies(changes: DataFrame) -> DataFrame:
    """One alert per table with files whose content changed since they were landed."""
    updated = changes.where(F.col("status") == "updated").groupBy("table_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows_affected"))
    return updated.select(
        "table_name",
        F.lit(cfg.REASON_FILE_REVISED).alias("reason"),
        "rows_affected",
        F.lit("high").alias("severity"),
        F.lit("raise_to_client").alias("action"),
    )


def _per_file_rows(wh: Warehouse, table: str) -> DataFrame:
    return wh.landed(table).groupBy(cfg.SOURCE_FILE).agg(F.count(F.lit(1)).alias("__rows"))


def layer_row_stats(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Per source: files new, updated and skipped; rows landed, in, out, dropped and flagged."""
    statuses = {"files_new": "new", "files_updated": "updated", "files_skipped": "unchanged"}
    files = changes.groupBy("table_name").agg(*[
        F.count_if(F.col("status") == status).cast("long").alias(name) for name, status in statuses.items()])
    moved = changes.where(F.col("status").isin("new", "updated")).select(
        F.col("file_name").alias(cfg.SOURCE_FILE), F.lit(True).alias("__moved")).distinct()
    parts = []
    for t in cfg.SOURCE_TABLES:
        c = wh.cleaned(t)
        # The landed rows are read once, for both of their counts.
        landed = _per_file_rows(wh, t).join(moved, cfg.SOURCE_FILE, "left")
        counts = [
            landed.agg(F.sum(F.when(F.col("__moved"), F.col("__rows"))).alias("rows_landed"),
                       F.sum("__rows").alias("rows_in")),
            c.clean.agg(F.count(F.lit(1)).alias("rows_out")),
            c.rejects.agg(F.count(F.lit(1)).alias("rows_flagged")),
        ]
        parts += [n.withColumn("table_name", F.lit(t)) for n in counts]
    names = ["rows_landed", "rows_in", "rows_out", "rows_flagged"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("table_name").agg(
        *[F.coalesce(F.max(n), F.lit(0)).cast("long").alias(n) for n in names])
    return rows.join(files, "table_name", "left").select(
        "table_name", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in statuses], "rows_landed",
        "rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"), "rows_flagged")


def silver_summary(wh: Warehouse) -> DataFrame:
    """Per source: landed rows, cleaned rows, rejects, and rows removed by deduplication."""
    parts = []
    for t in cfg.SOURCE_TABLES:
        c = wh.cleaned(t)
        stacked = reduce(DataFrame.unionByName, [
            c.landed.agg(F.lit("rows_in").alias("k"), F.count(F.lit(1)).alias("v")),
            c.clean.agg(F.lit("rows_out").alias("k"), F.count(F.lit(1)).alias("v")),
            c.rejects.agg(F.lit("rows_rejected").alias("k"), F.count(F.lit(1)).alias("v")),
            c.deduplicated.agg(F.lit("kept").alias("k"), F.count(F.lit(1)).alias("v")),
        ])
        names = ["rows_in", "rows_out", "rows_rejected", "kept"]
        row = stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).alias(n) for n in names])
        parts.append(row.select(
            F.lit(t).alias("table_name"),
            F.col("rows_in").cast("long"), F.col("rows_out").cast("long"),
            F.col("rows_rejected").cast("long"),
            (F.col("rows_in") - F.col("kept")).cast("long").alias("rows_deduplicated")))
    return reduce(DataFrame.unionByName, parts)


def quarantine_rows(wh: Warehouse) -> DataFrame:
    """Per community-bearing source: landed rows passing and failing the community rule."""
    from stayline.operators.quarantine import with_known_community

    parts = []
    for t in cfg.COMMUNITY_SOURCES:
        flagged = with_known_community(wh.landed(t).select("community_id"), wh.communities)
        parts.append(flagged.agg(
            F.count_if(F.col("__known")).cast("long").alias("clean_rows"),
            F.count_if(~F.col("__known")).cast("long").alias("rejected_rows"),
        ).select(F.lit(t).alias("table_name"), "clean_rows", "rejected_rows"))
    return reduce(DataFrame.unionByName, parts)


def quarantine_fields(wh: Warehouse) -> DataFrame:
    """Resident fields nulled by the field rules: rows affected and distinct offending values."""
    from stayline.plans.cleaning import typed_residents

    typed = typed_residents(wh.landed("resident_snapshots"))
    a = F.col("acuity_score")
    bad_acuity = a.isNull() | ~a.between(cfg.ACUITY_MIN, cfg.ACUITY_MAX)
    future = F.coalesce(F.col("discharge_date") > F.lit(wh.as_of), F.lit(False))
    acuity = typed.agg(
        F.count_if(bad_acuity).cast("long").alias("rows_nulled"),
        F.count_distinct(F.when(bad_acuity, a)).cast("long").alias("distinct_bad_values"),
    ).select(F.lit("acuity_score").alias("field"), "*")
    discharge = typed.agg(
        F.count_if(future).cast("long").alias("rows_nulled"),
        F.count_distinct(F.when(future, F.col("discharge_date"))).cast("long")
        .alias("distinct_bad_values"),
    ).select(F.lit("discharge_date").alias("field"), "*")
    return acuity.unionByName(discharge)


def _distinct_raw(wh: Warehouse, columns_by_table: dict) -> DataFrame:
    """Every value as exported, of all deliveries, null tokens and blanks included."""
    parts = [wh.inputs.table(t).select(F.col(c).alias("raw")) for t, cols in columns_by_table.items()
             for c in cols]
    return reduce(DataFrame.unionByName, parts).where(F.col("raw").isNotNull()).distinct()


def normalize_mixed_dates(wh: Warehouse) -> DataFrame:
    """Every distinct raw date string of the sources and the date it parses to."""
    from stayline.functions.dates import parse_mixed_date

    raw = _distinct_raw(wh, cfg.SOURCE_DATE_COLUMNS)
    return raw.select("raw", parse_mixed_date("raw").alias("parsed"))


def coerce_numeric(wh: Warehouse) -> DataFrame:
    """Every distinct raw numeric string of the sources and its exact value."""
    from stayline.functions.numbers import parse_decimal

    raw = _distinct_raw(wh, cfg.SOURCE_NUMERIC_COLUMNS)
    return raw.select("raw", parse_decimal("raw").alias("value"))


def canonicalize_care_levels(wh: Warehouse) -> DataFrame:
    """Every distinct raw care-level label and its code."""
    from stayline.functions.labels import care_level_code

    raw = _distinct_raw(wh, {"resident_snapshots": ["care_level"],
                             "care_changes": ["previous_level", "new_level"]})
    return raw.select("raw", care_level_code("raw").alias("code"))


def resolve_keyed_rate(wh: Warehouse) -> DataFrame:
    """Every distinct (rate card, role) pair of the shifts and the rate it resolves to."""
    from stayline.functions.rates import keyed_rate

    pairs = wh.inputs.shifts.where(F.col("hourly_rate").isNotNull()).select(
        "hourly_rate", "role").distinct()
    return pairs.select("hourly_rate", "role", keyed_rate("hourly_rate", "role").alias("rate"))


def raw_scan_with_lineage(wh: Warehouse) -> DataFrame:
    """Landed shift rows as strings with their file and load time."""
    return wh.landed("shifts")


def schema_drift_union(wh: Warehouse, tables=("resident_snapshots", "shifts")) -> DataFrame:
    """Per current file and column: whether the header had it and how many rows fill it."""
    latest = manifest.latest_delivery(wh.inputs.export_files)
    parts = []
    for t in tables:
        source = wh.inputs.table(t)
        columns = all_columns(source, t)
        rows = landed_rows(source, t, columns)
        filled = rows.groupBy(cfg.SOURCE_FILE).agg(
            *[F.count(ident(c)).alias(c) for c in columns])
        stacked = filled.select(
            cfg.SOURCE_FILE,
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(ident(c)).cast("long").alias("n")) for c in columns]))
            .alias("__e"))
        files = latest.where(F.col("table_name") == t).select(
            "file_name", "header",
            F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
        joined = files.join(
            stacked.select(F.col(cfg.SOURCE_FILE).alias("file_name"),
                           F.col("__e.column_name").alias("column_name"), F.col("__e.n").alias("n")),
            ["file_name", "column_name"], "left")
        parts.append(joined.select(
            "file_name", "column_name",
            F.coalesce(F.array_contains(F.split("header", ","), F.col("column_name")), F.lit(False))
            .alias("in_header"),
            F.coalesce("n", F.lit(0)).cast("long").alias("non_null_rows")))
    return reduce(DataFrame.unionByName, parts)
