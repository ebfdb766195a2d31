"""Every job of the warehouse as a function of (spark, folder).

``folder`` holds the input tables as Parquet files named after the tables
(``communities.parquet``, ``shifts.parquet``, ...).  Each function builds
the job's plan over the whole of those tables and returns its result as a
DataFrame; jobs that write tables do so under a fresh folder inside the
session's shared checkpoint folder and return their summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline import config as cfg
from stayline.plans import access, metrics
from stayline.plans.model import Warehouse
from stayline.session import run_folder
from stayline.sources import manifest, sinks
from stayline.sources.tables import Inputs, current_rows


def warehouse(spark: SparkSession, folder: str, **options) -> Warehouse:
    """The lazily built warehouse over the tables in ``folder``."""
    return Warehouse(Inputs(spark, folder), **options)


# -- delivery metadata ---------------------------------------------------

def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.file_manifest(Inputs(spark, folder).export_files)


def reporting_window(spark: SparkSession, folder: str) -> DataFrame:
    return manifest.reporting_window(Inputs(spark, folder).export_files)


def file_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return manifest.file_change_detection(i.export_files, i.ingest_ledger)


def ingest_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the next ledger as a new table; the old one stays as it is."""
    i = Inputs(spark, folder)
    return sinks.publish(manifest.ingest_ledger_upsert(i.export_files, i.ingest_ledger),
                         run_folder(spark, "ingest-ledger"))


# -- cleaning -------------------------------------------------------------

def _clean(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write a source's clean rows and its rejects; return the clean rows."""
    wh = warehouse(spark, folder, store_sources=(table,))
    cleaned = wh.cleaned(table)
    wh.store(f"{table}_rejects", cleaned.rejects)
    return wh.store(table, cleaned.clean)


def clean_residents(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "resident_snapshots")


def clean_residents_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return wh.store("resident_history", wh.resident_history)


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "incident_reports")


def clean_care_history(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "care_changes")


def clean_units(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "unit_snapshots")


def clean_leases(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "leases")


def clean_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "shifts")


def clean_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "reviews")


def clean_leads(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder, "leads")


# -- star schema ------------------------------------------------------------

def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense unit keys: the key assignment the unit dimension uses."""
    return warehouse(spark, folder).dim_unit.select("unit_id", "unit_key")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).latest_residents


def dim_community(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_community


def dim_resident(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_resident


def scd2_care_level(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).care_level_versions


def dim_unit(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_unit


def dim_employee(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_employee


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_date


def interval_to_days(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.operators.intervals import expand_days, stay_stop

    wh = warehouse(spark, folder)
    stays = wh.dim_resident.select("resident_id", "admit_date", "discharge_date")
    days = expand_days(stays, "admit_date", stay_stop(F.col("discharge_date"), wh.as_of))
    return days.select("resident_id", "date")


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).resident_days.select(
        "resident_id", "date", "resident_care_level_key", "care_level")


def fact_resident_day(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily census by month and return it."""
    wh = warehouse(spark, folder)
    return wh.store("fact_resident_day", wh.census_by_month(), ["month"], arranged=True)


def fact_acuity_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_acuity_snapshot


def fact_lease(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_lease


def fact_labor(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_labor


def fact_incident(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_incident


def fact_review(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_review


def fact_lead(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_lead


# -- views --------------------------------------------------------------------

def monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_occupancy(warehouse(spark, folder))


def avg_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_length_of_stay(warehouse(spark, folder))


def top_moveout_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_moveout_reasons(warehouse(spark, folder))


def labor_cost_per_resident_day(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.labor_cost_per_resident_day(warehouse(spark, folder))


def incident_rate_by_care_level(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.incident_rate_by_care_level(warehouse(spark, folder))


def acuity_increase_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.acuity_increase_alerts(warehouse(spark, folder))


def census_by_care_level_month(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.census_by_care_level_month(warehouse(spark, folder))


def lead_funnel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.lead_funnel_conversion(warehouse(spark, folder))


def lease_revenue_vs_list_rent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.lease_revenue_vs_list_rent(warehouse(spark, folder))


# -- access scope and scoped reports (unrestricted, undated form) -------------

def resolve_access_scope(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return access.resolve_access_scope(i.access_requests, i.communities)


def apply_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return access.apply_scope_filter(wh.fact_labor, wh, None)


def occupancy_scoped(spark: SparkSession, folder: str) -> DataFrame:
    return access.occupancy_scoped(warehouse(spark, folder))


def occupancy_scoped_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """One region's occupancy from 1 March to 15 April 2025, a range that cuts a month."""
    wh = warehouse(spark, folder)
    region = wh.communities.where("region = 'Pacific Northwest'").select("community_id").collect()
    return access.occupancy_scoped(wh, [r.community_id for r in region],
                                   dt.date(2025, 3, 1), dt.date(2025, 4, 15))


def moveout_reasons_scoped(spark: SparkSession, folder: str) -> DataFrame:
    return access.moveout_reasons_scoped(warehouse(spark, folder))


def incidents_summary(spark: SparkSession, folder: str) -> DataFrame:
    return access.incidents_summary(warehouse(spark, folder))


def labor_cost_scoped(spark: SparkSession, folder: str) -> DataFrame:
    return access.labor_cost_scoped(warehouse(spark, folder))


def reviews_summary(spark: SparkSession, folder: str) -> DataFrame:
    return access.reviews_summary(warehouse(spark, folder))


def scoped_occupancy_by_request(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return access.scoped_occupancy_by_request(wh, wh.inputs.access_requests)


# -- quality checks -------------------------------------------------------------

def _check(name, **options):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from stayline.plans import quality

        return getattr(quality, name)(warehouse(spark, folder, **options))
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} result rows over the whole warehouse."
    return run


check_row_counts = _check("check_row_counts", store_sources=cfg.SOURCE_TABLES)
check_sum_reconciliation = _check("check_sum_reconciliation")
check_resident_days = _check("check_resident_days")
check_interval_overlap = _check("check_interval_overlap")
check_occupancy_bounds = _check("check_occupancy_bounds")
check_date_order = _check("check_date_order")
check_future_dates = _check("check_future_dates", store_sources=())  # it reads each source once
check_acuity_range = _check("check_acuity_range")
check_severity_rating_range = _check("check_severity_rating_range")
check_referential_integrity = _check("check_referential_integrity")
check_key_uniqueness = _check("check_key_uniqueness")
check_offenders = _check("check_offenders", store_sources=())


# -- audit and cleaning profiles ---------------------------------------------------

def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans import audit

    wh = warehouse(spark, folder, store_sources=())  # each source is read once, for its rejects
    return wh.store("anomalies", audit.anomaly_summary(wh))


def revised_file_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans import audit

    return sinks.publish(audit.revised_file_anomalies(file_change_detection(spark, folder)),
                         run_folder(spark, "anomalies"))


def layer_row_stats(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans import audit

    wh = warehouse(spark, folder, store_sources=cfg.SOURCE_TABLES)
    return wh.store("layer_stats", audit.layer_row_stats(wh, file_change_detection(spark, folder)))


def _profile(name):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from stayline.plans import audit

        return getattr(audit, name)(warehouse(spark, folder))
    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} profile over the whole input."
    return run


quarantine_rows = _profile("quarantine_rows")
quarantine_fields = _profile("quarantine_fields")
normalize_mixed_dates = _profile("normalize_mixed_dates")
coerce_numeric = _profile("coerce_numeric")
canonicalize_care_levels = _profile("canonicalize_care_levels")
resolve_keyed_rate = _profile("resolve_keyed_rate")
raw_scan_with_lineage = _profile("raw_scan_with_lineage")
schema_drift_union = _profile("schema_drift_union")


def quarantine_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans.cleaning import lead_collisions

    return lead_collisions(warehouse(spark, folder).landed("leads"))


def dedupe_latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.operators.dedupe import dedupe_latest_by_key as dedupe

    return dedupe(current_rows(Inputs(spark, folder).shifts, "shifts"), ["shift_id"])


def validation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, run the whole check suite over it and store the verdict."""
    from stayline.plans.refresh import Refresh, validation_suite

    r = Refresh(Inputs(spark, folder), run_folder(spark, "verdict"))
    r.land()
    wh = r.build_gold(r.build_silver())
    return validation_suite(r, wh)


# -- refresh jobs (each writes under a new folder in the shared checkpoint root) ----

def bronze_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans.refresh import Refresh

    refresh = Refresh(Inputs(spark, folder), run_folder(spark, "bronze"))
    summary = refresh.land()
    refresh.commit_ledger()
    return summary


def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans.refresh import run_silver_only

    return run_silver_only(Inputs(spark, folder), run_folder(spark, "silver"))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans.refresh import run_through_gold

    return run_through_gold(Inputs(spark, folder), run_folder(spark, "gold"))


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from stayline.plans.refresh import Refresh

    return Refresh(Inputs(spark, folder), run_folder(spark, "refresh")).run()


def layer_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and rows of each star-schema table as read before and after its first build."""
    from stayline.plans import refresh

    return refresh.layer_scan(Inputs(spark, folder), run_folder(spark, "scan"))


def reporting_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, store its reports and return each community's key figures per month."""
    from stayline.plans import refresh

    return refresh.reporting_refresh(Inputs(spark, folder), run_folder(spark, "reporting"))


def revised_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that redelivered exports added, removed or changed."""
    from stayline.plans import revisions

    return revisions.revised_file_changes(Inputs(spark, folder))


def occupancy_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly occupancy as first reported against the same months on current data."""
    from stayline.plans import revisions

    return revisions.occupancy_restatement(warehouse(spark, folder))


def refresh_rerun_idempotent(spark: SparkSession, folder: str) -> DataFrame:
    """Run the refresh twice on the same inputs and compare every table the runs wrote."""
    from stayline.plans.refresh import Refresh, fingerprints

    root = run_folder(spark, "rerun")
    first = Refresh(Inputs(spark, folder), root)
    first.run()
    before = spark.createDataFrame(fingerprints(first).collect(), "table_name string, rows long, hash decimal(38,0)")
    second = Refresh(Inputs(spark, folder), root)
    second.run()
    after = fingerprints(second)
    joined = before.alias("a").join(after.alias("b"), "table_name", "full_outer")
    return joined.select(
        "table_name",
        F.col("a.rows").alias("rows_first"),
        F.col("b.rows").alias("rows_second"),
        F.coalesce((F.col("a.rows") == F.col("b.rows")) & (F.col("a.hash") == F.col("b.hash")),
                   F.lit(False)).alias("same"),
    )


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a refresh after its cleaned-layer writes, restart it, and compare with a clean run."""
    from stayline.plans.refresh import Refresh, StoppedRun, fingerprints

    def stopped_and_restarted() -> Refresh:
        root = run_folder(spark, "restart")
        try:
            Refresh(Inputs(spark, folder), root).run(stop_after="silver")
        except StoppedRun:
            pass
        restarted = Refresh(Inputs(spark, folder), root)
        restarted.run()
        return restarted

    def uninterrupted() -> Refresh:
        clean = Refresh(Inputs(spark, folder), run_folder(spark, "uninterrupted"))
        clean.run()
        return clean

    # The two warehouses share nothing but the inputs.
    restarted, clean = sinks.side_by_side(spark, [stopped_and_restarted, uninterrupted])
    a = fingerprints(restarted).alias("a")
    b = fingerprints(clean).alias("b")
    return a.join(b, "table_name", "full_outer").select(
        "table_name",
        F.col("a.rows").alias("row_count"),
        F.coalesce((F.col("a.rows") == F.col("b.rows")) & (F.col("a.hash") == F.col("b.hash")),
                   F.lit(False)).alias("matches_clean_run"),
    )


SOURCE_TABLES = cfg.SOURCE_TABLES
