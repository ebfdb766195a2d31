"""The data-quality suite: reconciliation, range, order, integrity and uniqueness checks.

Each check reduces its violations to one result row per checked item,
``check, status, ..., severity, action``, by aggregates over whole tables.
Large facts are pre-aggregated on the checked key before any join, so an
integrity check over the census shuffles one row per key, not per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import SOURCE_TABLES
from stayline.operators.intervals import overlapping_intervals, stay_stop
from stayline.plans import access
from stayline.plans.model import Warehouse

RESULT_COLUMNS = ("check", "status", "violations", "severity", "action")


def _verdict(df: DataFrame, violations: str = "violations", severity: str = "high",
             action: str = "fix_in_pipeline") -> DataFrame:
    ok = F.col(violations) == 0
    return df.withColumns({
        "status": F.when(ok, F.lit("pass")).otherwise(F.lit("fail")),
        "severity": F.when(ok, F.lit("n/a")).otherwise(F.lit(severity)),
        "action": F.when(ok, F.lit("n/a")).otherwise(F.lit(action)),
    })


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(alias))


def scalars(**frames: DataFrame) -> DataFrame:
    """Combine one-row, one-column aggregates into a single row with one column per name.

    The aggregates are stacked as (name, value) rows and folded by name, so
    no join is needed to put independent totals side by side.
    """
    stacked = reduce(DataFrame.unionByName, [
        f.select(F.lit(name).alias("__name"), F.col(f.columns[0]).cast("decimal(38,4)").alias("__v"))
        for name, f in frames.items()
    ])
    return stacked.agg(*[F.max(F.when(F.col("__name") == name, F.col("__v"))).alias(name)
                         for name in frames])


def check_row_counts(wh: Warehouse) -> DataFrame:
    """Landed rows minus independently counted drops must equal cleaned rows, per source."""
    rows = []
    for table in SOURCE_TABLES:
        c = wh.cleaned(table)
        counts = scalars(rows_in=_count(c.landed, "n"), repeats=c.repeats(),
                         left=_count(c.leaving_rejects, "n"), rows_out=_count(c.clean, "n"))
        rows.append(counts.select(
            F.lit(f"row_count_reconciliation[{table}]").alias("check"),
            F.col("rows_in").cast("long").alias("rows_in"),
            (F.col("repeats") + F.col("left")).cast("long").alias("rows_dropped"),
            F.col("rows_out").cast("long").alias("rows_out"),
        ))
    df = reduce(DataFrame.unionByName, rows).withColumn(
        "violations", F.abs(F.col("rows_in") - F.col("rows_dropped") - F.col("rows_out")))
    return _verdict(df).select("check", "status", "rows_in", "rows_dropped", "rows_out",
                               "violations", "severity", "action")


def _decimal_total(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("decimal(38,4)").alias(alias))


def check_sum_reconciliation(wh: Warehouse) -> DataFrame:
    """Lease rent and shift hours totals match exactly between cleaned and star-schema tables."""
    pairs = [
        ("aggregate_reconciliation[total_lease_revenue]", wh.leases.clean, wh.fact_lease,
         "monthly_rate"),
        ("aggregate_reconciliation[total_shift_hours]", wh.shifts.clean, wh.fact_labor,
         "hours_worked"),
    ]
    rows = [
        scalars(silver_total=_decimal_total(silver, col, "t"),
                gold_total=_decimal_total(gold, col, "t")).select(F.lit(name).alias("check"), "*")
        for name, silver, gold, col in pairs
    ]
    df = reduce(DataFrame.unionByName, rows).withColumn(
        "violations", F.when(F.col("silver_total") == F.col("gold_total"), 0).otherwise(1))
    return _verdict(df).select("check", "status", "silver_total", "gold_total", "severity",
                               "action")


def check_resident_days(wh: Warehouse) -> DataFrame:
    """The census holds exactly one row per day of every valid stay."""
    stop = stay_stop(F.col("discharge_date"), wh.as_of)
    days = F.datediff(stop, F.col("admit_date")) + 1
    expected = wh.dim_resident.where(F.col("admit_date").isNotNull() & (stop >= F.col("admit_date"))
                                     ).agg(F.coalesce(F.sum(days), F.lit(0)).cast("long").alias("expected"))
    actual = _count(wh.fact_resident_day, "actual")
    df = scalars(expected=expected, actual=actual).select(
        F.col("expected").cast("long"), F.col("actual").cast("long"))
    df = df.withColumn("violations", F.abs(F.col("expected") - F.col("actual")))
    return _verdict(df.withColumn("check", F.lit("aggregate_reconciliation[total_resident_days]"))
                    ).select("check", "status", "expected", "actual", "severity", "action")


def overlapping_leases(wh: Warehouse) -> DataFrame:
    """Leases starting before the latest end of the same resident's earlier leases (side output)."""
    leases = wh.fact_lease.where(F.col("resident_key").isNotNull() & F.col("move_in_date").isNotNull())
    hits = overlapping_intervals(leases, "resident_key", "move_in_date", "move_out_date", "lease_id")
    res = wh.dim_resident.select("resident_key", "resident_id")
    return hits.join(res, "resident_key", "left").select("lease_id", "resident_id")


def _single(name: str, violations: DataFrame, severity: str = "high",
            action: str = "fix_in_pipeline") -> DataFrame:
    df = violations.withColumn("check", F.lit(name))
    return _verdict(df, severity=severity, action=action).select(*RESULT_COLUMNS)


def _records(rows: DataFrame, check: str, table: str, key: str, violations=None) -> DataFrame:
    """Offending ``rows`` by record: check, table_name, record_id and how many violations the record adds."""
    violations = F.lit(1) if violations is None else violations
    return rows.groupBy(F.col(key).cast("string").alias("record_id")).agg(
        F.sum(violations).cast("long").alias("violations")).select(
        F.lit(check).alias("check"), F.lit(table).alias("table_name"), "record_id", "violations")


def _total(records: DataFrame) -> DataFrame:
    return records.agg(F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("violations"))


OVERLAP, OCCUPANCY = "no_overlapping_leases_per_resident", "no_negative_or_over_100_occupancy"
DATE_ORDER, FUTURE_DATES = "no_discharge_before_admit", "no_future_dated_events"
ACUITY, SEVERITY, RATING = "acuity_scores_within_range", "incident_severity_within_1_5", "review_rating_within_1_5"
LEVEL_KEY = "natural_key_uniqueness[dim_resident_care_level.resident_id+effective_date]"


def impossible_occupancy(wh: Warehouse) -> DataFrame:
    """Communities with their number of months below 0 or above 100 percent."""
    occupancy = access.occupancy_scoped(wh)
    return _records(occupancy.where("occupancy_rate_pct < 0 OR occupancy_rate_pct > 100"),
                    OCCUPANCY, "dim_community", "community_id")


def early_discharges(wh: Warehouse) -> DataFrame:
    return _records(wh.dim_resident.where("discharge_date < admit_date"), DATE_ORDER, "dim_resident", "resident_id")


def future_dates(wh: Warehouse) -> DataFrame:
    """Records dated after as-of, with the ``date_column`` concerned.

    No surrogate key is looked at, so leases and shifts are read without looking any up.
    """
    keyless = {"fact_lease": wh.lease_rows, "fact_labor": wh.labor_rows}
    return reduce(DataFrame.unionByName, [
        _records((keyless[table]() if table in keyless else wh.table(table)).where(F.col(column) > F.lit(wh.as_of)), FUTURE_DATES, table, key)
        .withColumn("date_column", F.lit(f"{table}.{column}")) for table, column, key in FUTURE_DATE_COLUMNS])


def acuity_out_of_range(wh: Warehouse) -> DataFrame:
    return _records(wh.dim_resident.where("acuity_score NOT BETWEEN 1 AND 10"), ACUITY, "dim_resident", "resident_id")


def repeated_level_dates(wh: Warehouse) -> DataFrame:
    """Residents with care-level versions beyond the first of a day."""
    days = wh.care_level_versions.groupBy("resident_id", "effective_date").agg((F.count(F.lit(1)) - 1).alias("more"))
    return _records(days.where("more > 0"), LEVEL_KEY, "dim_resident_care_level", "resident_id", F.col("more"))


def offenders(wh: Warehouse) -> DataFrame:
    """Every record that makes a check fail, each check's violations adding up to what the check reports.

    Checks of totals and of generated keys name no records.
    """
    scores = out_of_range_scores(wh)
    found = [
        _records(overlapping_leases(wh), OVERLAP, "fact_lease", "lease_id"),
        impossible_occupancy(wh), early_discharges(wh), future_dates(wh).drop("date_column"), acuity_out_of_range(wh),
        _records(scores.where("kind = 'incident'"), SEVERITY, "fact_incident", "id"),
        _records(scores.where("kind = 'review'"), RATING, "fact_review", "id"),
        repeated_level_dates(wh),
    ]
    return reduce(DataFrame.unionByName, found)


def check_offenders(wh: Warehouse) -> DataFrame:
    """The offending records, stored as table check_offenders."""
    return wh.store("check_offenders", offenders(wh))


def check_interval_overlap(wh: Warehouse) -> DataFrame:
    """Leases that overlap an earlier one of their resident; they are kept as table lease_overlaps."""
    found = wh.store("lease_overlaps", overlapping_leases(wh))
    return _single(OVERLAP, _count(found, "violations"),
                   action="raise_to_client")


def check_occupancy_bounds(wh: Warehouse) -> DataFrame:
    return _single(OCCUPANCY, _total(impossible_occupancy(wh)))


def check_date_order(wh: Warehouse) -> DataFrame:
    return _single(DATE_ORDER, _total(early_discharges(wh)))


FUTURE_DATE_COLUMNS = (
    ("fact_incident", "incident_date", "incident_id"),
    ("fact_review", "review_date", "review_id"),
    ("fact_lease", "move_in_date", "lease_id"),
    ("fact_labor", "shift_date", "shift_id"),
    ("fact_lead", "created_date", "lead_id"),
    ("dim_resident", "discharge_date", "resident_id"),
)


def check_future_dates(wh: Warehouse) -> DataFrame:
    """Dates after as-of in six event columns, with a per-column breakdown."""
    per_column = future_dates(wh).groupBy(F.col("date_column").alias("column")).agg(F.sum("violations").alias("n"))
    total = per_column.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
        F.map_from_entries(F.collect_list(F.struct("column", "n")))
        .alias("violations_by_column"),
    )
    df = _verdict(total.withColumn("check", F.lit(FUTURE_DATES)), action="raise_to_client")
    return df.select("check", "status", "violations", "violations_by_column", "severity", "action")


def check_acuity_range(wh: Warehouse) -> DataFrame:
    return _single(ACUITY, _total(acuity_out_of_range(wh)))


def out_of_range_scores(wh: Warehouse) -> DataFrame:
    """Incident and review ids whose severity or rating is NULL or outside 1-5 (side output)."""
    sev = wh.fact_incident.where(F.col("severity").isNull() | ~F.col("severity").between(1, 5))
    rat = wh.fact_review.where(F.col("rating").isNull() | ~F.col("rating").between(1, 5))
    return sev.select(F.lit("incident").alias("kind"), F.col("incident_id").alias("id")).unionByName(
        rat.select(F.lit("review").alias("kind"), F.col("review_id").alias("id")))


def check_severity_rating_range(wh: Warehouse) -> DataFrame:
    """Severities and ratings outside 1-5; their ids are kept as table score_offenders."""
    bad = wh.store("score_offenders", out_of_range_scores(wh))
    sev = _single(SEVERITY,
                  _count(bad.where(F.col("kind") == "incident"), "violations"), severity="medium")
    rat = _single(RATING,
                  _count(bad.where(F.col("kind") == "review"), "violations"), severity="medium")
    return sev.unionByName(rat)


def _references() -> list[tuple[str, str, str, str]]:
    community = [("fact_lease", "community_key"), ("fact_labor", "community_key"),
                 ("fact_incident", "community_key"), ("fact_review", "community_key"),
                 ("fact_lead", "community_key"), ("fact_resident_day", "community_key"),
                 ("dim_unit", "community_key"), ("dim_resident", "community_key"),
                 ("dim_employee", "latest_community_key")]
    refs = [(tbl, col, "dim_community", "community_key") for tbl, col in community]
    refs += [(tbl, "resident_key", "dim_resident", "resident_key")
             for tbl in ("fact_lease", "fact_incident", "fact_resident_day", "fact_acuity_snapshot")]
    refs += [("fact_lease", "unit_key", "dim_unit", "unit_key"),
             ("fact_labor", "employee_key", "dim_employee", "employee_key"),
             ("fact_resident_day", "resident_care_level_key", "dim_resident_care_level",
              "resident_care_level_key")]
    return refs


def check_referential_integrity(wh: Warehouse) -> DataFrame:
    """Non-NULL foreign keys with no dimension row, one check per reference; empty tables skipped.

    A table is read once for all its foreign keys.  Its rows are counted by
    their keys together first, so that few rows are left to take apart by
    key and to look up in the dimensions.
    """
    by_table: dict[str, dict] = {}
    for tbl, col, dim, key in _references():
        by_table.setdefault(tbl, {})[col] = F.struct(
            F.lit(f"referential_integrity[{tbl}.{col}]").alias("check"), F.lit(dim).alias("dim"),
            F.col(col).alias("fk"), F.col("n"))
    per_key = reduce(DataFrame.unionByName, [
        wh.table(tbl).groupBy(*refs).agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(*refs.values())))
        for tbl, refs in by_table.items()]).groupBy("check", "dim", "fk").agg(F.sum("n").alias("n"))
    keys = reduce(DataFrame.unionByName, [
        wh.table(dim).select(F.lit(dim).alias("dim"), F.col(key).alias("fk")).distinct()
        for dim, key in dict.fromkeys((dim, key) for _, _, dim, key in _references())])
    joined = per_key.join(keys.withColumn("known", F.lit(True)), ["dim", "fk"], "left")
    orphan = F.col("fk").isNotNull() & F.col("known").isNull()
    df = joined.groupBy("check").agg(F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
    return _verdict(df).select(*RESULT_COLUMNS)


KEY_CHECKS = (
    ("primary_key_uniqueness", "dim_community", ("community_key",)),
    ("primary_key_uniqueness", "dim_resident", ("resident_key",)),
    ("primary_key_uniqueness", "dim_resident_care_level", ("resident_care_level_key",)),
    ("primary_key_uniqueness", "dim_unit", ("unit_key",)),
    ("primary_key_uniqueness", "dim_employee", ("employee_key",)),
    ("primary_key_uniqueness", "fact_lease", ("lease_id",)),
    ("primary_key_uniqueness", "fact_labor", ("shift_id",)),
    ("primary_key_uniqueness", "fact_incident", ("incident_id",)),
    ("primary_key_uniqueness", "fact_review", ("review_id",)),
    ("primary_key_uniqueness", "fact_lead", ("lead_id",)),
    ("natural_key_uniqueness", "dim_community", ("community_id",)),
    ("natural_key_uniqueness", "dim_resident", ("resident_id",)),
    ("natural_key_uniqueness", "dim_resident_care_level", ("resident_id", "effective_date")),
    ("natural_key_uniqueness", "dim_unit", ("unit_id",)),
    ("natural_key_uniqueness", "dim_employee", ("employee_id",)),
)


def check_key_uniqueness(wh: Warehouse) -> DataFrame:
    """Rows beyond the first per key value (NULLs equal); empty tables skipped."""
    rows = []
    for kind, tbl, key in KEY_CHECKS:
        per_key = wh.table(tbl).groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
        rows.append(per_key.agg(
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("__rows"),
            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("violations"),
        ).select(F.lit(f"{kind}[{tbl}.{'+'.join(key)}]").alias("check"), "__rows", "violations"))
    df = reduce(DataFrame.unionByName, rows).where(F.col("__rows") > 0)
    return _verdict(df).select(*RESULT_COLUMNS)


def all_check_results(wh: Warehouse) -> DataFrame:
    """Every check's result rows in one table, with the check-specific figures as JSON detail."""
    parts = [
        check_row_counts(wh), check_sum_reconciliation(wh), check_resident_days(wh),
        check_interval_overlap(wh), check_occupancy_bounds(wh), check_date_order(wh),
        check_future_dates(wh), check_acuity_range(wh), check_severity_rating_range(wh),
        check_referential_integrity(wh), check_key_uniqueness(wh),
    ]
    shaped = []
    for p in parts:
        extra = [c for c in p.columns if c not in ("check", "status", "severity", "action")]
        shaped.append(p.select(
            "check", "status", "severity", "action",
            F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in extra])).alias("detail")))
    return reduce(DataFrame.unionByName, shaped)


def validation_verdict(results: DataFrame, as_of) -> DataFrame:
    """One row: how many checks ran, passed and failed, and whether the refresh is approved."""
    failed = F.col("status") == "fail"
    return results.agg(
        F.count(F.lit(1)).cast("long").alias("checks_run"),
        F.count_if(F.col("status") == "pass").cast("long").alias("checks_passed"),
        F.count_if(failed).cast("long").alias("checks_failed"),
        F.array_sort(F.collect_list(F.when(failed, F.col("check")))).alias("failing_checks"),
    ).select(
        "checks_run", "checks_passed", "checks_failed",
        (F.col("checks_failed") == 0).alias("verdict_ok"),
        "failing_checks",
        F.lit(as_of).cast("date").alias("as_of"),
    )
