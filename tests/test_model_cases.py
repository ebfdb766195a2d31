"""Small hand-built warehouses with results worked out from the rules."""

import datetime as dt
from decimal import Decimal

import pytest
from small_warehouse import warehouse_of

from stayline.config import SOURCE_COLUMNS
from stayline.plans import access, metrics
from stayline.plans.model import Warehouse
from stayline.sources.tables import Inputs

D = dt.date
T = dt.datetime(2025, 7, 1, 8, 0)

COMMUNITIES = [("C001", "Example One", "OR", "Pacific Northwest", D(2000, 1, 1)),
               ("C002", "Example Two", "OR", "Pacific Northwest", D(2000, 1, 1))]


def build(spark, residents=(), changes=(), units=(), periods=("2025_01", "2025_06")):
    inputs = Inputs(spark, "unused")
    inputs.override("communities", spark.createDataFrame(
        COMMUNITIES, "community_id string, community_name string, state string, region string, opened_date date"))
    files = [(f"b/resident_snapshots_{p}.csv", "resident_snapshots", p, T, 1, f"h{p}", "h")
             for p in periods]
    inputs.override("export_files", spark.createDataFrame(
        files, "file_name string, table_name string, period string, delivered_at timestamp, "
               "byte_size long, sha256 string, header string"))
    inputs.override("ingest_ledger", spark.createDataFrame(
        [], "file_name string, file_hash string, recorded_at timestamp"))
    given = {"resident_snapshots": residents, "care_changes": changes, "unit_snapshots": units}
    for table, cols in SOURCE_COLUMNS.items():
        schema = ", ".join(f"{c} string" for c in cols) + ", source_file string, ingested_at timestamp"
        inputs.override(table, spark.createDataFrame(list(given.get(table, ())), schema))
    return Warehouse(inputs)


def resident(rid, admit, discharge=None, level="IL", acuity="3", community="C001",
             period="2025_06"):
    return (rid, community, "Ann", "Example", "1940-01-01", "F", admit, discharge, level, acuity,
            None, f"b/resident_snapshots_{period}.csv", T)


def change(rid, day, previous, new, reason="Reassessment"):
    return (rid, day, previous, new, reason, "b/care_changes_2025_06.csv", T)


def unit(uid, community="C001"):
    return (uid, community, "IL", "4000", "2025-01-01", "b/unit_snapshots_2025_01.csv", T)


def versions(wh):
    rows = wh.care_level_versions.orderBy("resident_care_level_key").collect()
    return [(r["care_level"], r["effective_date"], r["end_date"]) for r in rows]


def test_versions_from_events_with_opening(spark):
    wh = build(spark, [resident("R1", "2025-01-01")],
               [change("R1", "2025-02-10", "IL", "AL"), change("R1", "4/1/2025", "AL", "MC")])
    assert versions(wh) == [("IL", D(2025, 1, 1), D(2025, 2, 10)),
                            ("AL", D(2025, 2, 10), D(2025, 4, 1)), ("MC", D(2025, 4, 1), None)]
    assert wh.dim_resident.collect()[0]["care_level"] == "MC"


def test_seed_version_without_events(spark):
    wh = build(spark, [resident("R1", "2025-01-01", level="Assisted")])
    assert versions(wh) == [("AL", D(2025, 1, 1), None)]


def test_no_opening_without_previous_level(spark):
    wh = build(spark, [resident("R1", "2025-01-01", discharge="2025-01-10")],
               [change("R1", "2025-01-05", None, "AL", "Admission")])
    days = {r["date"].day: r["resident_care_level_key"] for r in wh.fact_resident_day.collect()}
    assert [days[d] for d in range(1, 5)] == [None] * 4
    assert all(days[d] is not None for d in range(5, 11))


def test_field_rules_and_reject_order(spark):
    wh = build(spark, [resident("R1", "2025-01-01", acuity="14"),
                       resident("R2", "2025-01-01", acuity="14", community="C999"),
                       resident("R3", "2025-01-01", discharge="2025-12-01")])
    clean = {r["resident_id"]: r for r in wh.residents.clean.collect()}
    assert set(clean) == {"R1", "R3"}
    assert clean["R1"]["acuity_score"] is None and clean["R3"]["discharge_date"] is None
    reasons = {r["resident_id"]: r["reject_reason"] for r in wh.residents.rejects.collect()}
    assert reasons == {"R1": "acuity_score_out_of_range", "R2": "acuity_score_out_of_range",
                       "R3": "future_dated_discharge"}


def test_view_and_scoped_occupancy_denominators(spark):
    wh = build(spark, [resident("R1", "2025-01-01", discharge="2025-01-10")],
               units=[unit("U1"), unit("U2")])
    view = metrics.monthly_occupancy(wh).collect()
    assert [(r["days_in_month"], r["occupancy_rate_pct"]) for r in view] == [(10, 50.0)]
    scoped = access.occupancy_scoped(wh).collect()
    assert [(r["days_in_month"], r["occupancy_rate_pct"]) for r in scoped] == [(31, 16.1)]


@pytest.mark.parametrize("first,later,alerts", [("2025_01", "2025_04", 1), ("2025_03", "2025_06", 0)])
def test_acuity_alert_window(spark, first, later, alerts):
    # Month ends 89 days apart (Jan 31 to Apr 30) qualify; 91 days (Mar 31 to Jun 30) do not.
    rows = [resident("R1", "2024-01-01", acuity="3", period=first),
            resident("R1", "2024-01-01", acuity="5", period=later)]
    wh = build(spark, rows)
    got = metrics.acuity_increase_alerts(wh).collect()
    assert len(got) == alerts
    if alerts:
        assert got[0]["score_increase"] == Decimal("2")


def test_shifts_are_typed_before_they_are_deduplicated(spark):
    """A rate card is resolved first, so that its text does not move with the rows."""
    card = dict(community_id="C001", employee_id="E1", role="RN", shift_date="2025-06-02", hourly_rate="{'RN': 40.5, 'LPN': 30}")
    wh = warehouse_of(spark, shifts=[dict(card, shift_id="S1", hours_worked="8", period=p) for p in ("2025_01", "2025_06")])
    assert wh.shifts.deduplicated.schema["hourly_rate"].dataType.simpleString() == "decimal(18,4)"
    assert [(r["shift_id"], float(r["hourly_rate"]), r["source_file"]) for r in wh.shifts.clean.collect()] == [
        ("S1", 40.5, "b/shifts_2025_06.csv")]
