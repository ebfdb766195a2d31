"""Facts, reports and audit records against figures worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from small_warehouse import rows_by, warehouse_of

from stayline.plans import access, audit, metrics

D = dt.date
JAN, JUN = D(2025, 1, 1), D(2025, 6, 1)


def resident(rid, community, admit, discharge, level, **more):
    return dict(resident_id=rid, community_id=community, admit_date=admit, discharge_date=discharge,
                care_level=level, acuity_score="3", **more)


def moveout(lease, reason, day, community="C001"):
    return dict(lease_id=lease, community_id=community, move_in_date="2024-01-01", move_out_date=day, move_out_reason=reason)


def shift(sid, community, employee, role, day, hours, card):
    return dict(shift_id=sid, community_id=community, employee_id=employee, role=role, shift_date=day,
                hours_worked=hours, hourly_rate=card)


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse_of(
        spark,
        resident_snapshots=[
            resident("R1", "C001", "2025-01-01", None, "IL", period="2025_01"),
            resident("R1", "C001", "2025-01-01", None, "Assisted"),
            resident("R2", "C001", "2025-01-11", "1/20/2025", "IL"),
            resident("R3", "C002", "2025-06-01", "2025-06-10", "MC"),
            resident("R4", "C002", "2024-06-01", "2024-06-09", "IL"),  # a day too early for the trailing year
            resident("R5", "C002", "2024-06-05", "2024-06-10", "AL"),
            resident("R6", "C777", "2025-01-01", None, "IL"),
        ],
        care_changes=[dict(resident_id="R1", change_date=day, previous_level="IL", new_level=level)
                      for day, level in (("2025-03-01", "AL"), ("3/1/2025", "assisted living"))],
        unit_snapshots=[
            dict(unit_id="U1", community_id="C001", unit_type="IL", monthly_rent="4000", snapshot_date="2025-01-01"),
            dict(unit_id="U2", community_id="C001", unit_type="IL", monthly_rent="4000", period="2025_01"),
            dict(unit_id="U2", community_id="C001", unit_type="IL", monthly_rent="4200", snapshot_date="2025-06-01"),
            dict(unit_id="U3", community_id="C002", unit_type="AL", monthly_rent="5000", snapshot_date="2025-01-01"),
        ],
        leases=[
            dict(lease_id="L1", resident_id="R1", unit_id="U1", community_id="C001", move_in_date="2025-01-01", monthly_rate="3900"),
            dict(lease_id="L2", resident_id="R2", unit_id="U2", community_id="C001", move_in_date="2025-01-11", monthly_rate="4250"),
            dict(lease_id="L3", resident_id="R9", unit_id="U2", community_id="C001", move_in_date="2025-01-11"),
            moveout("a1", "Cost", "2025-01-15"), moveout("a2", "Cost", "2025-02-15"), moveout("a3", "Cost", "2025-06-20"),
            moveout("b1", "Moved", "2025-02-01"), moveout("b2", "Moved", "2025-05-01"),
            moveout("c1", "Care", "2025-03-31"), moveout("c2", "Care", "2025-04-01"), moveout("d1", "Food", "2025-03-01"),
            moveout("e1", "Cost", "2024-06-20", "C002"), moveout("e2", "Food", "2024-06-19", "C002"),
        ],
        shifts=[
            shift("S1", "C001", "E1", "Caregiver", "2025-01-05", "8", "{'Caregiver': 20, 'Nurse': 31}"),
            shift("S2", "C001", "E2", "Nurse", "1/31/2025", "10", "{'Caregiver': 20, 'Nurse': 31}"),
            shift("S3", "C001", "E2", "Cook", "2025-01-31", "10", "{'Caregiver': 20, 'Nurse': 31}"),
            shift("S4", "C002", "E2", "Nurse", "2025-02-03", "10", "{'Nurse': 31}"),  # nobody lives there that month
            shift("S5", "C002", "E1", "Med Tech", "2025-06-03", "8", '{"Med Tech": 17.5}'),
        ],
        incident_reports=[
            dict(incident_id=i, resident_id=r, community_id="C001", incident_date=day, severity="2")
            for i, r, day in (("I1", "R1", "2025-02-28"), ("I2", "R1", "2025-03-01"), ("I3", "R1", "2025-03-02"),
                              ("I4", "R2", "2025-01-21"), ("I5", "R9", "2025-01-15"))],
        leads=[
            dict(lead_id="D1", community_id="C001", created_date="2025-01-05", tour_date="2025-01-07"),
            dict(lead_id="D2", community_id="C001", created_date="2025-01-20", tour_date="2025-01-21",
                 deposit_date="2025-02-01", move_in_date="2025-02-10"),
            dict(lead_id="D3", community_id="C001", created_date="2025-01-31"),
            dict(lead_id="D4", community_id="C001", created_date="2025-01-31", status="open"),
            dict(lead_id="D4", community_id="C002", created_date="2025-01-31", status="lost"),
        ])


def test_length_of_stay_of_the_trailing_year(wh):
    assert rows_by(metrics.avg_length_of_stay(wh), "care_level") == {"AL": (1, 5.0), "IL": (1, 9.0), "MC": (1, 9.0)}


def test_top_moveout_reasons_keep_ties(wh):
    assert rows_by(metrics.top_moveout_reasons(wh), "community_id", "move_out_reason") == {
        ("C001", "Cost"): (3, 8, 37.5), ("C001", "Moved"): (2, 8, 25.0), ("C001", "Care"): (2, 8, 25.0),
        ("C002", "Cost"): (1, 1, 100.0)}


def test_moveout_reasons_up_to_a_day(wh):
    found = rows_by(access.moveout_reasons_scoped(wh, ["C001"], D(2025, 3, 31)), "move_out_reason")
    assert found == {"Cost": ("C001", 2, 40.0), "Moved": ("C001", 1, 20.0), "Care": ("C001", 1, 20.0), "Food": ("C001", 1, 20.0)}
    assert access.moveout_reasons_scoped(wh, []).count() == 0


def test_labor_cost_per_resident_day(wh):
    view = rows_by(metrics.labor_cost_per_resident_day(wh), "community_id", "month")
    assert view == {("C001", JAN): (Decimal(470), 41, Decimal("11.46")), ("C002", JUN): (Decimal(140), 10, Decimal(14))}
    scoped = rows_by(access.labor_cost_scoped(wh, ["C001"], JAN, D(2025, 1, 10)), "community_id", "month")
    assert scoped == {("C001", JAN): (Decimal(160), 10, Decimal(16))}


def test_incident_rates_follow_the_level_of_the_day(wh):
    assert rows_by(metrics.incident_rate_by_care_level(wh), "community_id", "care_level") == {
        ("C001", "IL"): (1, 69, 1.45), ("C001", "AL"): (2, 122, 1.64),
        ("C002", "IL"): (0, 9, 0.0), ("C002", "AL"): (0, 6, 0.0), ("C002", "MC"): (0, 10, 0.0)}
    assert rows_by(access.incidents_summary(wh), "community_id") == {"C001": (3, 191, 1.57), "C002": (0, 25, 0.0)}
    march = access.incidents_summary(wh, ["C001"], D(2025, 3, 1), D(2025, 3, 31))
    assert rows_by(march, "community_id") == {"C001": (2, 31, 6.45)}


def test_lead_funnel_counts_each_step(wh):
    assert rows_by(metrics.lead_funnel_conversion(wh), "community_id", "month") == {("C001", JAN): (3, 2, 1, 1, 33.3)}


def test_rent_gap_counts_leases_with_both_amounts(wh):
    found = rows_by(metrics.lease_revenue_vs_list_rent(wh), "community_id", "unit_type")
    assert found[("C001", "IL")] == (3, Decimal(8150), Decimal(8200), Decimal(50))
    assert found[("C002", None)] == (2, 0, 0, 0)


def test_dimensions_hold_the_latest_state(wh):
    assert rows_by(wh.dim_unit.select("unit_id", "monthly_rent"), "unit_id") == {
        "U1": (Decimal(4000),), "U2": (Decimal(4200),), "U3": (Decimal(5000),)}
    keys = {key: community for community, (key,) in rows_by(
        wh.dim_community.select("community_id", "community_key"), "community_id").items()}
    employees = rows_by(wh.dim_employee.drop("employee_key"), "employee_id")
    assert {e: (role, keys[c]) for e, (role, c) in employees.items()} == {"E1": ("Med Tech", "C002"), "E2": ("Nurse", "C002")}


def test_facts_keep_rows_without_a_dimension_row(wh):
    leases = rows_by(wh.fact_lease.select("lease_id", "resident_key", "unit_key"), "lease_id")
    assert None not in leases["L1"] and leases["L3"][0] is None and leases["L3"][1] == leases["L2"][1]
    assert leases["a1"] == (None, None)
    labor = rows_by(wh.fact_labor.select("shift_id", "hourly_rate", "labor_cost"), "shift_id")
    assert labor == {"S1": (20, 160), "S2": (31, 310), "S4": (31, 310), "S5": (Decimal("17.5"), 140)}
    assert {r["incident_id"] for r in wh.fact_incident.where("resident_key IS NULL").collect()} == {"I5"}
    assert {r["lead_id"] for r in wh.fact_lead.collect()} == {"D1", "D2", "D3"}


def test_cleaned_histories(wh):
    assert [tuple(r)[:4] for r in wh.care_history.clean.collect()] == [("R1", D(2025, 3, 1), "IL", "AL")]
    readings = {(r["resident_id"], r["period_end"]) for r in wh.resident_history.collect()}
    assert readings == {("R1", D(2025, 1, 31)), *((f"R{i}", D(2025, 6, 30)) for i in range(1, 6))}


def test_anomalies_and_row_statistics(spark, wh):
    assert rows_by(audit.anomaly_summary(wh).drop("source_file"), "table_name", "reason") == {
        ("resident_snapshots", "unknown_community_id"): (1, "medium", "quarantine"),
        ("shifts", "unresolvable_hourly_rate"): (1, "high", "quarantine"),
        ("leads", "duplicate_lead_id_conflicting_data"): (2, "medium", "quarantine")}
    changes = spark.createDataFrame(
        [("b/resident_snapshots_2025_01.csv", "resident_snapshots", "unchanged"), ("b/leads_2025_01.csv", "leads", "updated"),
         ("b/resident_snapshots_2025_06.csv", "resident_snapshots", "updated"), ("b/leads_2025_06.csv", "leads", "new")],
        "file_name string, table_name string, status string")
    alerts = rows_by(audit.revised_file_anomalies(changes), "table_name")
    assert alerts == {t: ("source_file_content_revised", 1, "high", "raise_to_client") for t in ("resident_snapshots", "leads")}
    stats = rows_by(audit.layer_row_stats(wh, changes), "table_name")
    # files new, updated and skipped; rows landed, in, out, dropped and flagged
    assert stats["resident_snapshots"] == (0, 1, 1, 6, 7, 6, 1, 1)
    assert stats["leads"] == (1, 1, 0, 5, 5, 3, 2, 2)
    assert stats["reviews"] == (0,) * 8
