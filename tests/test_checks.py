"""Every data-quality check passes on sound tables and fails on one fault injected for it."""

import copy
import re

import pytest
from pyspark.sql import functions as F
from small_warehouse import warehouse_of

from stayline.plans import quality
from stayline.session import run_folder


@pytest.fixture(scope="module")
def sound(spark):
    def resident(rid, admit, discharge=None):
        return dict(resident_id=rid, community_id="C001", admit_date=admit, discharge_date=discharge, care_level="IL",
                    acuity_score="3")

    return warehouse_of(
        spark,
        resident_snapshots=[resident("R1", "2025-01-01"), resident("R2", "2025-01-11", "2025-01-20")],
        unit_snapshots=[dict(unit_id=u, community_id="C001", monthly_rent="4000") for u in ("U1", "U2")],
        leases=[dict(lease_id=lease, resident_id="R1", unit_id="U1", community_id="C001", move_in_date=first,
                     move_out_date=last, monthly_rate="3900.50")
                for lease, first, last in (("L1", "2025-01-01", "2025-02-01"), ("L2", "2025-02-01", None))],
        shifts=[dict(shift_id="S1", community_id="C001", employee_id="E1", role="Nurse", shift_date="2025-01-05",
                     hours_worked="7.5", hourly_rate="{'Nurse': 31}")],
        incident_reports=[dict(incident_id="I1", resident_id="R1", community_id="C001", incident_date="2025-01-05", severity="5")],
        reviews=[dict(review_id="V1", community_id="C001", review_date="2025-01-05", rating="1")],
        leads=[dict(lead_id="D1", community_id="C001", created_date="2025-01-05")])


def with_fault(wh, table, change):
    """The warehouse with ``change`` made to one star-schema table."""
    faulty = copy.copy(wh)
    faulty.workdir = run_folder(wh.spark, "faulty")
    faulty.provide(**{table: change(wh.table(table))})
    return faulty


def setting(column, value):
    return lambda df: df.withColumn(column, F.lit(value).cast(df.schema[column].dataType))


def doubled(df):
    return df.unionByName(df)


def failures(results):
    return {r["check"] for r in results.where("status <> 'pass'").collect()}


def test_sound_tables_pass_every_check(sound):
    results = quality.all_check_results(sound)
    assert failures(results) == set()
    verdict = quality.validation_verdict(results, sound.as_of).first()
    assert verdict["verdict_ok"] and verdict["checks_run"] == verdict["checks_passed"] > 40


@pytest.mark.parametrize("check,table,change,failing,violations", [
    (quality.check_sum_reconciliation, "fact_lease", lambda df: df.where("lease_id <> 'L2'"),
     "aggregate_reconciliation[total_lease_revenue]", None),
    (quality.check_sum_reconciliation, "fact_labor", setting("hours_worked", 7.4999),
     "aggregate_reconciliation[total_shift_hours]", None),
    (quality.check_resident_days, "fact_resident_day", lambda df: df.where("date <> '2025-06-30'"),
     "aggregate_reconciliation[total_resident_days]", None),
    (quality.check_interval_overlap, "fact_lease", setting("move_out_date", "2025-02-02"), quality.OVERLAP, 1),
    (quality.check_occupancy_bounds, "dim_unit", lambda df: df.where("unit_id = 'U1'"), quality.OCCUPANCY, 1),
    (quality.check_date_order, "dim_resident", setting("discharge_date", "2025-01-10"), quality.DATE_ORDER, 1),
    (quality.check_future_dates, "fact_lead", setting("created_date", "2025-07-01"), quality.FUTURE_DATES, 1),
    (quality.check_acuity_range, "dim_resident", setting("acuity_score", 10.5), quality.ACUITY, 2),
    (quality.check_severity_rating_range, "fact_incident", setting("severity", 6), quality.SEVERITY, 1),
    (quality.check_severity_rating_range, "fact_review", setting("rating", None), quality.RATING, 1),
    (quality.check_referential_integrity, "fact_lead", setting("community_key", 99),
     "referential_integrity[fact_lead.community_key]", 1),
    (quality.check_key_uniqueness, "fact_review", doubled, "primary_key_uniqueness[fact_review.review_id]", 1),
])
def test_a_fault_fails_its_check(sound, check, table, change, failing, violations):
    results = check(with_fault(sound, table, change))
    assert failures(results) == {failing}
    if violations is not None:
        assert results.where(F.col("check") == failing).first()["violations"] == violations


def test_offenders_name_the_faulty_records(sound):
    faulty = with_fault(with_fault(sound, "fact_incident", setting("severity", 0)),
                        "dim_resident", setting("discharge_date", "2025-07-02"))
    found = {(r["check"], r["table_name"], r["record_id"]) for r in quality.check_offenders(faulty).collect()}
    assert found == {(quality.SEVERITY, "fact_incident", "I1"),
                     *((quality.FUTURE_DATES, "dim_resident", r) for r in ("R1", "R2"))}


def test_foreign_keys_are_counted_together_before_they_are_taken_apart(spark):
    facts = warehouse_of(spark)
    key = "resident_key long, community_key long, resident_care_level_key long, date date"
    facts.provide(fact_resident_day=spark.createDataFrame([(7, 8, None, None), (7, 9, None, None)], key))
    found = quality.check_referential_integrity(facts)
    plan = found._jdf.queryExecution().analyzed().toString()
    assert re.search(r"Aggregate \[community_key#\d+L?, resident_key#\d+L?, resident_care_level_key#\d+L?\]", plan)
    violations = {r["check"]: r["violations"] for r in found.collect() if "[fact_resident_day." in r["check"]}
    assert list(sorted(violations.values())) == [0, 2, 2]


def test_future_dates_are_found_without_looking_up_keys(spark):
    wh = warehouse_of(spark, shifts=[
        dict(shift_id="S1", community_id="C001", employee_id="E1", role="Nurse", shift_date="2025-07-05",
             hours_worked="8", hourly_rate="{'Nurse': 31}")])
    assert [tuple(r) for r in quality.future_dates(wh).collect()] == [
        (quality.FUTURE_DATES, "fact_labor", "S1", 1, "fact_labor.shift_date")]
    assert not {"dim_employee", "dim_unit"} & set(vars(wh))
