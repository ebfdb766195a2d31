import datetime as dt

from small_warehouse import warehouse_of

from stayline.plans import access
from stayline.plans.access import resolve_access_scope

COMMUNITIES = [("C001", "n1", "OR", "Pacific Northwest", dt.date(2000, 1, 1)),
               ("C002", "n2", "OR", "Pacific Northwest", dt.date(2000, 1, 1)),
               ("C006", "n6", "AZ", "Southwest", dt.date(2000, 1, 1))]
SCHEMA = ("request_id long, role string, grant_region string, grant_community_id string, "
          "req_community_id string, req_region string, start_date date, end_date date, period date")


def resolve(spark, rows):
    comm = spark.createDataFrame(
        COMMUNITIES, "community_id string, community_name string, state string, region string, opened_date date")
    req = spark.createDataFrame([r + (None, None, None) for r in rows], SCHEMA)
    return {r["request_id"]: (r["allowed"], r["unrestricted"], r["community_ids"])
            for r in resolve_access_scope(req, comm).collect()}


def test_grants_and_requests(spark):
    got = resolve(spark, [
        (1, "corporate_admin", None, None, None, None),
        (2, "regional_director", "Pacific Northwest", None, None, None),
        (3, "community_executive_director", None, "C001", None, None),
        (4, "community_executive_director", None, "C001", "C002", None),
        (5, "community_executive_director", None, "C001", None, "Pacific Northwest"),
        (6, "community_executive_director", None, "C001", None, "Southwest"),
        (7, "auditor", None, None, None, None),
        (8, None, None, None, None, None),
        (9, "Regional_Director", "Pacific Northwest", None, None, None),
        (10, "corporate_admin", None, None, None, "Northeast"),
        (11, "corporate_admin", None, None, "C999", None),
        (12, "regional_director", None, None, None, None),
        (13, "regional_director", "Pacific Northwest", None, "C006", "Pacific Northwest"),
    ])
    assert got[1] == (True, True, None)
    assert got[2] == (True, False, ["C001", "C002"])
    assert got[3] == (True, False, ["C001"])
    assert got[4] == (False, False, None)
    assert got[5] == (True, False, ["C001"])
    assert got[6] == (False, False, None)
    assert got[7] == (False, False, None)
    assert got[8] == (False, False, None)
    assert got[9] == (False, False, None)
    assert got[10] == (True, False, [])
    assert got[11] == (True, False, ["C999"])
    assert got[12] == (True, False, [])
    assert got[13] == (False, False, None)


def test_requests_are_answered_among_communities_with_stays(spark):
    """C002 is listed and has a unit, but nobody lives there."""
    wh = warehouse_of(
        spark,
        resident_snapshots=[dict(resident_id="R1", community_id="C001", admit_date="2025-06-29", care_level="AL", acuity_score="3")],
        unit_snapshots=[dict(unit_id=f"U{n}", community_id=f"C00{n}", snapshot_date="2025-06-01") for n in (1, 2)])
    totals = access._running_resident_days(wh).collect()
    assert [(r["community_id"], r["total_units"], r["running_days"][-3:]) for r in totals] == [("C001", 1, [0, 1, 2])]
    requests = spark.createDataFrame([
        (1, "corporate_admin", None, None, None, None, None, None, None),
        (2, "corporate_admin", None, None, None, None, None, dt.date(2025, 6, 29), None),
        (3, "corporate_admin", None, None, "C002", None, None, None, None)], SCHEMA)
    found = access.scoped_occupancy_by_request(wh, requests).collect()
    assert [(r["request_id"], r["community_id"], r["occupied_resident_days"]) for r in found] == [(1, "C001", 2), (2, "C001", 1)]
