"""Refreshes over tables without residents, rejects or revised files."""

import threading
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from small_warehouse import rows_by, warehouse_of

from stayline import catalog
from stayline.plans import audit, metrics, quality
from stayline.plans.model import Warehouse
from stayline.plans.refresh import Refresh, fingerprints, open_warehouse, scan_star_table
from stayline.sources import sinks


@pytest.fixture(scope="module")
def inputs(spark):
    return warehouse_of(
        spark, last_period="2025_02",
        unit_snapshots=[dict(unit_id="U1", community_id="C001", unit_type="IL", monthly_rent="4000")],
        shifts=[dict(shift_id="S1", community_id="C001", employee_id="E1", role="Nurse", shift_date="2025-01-05",
                     hours_worked="7.5", hourly_rate="{'Nurse': 31}")],
        reviews=[dict(review_id="V1", community_id="C001", review_date="2025-01-05", rating="4")]).inputs


def test_refresh_without_residents_or_rejects(spark, inputs, tmp_path):
    root = str(tmp_path / "warehouse")
    Refresh(inputs, root).run()
    stored = {name: scan_star_table(spark, root, name).count() for name in (
        "dim_community", "dim_resident", "dim_unit", "fact_resident_day", "fact_labor", "fact_review", "fact_lead")}
    assert stored == {"dim_community": 2, "dim_resident": 0, "dim_unit": 1, "fact_resident_day": 0, "fact_labor": 1,
                      "fact_review": 1, "fact_lead": 0}
    wh = open_warehouse(spark, root)
    assert all(report(wh).count() == 0 for report in metrics.REPORTS)
    assert quality.all_check_results(wh).where("status <> 'pass'").count() == 0
    assert all(wh.cleaned(t).rejects.count() == 0 for t in ("resident_snapshots", "shifts", "reviews"))

    # Nothing new has arrived, so a second refresh leaves the same tables.
    Refresh(inputs, root).run()
    assert rows_by(scan_star_table(spark, root, "fact_labor").select("shift_id", "labor_cost"), "shift_id") == {"S1": (232.5,)}
    assert scan_star_table(spark, root, "dim_unit").count() == 1


def test_fingerprints_add_up_row_hashes_without_decimals(spark, inputs):
    rows = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, NULL, 'x') AS name")
    stored = SimpleNamespace(written=[("gold", "rows", "")], current=lambda layer, name: rows)
    hashes = [r[0] for r in rows.selectExpr("xxhash64(id, name, id IS NULL, name IS NULL)").collect()]
    found = fingerprints(stored)
    assert tuple(found.first()) == ("rows", 1000, sum(hashes))
    assert "sum(cast(xxhash64" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_layer_statistics_read_landed_rows_once(spark, inputs):
    wh = Warehouse(inputs)
    wh._landed["shifts"] = wh.landed("shifts").alias("landed_shifts")
    changes = spark.createDataFrame([("b/shifts_2025_02.csv", "shifts", "new"), ("b/shifts_2025_01.csv", "shifts", "unchanged")],
                                    "file_name string, table_name string, status string")
    stats = audit.layer_row_stats(wh, changes)
    assert stats._jdf.queryExecution().analyzed().toString().count("SubqueryAlias landed_shifts") == 1
    found = rows_by(stats, "table_name")
    assert found["shifts"] == (1, 0, 1, 1, 1, 1, 0, 0)
    assert found["leads"] == (0,) * 8 and len(found) == 8


def test_stored_tables_are_packed_tightly(spark, tmp_path):
    sinks.overwrite(spark.range(10), str(tmp_path / "whole"))
    sinks.overwrite_partitions(spark.range(10).withColumn("run", F.lit(1)), str(tmp_path / "parts"), ["run"])
    for folder in ("whole", "parts/run=1"):
        assert all(".zstd." in f.name for f in (tmp_path / folder).glob("*.parquet"))


def test_independent_writes_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=30)  # broken unless two writes are under way at once

    def write(name):
        both.wait()
        return name, spark.conf.get(sinks.OPEN_WRITERS)

    before = spark.conf.get(sinks.OPEN_WRITERS)
    found = sinks.side_by_side(spark, [lambda: write("a"), lambda: write("b")])
    assert found == [("a", str(sinks.OPEN_PARTITIONS)), ("b", str(sinks.OPEN_PARTITIONS))]
    assert spark.conf.get(sinks.OPEN_WRITERS) == before
    with pytest.raises(ZeroDivisionError):
        sinks.side_by_side(spark, [lambda: 1 // 0, lambda: 1])


@pytest.mark.parametrize("job", ["anomaly_summary", "check_future_dates", "check_offenders"])
def test_sources_read_once_are_not_stored(spark, inputs, monkeypatch, job):
    built = []

    def warehouse(spark, folder, **options):
        built.append(Warehouse(inputs, **options))
        return built[-1]

    monkeypatch.setattr(catalog, "warehouse", warehouse)
    getattr(catalog, job)(spark, "unused").collect()
    assert not (Path(built[0].workdir) / "deduplicated").exists()
