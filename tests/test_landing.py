"""Landing, raw-value profiles and monthly reports on whole small tables."""

from pyspark.sql import functions as F

from stayline import catalog
from stayline.plans import audit
from stayline.plans.refresh import Refresh
from stayline.sources import sinks
from stayline.sources.tables import Inputs
from stayline.streaming.landing import newest_deliveries


def test_new_column_of_an_export_is_landed_and_reported(spark, sf0001, tmp_path):
    inputs = Inputs(spark, sf0001)
    # A column that no cleaner knows, made up for this test.
    inputs.override("resident_snapshots", inputs.resident_snapshots.withColumn("room", F.lit("R1")))
    refresh = Refresh(inputs, str(tmp_path))
    refresh.land()
    landed = refresh.raw_table("resident_snapshots")
    assert landed.where("room = 'R1'").count() == landed.count() > 0

    drift = audit.schema_drift_union(catalog.warehouse(spark, sf0001), ["resident_snapshots"])
    wh = catalog.warehouse(spark, sf0001)
    wh.inputs.override("resident_snapshots", inputs.resident_snapshots)
    wider = audit.schema_drift_union(wh, ["resident_snapshots"])
    assert wider.where("column_name <> 'room'").exceptAll(drift).count() == 0
    assert wider.where("column_name = 'room' AND non_null_rows > 0 AND NOT in_header").count() > 0


def test_written_table_without_rows_reads_back_empty(spark, sf0001, tmp_path):
    refresh = Refresh(Inputs(spark, sf0001), str(tmp_path))
    refresh._write_run("anomalies", spark.createDataFrame([], "table_name string, rows_affected long"))
    assert refresh.current("audit", "anomalies").count() == 0
    assert refresh.table_counts().first()["row_count"] == 0
    assert sinks.read_if_exists(spark, str(tmp_path / "nothing")) is None


def test_raw_profiles_cover_null_tokens_and_every_delivery(spark, sf0001):
    source = Inputs(spark, sf0001).shifts
    pairs = source.where("hourly_rate IS NOT NULL").select("hourly_rate", "role").distinct().count()
    assert catalog.resolve_keyed_rate(spark, sf0001).count() == pairs
    kept = catalog.dedupe_latest_by_key(spark, sf0001)
    assert kept.exceptAll(source.select(*kept.columns)).count() == 0


def test_arriving_rows_are_not_shuffled_to_find_the_newest(spark):
    rows = spark.createDataFrame(
        [("f", "2025-01-01", 1), ("f", "2025-01-02", 2), ("g", "2025-01-01", 3)], "source_file string, ingested_at string, n int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        newest = newest_deliveries(rows, None)
        assert "SortMergeJoin" not in newest._jdf.queryExecution().executedPlan().toString()
        assert sorted(r["n"] for r in newest.collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
