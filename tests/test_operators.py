import datetime as dt

from pyspark.sql import functions as F

from stayline.operators.dedupe import dedupe_latest_by_key, latest_per_key
from stayline.operators.intervals import (
    expand_days,
    expand_with_versions,
    overlapping_intervals,
    split_by_version,
)
from stayline.operators.keys import with_dense_key
from stayline.session import run_folder
from stayline.sources import sinks

D = dt.date


def test_dedupe_keeps_latest_delivery(spark):
    t1, t2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    rows = [("S1", "a", "f1", t1), ("S1", "b", "f2", t2), (" S1", "c", "f1", t1),
            (None, "d", "f1", t1), (None, "e", "f2", t1)]
    df = spark.createDataFrame(rows, "k string, v string, source_file string, ingested_at timestamp")
    got = {r["k"]: r["v"] for r in dedupe_latest_by_key(df, ["k"]).collect()}
    assert got == {"S1": "b", " S1": "c", None: "e"}


def test_latest_per_key_null_ranks_lowest(spark):
    df = spark.createDataFrame([(1, None, "x"), (1, 5, "y")], "k int, o int, v string")
    assert latest_per_key(df, ["k"], ["o"]).collect()[0]["v"] == "y"


def test_dense_keys_are_dense_and_ordered(spark):
    names = [f"U{i:04d}" for i in range(500)] + ["a", "B", "é"]
    df = spark.createDataFrame([(n,) for n in names], "unit_id string").repartition(7)
    keys = with_dense_key(df, ["unit_id"], "unit_key", run_folder(spark, "test-keys"), partitions=5)
    got = sorted((r["unit_key"], r["unit_id"]) for r in keys.collect())
    assert [k for k, _ in got] == list(range(1, len(names) + 1))
    assert [n for _, n in got] == sorted(names)


def test_expand_days_counts(spark):
    df = spark.createDataFrame(
        [("a", D(2025, 1, 30), D(2025, 2, 2)), ("b", D(2025, 6, 29), None),
         ("c", D(2025, 3, 5), D(2025, 3, 1)), ("d", None, D(2025, 3, 1))],
        "id string, admit date, discharge date")
    days = expand_days(df, "admit", F.coalesce("discharge", F.lit(D(2025, 6, 30))))
    got = {r["id"]: r["n"] for r in days.groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert got == {"a": 4, "b": 2}


def test_point_in_time_versions(spark):
    stays = spark.createDataFrame([("r1", D(2025, 1, 1), D(2025, 1, 10))],
                                  "rid string, admit date, discharge date")
    versions = spark.createDataFrame(
        [("r1", D(2025, 1, 5), D(2025, 1, 8), 1, "IL"), ("r1", D(2025, 1, 8), None, 2, "AL"),
         ("r1", D(2025, 1, 9), D(2025, 1, 9), 3, "MC")],
        "rid string, eff date, end date, k int, level string")
    days = expand_with_versions(stays, versions, "rid", "admit", F.col("discharge"), "eff", "end",
                                ["k", "level"])
    got = {r["date"].day: r["k"] for r in days.collect()}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: 1, 6: 1, 7: 1, 8: 2, 9: 2, 10: 2}


def test_overlap_uses_running_max(spark):
    rows = [("r", "L1", D(2025, 1, 1), D(2025, 6, 1)), ("r", "L2", D(2025, 2, 1), D(2025, 2, 10)),
            ("r", "L3", D(2025, 3, 1), D(2025, 3, 5)),
            ("s", "M1", D(2025, 1, 1), D(2025, 3, 1)), ("s", "M2", D(2025, 3, 1), D(2025, 4, 1)),
            ("t", "N1", D(2025, 1, 1), None), ("t", "N2", D(2025, 5, 1), None)]
    df = spark.createDataFrame(rows, "res string, lease string, s date, e date")
    got = sorted(r["lease"] for r in overlapping_intervals(df, "res", "s", "e", "lease").collect())
    assert got == ["L2", "L3", "N2"]


def test_stays_are_cut_where_their_version_changes(spark):
    """Overlapping, empty, startless and distant versions; the second stay has none."""
    stays = spark.createDataFrame([("r1", D(2025, 1, 1), D(2025, 1, 10)), ("r2", D(2025, 1, 1), D(2025, 1, 1))],
                                  "rid string, first date, last date")
    versions = spark.createDataFrame(
        [("r1", D(2025, 1, 3), D(2025, 1, 8), 1), ("r1", D(2025, 1, 5), D(2025, 1, 6), 2), ("r1", D(2025, 1, 9), D(2025, 1, 9), 3),
         ("r1", None, None, 4), ("r1", D(2025, 3, 1), None, 5)], "rid string, eff date, end date, k int")
    parts = split_by_version(stays, versions, "rid", "first", "last", "eff", "end", ["k"])
    assert parts.columns == ["rid", "first", "last", "k"]
    by_day = {(r["rid"], d): r["k"] for r in parts.collect() for d in range(r["first"].day, r["last"].day + 1)}
    assert by_day == {("r2", 1): None} | {("r1", d): k for d, k in enumerate([None, None, 1, 1, 2, 1, 1, None, None, None], 1)}
    assert parts.count() < len(by_day)


def test_arranged_rows_are_written_without_sorting(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "CAST(id % 3 AS STRING) AS month")
    before = spark.conf.get(sinks.OPEN_WRITERS)
    with sinks.open_partitions(spark):
        assert spark.conf.get(sinks.OPEN_WRITERS) == str(sinks.OPEN_PARTITIONS)
    stored = sinks.publish(df, str(tmp_path / "t"), ["month"], arranged=True)
    assert sorted(r["id"] for r in stored.collect()) == list(range(6))
    assert spark.conf.get(sinks.OPEN_WRITERS) == before


def test_rows_with_few_repeats_are_not_sorted_before_they_move(spark):
    df = spark.createDataFrame([("a", "f1", 1), ("a", "f2", 2), ("b", "f1", 1), (None, "f1", 1), (None, "f1", 3)],
                               "id string, source_file string, ingested_at int")
    newest = dedupe_latest_by_key(df, ["id"], few_repeats=True)
    assert {(r["id"], r["ingested_at"]) for r in newest.collect()} == {("a", 2), ("b", 1), (None, 3)}
    plan = dedupe_latest_by_key(df, ["id"], few_repeats=True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
