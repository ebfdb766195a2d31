"""The refresh: land new or revised exports, rebuild cleaned tables and the star schema,
record anomalies and statistics, and commit the ingest ledger last.

Layout under a warehouse root::

    raw/<source>/file_key=<sha256 of file name>/   current delivery of each file
    silver/<source>, silver/<source>_rejects, silver/resident_history
    reports/<report>                                  answered from the published gold tables
    gold/<table>                                     (fact_resident_day by month)
    audit/anomalies/run=<n>, audit/layer_stats/run=<n>, audit/check_results/run=<n>
    state/ingest_ledger/version=<n>, state/landed_files/version=<n>   hashes as committed; files in the raw layer

Every write either replaces a whole table, replaces the raw partitions of
the files it lands, or replaces this run's own version partition, so a run
that stopped part-way is repaired by running again.  The ledger version is
written after everything else: until it commits, a restarted run still sees
revised files as revised and raises their alert again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline import config as cfg
from stayline.functions.dates import table_of_file
from stayline.functions.text import ident
from stayline.plans import audit, metrics, quality
from stayline.plans.model import GOLD_ATTR, Warehouse
from stayline.sources import manifest, sinks
from stayline.sources.exports import read_exports
from stayline.sources.tables import Inputs, all_columns, with_columns_of, without_null_tokens

# Declared column types of the star schema.
GOLD_SCHEMAS = {
    "dim_community": [("community_key", "bigint"), ("community_id", "string"), ("state", "string"),
                      ("region", "string")],
    "dim_resident": [("resident_key", "bigint"), ("resident_id", "string"),
                     ("community_key", "bigint"), ("first_name", "string"),
                     ("last_name", "string"), ("dob", "date"), ("gender", "string"),
                     ("admit_date", "date"), ("discharge_date", "date"), ("care_level", "string"),
                     ("acuity_score", "decimal(18,4)")],
    "dim_resident_care_level": [("resident_care_level_key", "bigint"), ("resident_id", "string"),
                                ("care_level", "string"), ("effective_date", "date"),
                                ("end_date", "date"), ("is_current", "boolean"),
                                ("change_reason", "string")],
    "dim_unit": [("unit_key", "bigint"), ("unit_id", "string"), ("community_key", "bigint"),
                 ("unit_type", "string"), ("monthly_rent", "decimal(18,4)")],
    "dim_employee": [("employee_key", "bigint"), ("employee_id", "string"),
                     ("latest_role", "string"), ("latest_community_key", "bigint")],
    "dim_date": [("date", "date"), ("year", "int"), ("month", "int"), ("day", "int"),
                 ("month_name", "string"), ("quarter", "int"), ("day_of_week", "string")],
    "fact_resident_day": [("resident_key", "bigint"), ("community_key", "bigint"),
                          ("date", "date"), ("resident_care_level_key", "bigint")],
    "fact_acuity_snapshot": [("resident_key", "bigint"), ("snapshot_date", "date"),
                             ("acuity_score", "decimal(18,4)")],
    "fact_lease": [("lease_id", "string"), ("resident_key", "bigint"), ("unit_key", "bigint"),
                   ("community_key", "bigint"), ("move_in_date", "date"),
                   ("move_out_date", "date"), ("move_out_reason", "string"),
                   ("monthly_rate", "decimal(18,4)")],
    "fact_labor": [("shift_id", "string"), ("community_key", "bigint"),
                   ("employee_key", "bigint"), ("role", "string"), ("shift_date", "date"),
                   ("hours_worked", "decimal(18,4)"), ("hourly_rate", "decimal(18,4)"),
                   ("labor_cost", "decimal(38,8)")],
    "fact_incident": [("incident_id", "string"), ("resident_key", "bigint"),
                      ("community_key", "bigint"), ("incident_date", "date"),
                      ("incident_type", "string"), ("severity", "bigint"),
                      ("reported_by", "string")],
    "fact_review": [("review_id", "string"), ("community_key", "bigint"),
                    ("review_date", "date"), ("rating", "bigint"), ("has_response", "boolean"),
                    ("responded_at", "date")],
    "fact_lead": [("lead_id", "string"), ("community_key", "bigint"), ("lead_source", "string"),
                  ("created_date", "date"), ("tour_date", "date"), ("deposit_date", "date"),
                  ("move_in_date", "date"), ("status", "string"), ("lost_reason", "string")],
}

GOLD_ORDER = ("dim_community", "dim_resident_care_level", "dim_resident", "dim_unit",
              "dim_employee", "dim_date", "fact_resident_day", "fact_acuity_snapshot",
              "fact_lease", "fact_labor", "fact_incident", "fact_review", "fact_lead")

# Build order: each step's tables are written and read back before the next step uses them.  Within a step
# the groups are independent of each other; the tables of a group are built one after the other.
GOLD_STEPS = (
    (("dim_community",),),
    (("dim_resident_care_level", "dim_resident"), ("dim_employee",), ("dim_unit",), ("dim_date",)),
    (("fact_resident_day",), ("fact_labor",), ("fact_acuity_snapshot",), ("fact_lease",), ("fact_incident",),
     ("fact_review",), ("fact_lead",)),
)

FILE_KEY = "file_key"
RUN = "run"
VERSION = "version"


def file_key(file_name: str) -> str:
    """Partition value of a file in the raw layer: the SHA-256 of its name."""
    return hashlib.sha256(file_name.encode("utf-8")).hexdigest()


def typed(df: DataFrame, schema) -> DataFrame:
    return df.selectExpr(*[f"CAST({ident(c)} AS {t}) AS {ident(c)}" for c, t in schema])


class StoppedRun(RuntimeError):
    """Raised to end a refresh part-way on request."""


class Refresh:
    """One refresh of the warehouse at ``root`` from the inputs."""

    def __init__(self, inputs: Inputs, root: str):
        self.inputs = inputs
        self.spark: SparkSession = inputs.spark
        self.root = root
        self.ledger_path = sinks.table_path(root, "state", "ingest_ledger")
        self.run_id = sinks.next_version(self.spark, self.ledger_path, VERSION)
        self.window = manifest.window_bounds(inputs.export_files)
        self.written: list[tuple[str, str, str]] = []  # (layer, table, path)
        self.row_counts: dict[tuple[str, str], int] = {}  # taken while the tables were written
        self.landed_path = sinks.table_path(root, "state", "landed_files")
        self.schemas: dict[str, StructType] = {}  # by path; a table without rows has no file to tell it

    # -- state ------------------------------------------------------------
    def previous_ledger(self) -> DataFrame:
        committed = sinks.latest_version(self.spark, self.ledger_path, VERSION)
        return committed if committed is not None else self.inputs.ingest_ledger

    def changes(self) -> DataFrame:
        return manifest.file_change_detection(self.inputs.export_files, self.previous_ledger())

    def raw_path(self, table: str) -> str:
        return sinks.table_path(self.root, "raw", table)

    def raw_table(self, table: str) -> DataFrame:
        df = sinks.read_if_exists(self.spark, self.raw_path(table))
        if df is None:
            empty = self.inputs.table(table).limit(0)
            return with_columns_of(empty, cfg.SOURCE_COLUMNS[table])
        return df.drop(FILE_KEY)

    # -- raw layer --------------------------------------------------------
    def _current_rows(self) -> DataFrame:
        """Rows per file in its current delivery (0 for an empty delivery), one row per file."""
        latest = manifest.latest_delivery(self.inputs.export_files)
        counts = reduce(DataFrame.unionByName, [
            self.inputs.table(t).groupBy(cfg.SOURCE_FILE, cfg.INGESTED_AT).agg(
                F.count(F.lit(1)).alias("__rows")) for t in cfg.SOURCE_TABLES])
        joined = latest.join(
            counts, (latest["file_name"] == counts[cfg.SOURCE_FILE])
            & (latest["delivered_at"] == counts[cfg.INGESTED_AT]), "left")
        return joined.select("file_name", "table_name", "delivered_at",
                             F.coalesce("__rows", F.lit(0)).cast("long").alias("current_rows"))

    def land(self) -> DataFrame:
        """Write the current delivery of every new, revised or missing file; return the summary."""
        changes = self.changes()
        landed = sinks.latest_version(self.spark, self.landed_path, VERSION)
        present = (landed if landed is not None else self.spark.createDataFrame([], "file_name string")).withColumn(
            "present", F.lit(True))
        files = self._current_rows().join(changes.select("file_name", "status"), "file_name")
        # Stored before the writes below change what is present.
        files = sinks.publish(files.join(present, "file_name", "left"),
                              sinks.table_path(self.root, "state", f"landings/{VERSION}={self.run_id}"))
        due = files.where(F.col("status").isin("new", "updated") | F.col("present").isNull())

        def land_table(table: str) -> None:
            source = self.inputs.table(table)
            wanted = due.where(F.col("table_name") == table).select(
                F.col("file_name").alias(cfg.SOURCE_FILE),
                F.col("delivered_at").cast(source.schema[cfg.INGESTED_AT].dataType).alias(cfg.INGESTED_AT))
            rows = with_columns_of(source, all_columns(source, table)).join(
                wanted, [cfg.SOURCE_FILE, cfg.INGESTED_AT], "left_semi")
            # The long partition value is added only once the rows of a file are together.
            keyed = sinks.gathered(rows, [cfg.SOURCE_FILE]).withColumn(FILE_KEY, F.sha2(F.col(cfg.SOURCE_FILE), 256))
            sinks.overwrite_partitions(keyed, self.raw_path(table), [FILE_KEY], arranged=True)

        sinks.side_by_side(self.spark, [partial(land_table, t) for t in cfg.SOURCE_TABLES])
        # Only the names of files that lost all their rows come to the driver: each one's folder is emptied.
        for r in due.where("current_rows = 0 AND present").select("file_name", "table_name").collect():
            none = self.raw_table(r["table_name"]).limit(0)
            sinks.overwrite(none, f"{self.raw_path(r['table_name'])}/{FILE_KEY}={file_key(r['file_name'])}")
        # Only now do the files count as landed: a run that stops before this lands them again.
        everything = files.select("file_name").unionByName(present.select("file_name")).distinct()
        sinks.overwrite_partitions(everything.withColumn(VERSION, F.lit(self.run_id).cast("long")),
                                   self.landed_path, [VERSION])
        summary = files.groupBy("table_name", "status").agg(
            F.count(F.lit(1)).cast("long").alias("file_count"),
            F.sum("current_rows").cast("long").alias("row_count"))
        return summary.orderBy("table_name", "status")

    def raw_inputs(self) -> Inputs:
        raw = Inputs(self.spark, self.inputs.folder)
        for name in ("communities", "export_files", "ingest_ledger"):
            raw.override(name, self.inputs.table(name))
        for t in cfg.SOURCE_TABLES:
            raw.override(t, self.raw_table(t))
        return raw

    # -- cleaned layer ----------------------------------------------------
    def _write(self, layer: str, name: str, df: DataFrame, partition_by=None, **options) -> DataFrame:
        path = sinks.table_path(self.root, layer, name)
        self.written.append((layer, name, path))
        self.schemas[path] = df.schema
        count = Observation()
        stored = sinks.publish(df, path, partition_by, count=count, **options)
        self.row_counts[layer, name] = count.get["rows"]
        return stored

    def build_silver(self) -> Warehouse:
        """Write every cleaned table, its rejects and the resident history; pin them for gold."""
        wh = Warehouse(self.raw_inputs(), window=self.window, store_sources=cfg.SOURCE_TABLES)

        def write_source(table: str) -> None:
            c = wh.cleaned(table)
            clean = self._write("silver", table, c.clean)
            rejects = self._write("silver", f"{table}_rejects", c.rejects)
            wh.provide_cleaned(table, clean, rejects)

        def write_history() -> None:
            wh.provide(resident_history=self._write("silver", "resident_history", wh.resident_history))

        sinks.side_by_side(self.spark, [*(partial(write_source, t) for t in cfg.SOURCE_TABLES), write_history])
        self._list_in_order("silver", [*(n for t in cfg.SOURCE_TABLES for n in (t, f"{t}_rejects")), "resident_history"])
        return wh

    def _list_in_order(self, layer: str, names: Sequence[str]) -> None:
        """List a layer's written tables as ``names`` has them, whichever was written first."""
        others = [w for w in self.written if w[0] != layer]
        self.written = others + sorted((w for w in self.written if w[0] == layer), key=lambda w: names.index(w[1]))

    # -- star schema --------------------------------------------------------
    def build_gold(self, wh: Warehouse) -> Warehouse:
        """Write the 13 tables with their declared types, each read back before its dependents."""
        def write_group(names: Sequence[str]) -> None:
            for name in names:
                if name == "fact_resident_day":
                    df = typed(wh.census_by_month(), [*GOLD_SCHEMAS[name], ("month", "string")])
                    back = self._write("gold", name, df, ["month"], arranged=True)
                else:
                    back = self._write("gold", name, typed(wh.table(name), GOLD_SCHEMAS[name]))
                wh.provide(**{GOLD_ATTR.get(name, name): back})

        for groups in GOLD_STEPS:
            sinks.side_by_side(self.spark, [partial(write_group, g) for g in groups])
        self._list_in_order("gold", GOLD_ORDER)
        return wh

    # -- audit and ledger -----------------------------------------------------
    def _write_run(self, name: str, df: DataFrame) -> None:
        path = sinks.table_path(self.root, "audit", name)
        df, count = df.withColumn(RUN, F.lit(self.run_id).cast("long")), Observation()
        sinks.overwrite_partitions(df, path, [RUN], count)
        self.row_counts["audit", name] = count.get["rows"]
        self.schemas[path] = df.schema
        self.written.append(("audit", name, path))

    def write_audit(self, wh: Warehouse, changes: DataFrame) -> None:
        revised = audit.revised_file_anomalies(changes).select(
            "table_name", "reason", F.lit(None).cast("string").alias(cfg.SOURCE_FILE),
            "rows_affected", "severity", "action")
        anomalies = audit.anomaly_summary(wh).unionByName(revised)
        self._write_run("anomalies", anomalies)
        self._write_run("layer_stats", audit.layer_row_stats(wh, changes))

    def commit_ledger(self) -> None:
        """Write the next ledger version: the last step of a run."""
        # Files of unknown tables were not landed, so they stay new until a table takes them.
        landed = self.inputs.export_files.where(F.coalesce(table_of_file("file_name"), F.col("table_name"))
                                                .isin(*cfg.SOURCE_TABLES))
        nxt = manifest.ingest_ledger_upsert(landed, self.previous_ledger())
        count = Observation()
        sinks.overwrite_partitions(
            nxt.select("file_name", "file_hash").withColumn(VERSION, F.lit(self.run_id).cast("long")),
            self.ledger_path, [VERSION], count)
        self.row_counts["audit", "ingest_ledger"] = count.get["rows"]
        self.written.append(("audit", "ingest_ledger", self.ledger_path))

    # -- whole run ------------------------------------------------------------
    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every step; ``stop_after`` ends the run after the named step (to rehearse a stop)."""
        changes = self.changes()  # read before the ledger commit at the end of the run
        self.land()
        if stop_after == "land":
            raise StoppedRun("land")
        wh = self.build_silver()
        if stop_after == "silver":
            raise StoppedRun("silver")
        self.build_gold(wh)
        if stop_after == "gold":
            raise StoppedRun("gold")
        self.write_audit(wh, changes)
        self.commit_ledger()
        return self.table_counts()

    def current(self, layer: str, name: str) -> DataFrame:
        """A written table as of this run (audit tables: this run's version)."""
        paths = {(lay, nm): pth for lay, nm, pth in self.written}
        path = paths.get((layer, name), sinks.table_path(self.root, layer, name))
        reader = self.spark.read
        df = (reader.schema(self.schemas[path]) if path in self.schemas else reader).parquet(path)
        if layer == "audit" and name == "ingest_ledger":
            return df.where(F.col(VERSION) == self.run_id).drop(VERSION)
        if layer == "audit":
            return df.where(F.col(RUN) == self.run_id).drop(RUN)
        if layer == "gold" and name == "fact_resident_day":
            return df.drop("month")
        return df

    def table_counts(self) -> DataFrame:
        """Rows of every table this run has written, as counted by the writes."""
        rows = [(layer, name, self.row_counts[layer, name]) for layer, name, _ in self.written]
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count long")


def fingerprints(refresh: Refresh) -> DataFrame:
    """Row count and an order-free content hash of every table a run wrote.

    The hash is the sum of per-row 64-bit hashes, so equal multisets of rows
    give equal fingerprints whatever the file layout.
    """
    parts = []
    for layer, name, _ in refresh.written:
        df = refresh.current(layer, name)
        # The hash skips NULLs, so where they stand is hashed too.
        columns = [F.col(ident(c)) for c in df.columns]
        hashed = df.select(F.xxhash64(*columns, *[c.isNull() for c in columns]).alias("h"))
        # Sums of longs are far cheaper than one of decimals; in three parts they hold 2^41 rows.
        parts.append(hashed.selectExpr("h >> 44 AS high", "(h >> 22) & 4194303 AS middle", "h & 4194303 AS low").agg(
            F.count(F.lit(1)).cast("long").alias("rows"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,0)").alias(c) for c in ("high", "middle", "low")],
        ).select(F.lit(name).alias("table_name"), "rows", F.expr(
            "CAST(high * 17592186044416BD + middle * 4194304BD + low AS DECIMAL(38,0))").alias("hash")))
    return reduce(DataFrame.unionByName, parts)


def declared_columns(name: str) -> StructType:
    """A star-schema table's columns and types."""
    return StructType.fromDDL(", ".join(f"{c} {t}" for c, t in GOLD_SCHEMAS[name]))


def scan_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A star-schema table of the warehouse at ``root``; empty if it was never stored or has no rows."""
    columns = declared_columns(name)
    if name == "fact_resident_day":
        columns = columns.add("month", "string")  # it is stored by month
    return sinks.scan(spark, sinks.table_path(root, "gold", name), columns).select(
        *[c for c, _ in GOLD_SCHEMAS[name]])


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that a refresh published at ``root``; tables that it hasn't stored are empty.

    Reports and checks on it read the stored tables; no export is read or
    cleaned again.
    """
    gold = {name: scan_star_table(spark, root, name) for name in GOLD_ORDER}
    raw = Inputs(spark, root)
    raw.override("communities", gold["dim_community"].drop("community_key"))
    for t in cfg.SOURCE_TABLES:
        rows = sinks.read_if_exists(spark, sinks.table_path(root, "raw", t))
        if rows is None:
            columns = [*cfg.SOURCE_COLUMNS[t], cfg.SOURCE_FILE]
            rows = spark.createDataFrame([], ", ".join(f"{c} string" for c in columns) + f", {cfg.INGESTED_AT} timestamp")
        raw.override(t, rows.drop(FILE_KEY))
    window = gold["dim_date"].agg(F.min("date"), F.max("date")).first()
    wh = Warehouse(raw, window=tuple(window), store_sources=())
    for t in cfg.SOURCE_TABLES:
        stored = [sinks.read_if_exists(spark, sinks.table_path(root, "silver", n)) for n in (t, f"{t}_rejects")]
        built = wh.cleaned(t)  # an empty table has no file that tells its columns, but cleaning does
        wh.provide_cleaned(t, *(df if df is not None else b.limit(0) for df, b in zip(stored, (built.clean, built.rejects))))
    history = sinks.read_if_exists(spark, sinks.table_path(root, "silver", "resident_history"))
    wh.provide(resident_history=history if history is not None else wh.resident_history.limit(0),
               **{GOLD_ATTR.get(name, name): df for name, df in gold.items()})
    return wh


def layer_scan(inputs: Inputs, root: str) -> DataFrame:
    """Each star-schema table's columns and rows as scanned before and after the warehouse at ``root`` is built."""
    def rows_of_each() -> DataFrame:
        return reduce(DataFrame.unionByName, [
            scan_star_table(inputs.spark, root, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows") for name in GOLD_ORDER])

    before = {r["table_name"]: r["rows"] for r in rows_of_each().collect()}
    run_through_gold(inputs, root)
    tables = [(name, [f"{c} {t}" for c, t in GOLD_SCHEMAS[name]], before[name]) for name in GOLD_ORDER]
    declared = inputs.spark.createDataFrame(tables, "table_name string, columns array<string>, rows_before long")
    return declared.join(rows_of_each(), "table_name").withColumnRenamed("rows", "rows_after")


def run_silver_only(inputs: Inputs, root: str) -> DataFrame:
    """Land and clean: the cleaned-layer summary of a refresh."""
    r = Refresh(inputs, root)
    r.land()
    wh = r.build_silver()
    return audit.silver_summary(wh)


def run_through_gold(inputs: Inputs, root: str) -> DataFrame:
    """Land, clean and build the star schema; row counts of the 13 tables."""
    r = Refresh(inputs, root)
    r.land()
    r.build_gold(r.build_silver())
    return r.table_counts().where(F.col("layer") == "gold").select("table_name", "row_count")


def validation_suite(refresh: Refresh, wh: Warehouse) -> DataFrame:
    """Run every check over the written tables, store the results and the verdict, return it."""
    results = quality.all_check_results(wh)
    refresh._write_run("lease_overlaps", quality.overlapping_leases(wh))
    refresh._write_run("score_offenders", quality.out_of_range_scores(wh))
    refresh._write_run("check_results", results)
    stored = refresh.current("audit", "check_results")
    verdict = quality.validation_verdict(stored, wh.as_of)
    refresh._write_run("verdict", verdict.withColumn("checked_at", F.current_timestamp()))
    return refresh.current("audit", "verdict").drop("checked_at")


def reporting_refresh(inputs: Inputs, root: str) -> DataFrame:
    """Refresh the warehouse at ``root``, store its reports from the published tables and return the key figures.

    The reports are read from the stored star schema alone, so the same
    published tables always give the same reports.
    """
    Refresh(inputs, root).run()
    wh = open_warehouse(inputs.spark, root)
    names = [report.__name__ for report in metrics.REPORTS]
    stored = dict(zip(names, sinks.side_by_side(inputs.spark, [
        lambda report=report: sinks.publish(report(wh), sinks.table_path(root, "reports", report.__name__))
        for report in metrics.REPORTS])))
    return metrics.key_figures(wh, stored["monthly_occupancy"], stored["labor_cost_per_resident_day"])


def land_exports(spark: SparkSession, folder: str, root: str, communities: DataFrame) -> DataFrame:
    """Land the CSV exports in ``folder`` in the raw layer at ``root``; one row per file tells what it held.

    Files are found, hashed and compared with the ledger of the last landing;
    new and changed ones replace their rows, and the ledger is committed
    last.  All columns land, also those that no later step knows.  Counts
    leave out the lineage columns and take the exports' null tokens as NULL.
    """
    inputs = read_exports(spark, folder, communities)
    refresh = Refresh(inputs, root)
    refresh.land()
    refresh.commit_ledger()
    parts = []
    for table in cfg.SOURCE_TABLES:
        raw = refresh.raw_table(table)
        columns = all_columns(raw, table)
        values = [F.col(ident(c)) for c in columns]
        parts.append(without_null_tokens(raw, columns).groupBy(F.col(cfg.SOURCE_FILE).alias("file_name")).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(reduce(lambda a, b: a + b, [v.isNotNull().cast("long") for v in values])).alias("value_count"),
            F.sum(reduce(lambda a, b: a + b, [F.coalesce(F.length(v), F.lit(0)).cast("long") for v in values]))
            .alias("char_count")))
    held = reduce(DataFrame.unionByName, parts)
    files = manifest.latest_delivery(inputs.export_files).select(
        "file_name", "table_name", F.size(F.split("header", ",")).cast("long").alias("column_count"))
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("row_count", "value_count", "char_count")}
    return files.join(held, "file_name", "left").withColumns(counts)
