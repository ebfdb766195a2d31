"""What redelivered exports changed: record by record, and in the occupancy reported before."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline import config as cfg
from stayline.functions import rounded_ratio
from stayline.functions.dates import period_start, period_start_sql, table_of_file
from stayline.functions.text import ident
from stayline.operators.dedupe import latest_per_key
from stayline.operators.intervals import clip_intervals, stay_stop, total_days, valid_stays
from stayline.plans import cleaning, metrics
from stayline.plans.model import Warehouse
from stayline.sources.tables import Inputs, all_columns, rows_of_deliveries

EARLIER, CURRENT = 1, 2  # bits that tell in which of two deliveries something stands
WHOLE_ROW = ""


def last_two_deliveries(export_files: DataFrame) -> DataFrame:
    """The current delivery of each file that came more than once, and the one before it, with their ``side``."""
    newest_first = Window.partitionBy("file_name").orderBy(F.desc("delivered_at"))
    ranked = export_files.select("file_name", "table_name", "delivered_at").dropDuplicates(
        ["file_name", "delivered_at"]).withColumns({
            "nth": F.row_number().over(newest_first),
            "deliveries": F.count(F.lit(1)).over(Window.partitionBy("file_name"))})
    return ranked.where("deliveries > 1 AND nth <= 2").select(
        "file_name", F.coalesce(table_of_file("file_name"), F.col("table_name")).alias("table_name"), "delivered_at",
        F.when(F.col("nth") == 1, CURRENT).otherwise(EARLIER).alias("side"))


def revised_file_changes(inputs: Inputs) -> DataFrame:
    """Records that differ between a file's current delivery and the one before it.

    A record is all rows with one value in the table's first column, taken as
    a set.  Every row gives its columns' values and itself as a whole; what
    stands in one delivery only has changed.  That way nothing is collected
    per record, and the order and repeats of rows don't matter.
    """
    deliveries = last_two_deliveries(inputs.export_files)
    parts = []
    for table in cfg.SOURCE_TABLES:
        source = inputs.table(table)
        columns = all_columns(source, table)
        rows = rows_of_deliveries(source, table, deliveries.where(F.col("table_name") == table), columns)
        values = [F.struct(F.lit(c).alias("name"), F.col(ident(c)).cast("string").alias("value")) for c in columns]
        whole = F.to_json(F.struct(*[F.col(ident(c)) for c in columns]), {"ignoreNullFields": "false"})
        parts.append(rows.select(
            "table_name", cfg.SOURCE_FILE, F.col(columns[0]).alias("record_id"), "side",
            F.inline(F.array(*values, F.struct(F.lit(WHOLE_ROW).alias("name"), whole.alias("value"))))))
    record = ["table_name", cfg.SOURCE_FILE, "record_id"]
    sides = reduce(DataFrame.unionByName, parts).groupBy(*record, "name", "value").agg(F.bit_or("side").alias("sides"))
    one_sided = F.col("sides") != EARLIER | CURRENT
    changes = sides.groupBy(*record).agg(
        F.bit_or("sides").alias("found_in"),
        F.max(one_sided & (F.col("name") == WHOLE_ROW)).alias("differs"),
        F.collect_set(F.when(one_sided & (F.col("name") != WHOLE_ROW), F.col("name"))).alias("names"),
    ).where("differs")
    change = (F.when(F.col("found_in") == CURRENT, "added").when(F.col("found_in") == EARLIER, "removed")
              .otherwise("changed"))
    return changes.select(*record, change.alias("change"),
                          F.when(change == "changed", F.array_sort("names")).alias("changed_columns"))


def first_deliveries(export_files: DataFrame, months: list[dt.date]) -> DataFrame:
    """Each file's first delivery, once for every month at whose end it was known (``known_in``)."""
    first = export_files.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    known = F.filter(F.array(*map(F.lit, months)), lambda month: month >= period_start("file_name"))
    return first.select("file_name", "delivered_at", F.explode(known).alias("known_in"))


def occupancy_as_reported(wh: Warehouse) -> DataFrame:
    """Each month's occupancy from only the files that existed when it was first reported.

    Every row takes part once for each month in which it was known, and all
    keys hold that month, so one plan builds the figures of all months.
    """
    periods = wh.inputs.export_files.select(period_start("file_name").alias("month")).where(
        "month IS NOT NULL").distinct().orderBy("month").collect()  # one row a month
    deliveries = F.broadcast(first_deliveries(wh.inputs.export_files, [r["month"] for r in periods]))  # files x months
    as_of = F.last_day("known_in")

    def rows(table: str) -> DataFrame:
        return rows_of_deliveries(wh.inputs.table(table), table, deliveries)

    file_order = [f"({period_start_sql(cfg.SOURCE_FILE)})", cfg.INGESTED_AT, cfg.SOURCE_FILE]
    residents = cleaning.clean_residents(rows("resident_snapshots"), wh.communities, as_of, within=("known_in",)).clean
    residents = latest_per_key(residents, ["known_in", "resident_id"], [
        *file_order, "community_id", "care_level", "acuity_score", "admit_date", "discharge_date"])
    units = cleaning.clean_units(rows("unit_snapshots"), wh.communities, within=("known_in",)).clean
    units = latest_per_key(units, ["known_in", "unit_id"], [*file_order, "snapshot_date"]).groupBy(
        "known_in", "community_id").agg(F.count(F.lit(1)).alias("total_units"))

    stays = valid_stays(residents, "admit_date", stay_stop(F.col("discharge_date"), as_of)).select(
        "known_in", "community_id", F.col("admit_date").alias("first_day"), F.col("__stop").alias("last_day"))
    census = stays.groupBy("known_in").agg(F.min("first_day").alias("lo"), F.max("last_day").alias("hi"))
    days = F.datediff(F.least("hi", as_of), F.greatest("lo", "known_in")) + 1  # of the month within the census
    occupied = clip_intervals(stays, "first_day", "last_day", F.col("known_in"), as_of).groupBy(
        "known_in", "community_id").agg(total_days("first_day", "last_day").alias("resident_days"))
    out = occupied.join(units, ["known_in", "community_id"]).join(
        F.broadcast(census.select("known_in", days.alias("days"))), "known_in")
    return out.select("community_id", F.col("known_in").alias("month"), "resident_days", "total_units",
                      rounded_ratio("(resident_days * 100)", "(total_units * days)", 1).alias("rate_pct"))


def occupancy_restatement(wh: Warehouse) -> DataFrame:
    """Each community and month as first reported against the same month on current data."""
    current = metrics.monthly_occupancy(wh).select(
        "community_id", "month", F.col("occupied_resident_days").alias("current_resident_days"),
        F.col("total_units").alias("current_units"), F.col("occupancy_rate_pct").alias("current_rate_pct"))
    reported = occupancy_as_reported(wh).select(
        "community_id", "month", F.col("resident_days").cast("long").alias("reported_resident_days"),
        F.col("total_units").cast("long").alias("reported_units"), F.col("rate_pct").alias("reported_rate_pct"))
    return reported.join(current, ["community_id", "month"], "full_outer").select(
        "community_id", "month", "reported_resident_days", "current_resident_days", "reported_units", "current_units",
        "reported_rate_pct", "current_rate_pct",
        F.round(F.col("current_rate_pct") - F.col("reported_rate_pct"), 1).alias("change_pct_points"))
