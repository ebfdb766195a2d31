"""The star schema: six dimensions and seven facts built from the cleaned sources.

``Warehouse`` wires the whole build together.  Each property is a lazy
DataFrame, memoised so that one query plan reuses the same sub-plans (and
the same checkpointed surrogate keys) instead of rebuilding them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Collection
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline import config as cfg
from stayline.functions.dates import period_start_sql
from stayline.operators.dedupe import latest_per_key
from stayline.operators.intervals import (
    days_per_version,
    expand_with_versions,
    pick_version,
    split_by_month,
    split_by_version,
    stay_stop,
    valid_stays,
    versions_by_entity,
)
from stayline.operators.joins import lookup
from stayline.operators.keys import with_dense_key
from stayline.plans import cleaning
from stayline.session import run_folder
from stayline.sources import sinks
from stayline.sources.manifest import window_bounds
from stayline.sources.tables import Inputs, landed_rows

# Properties that hold each cleaned source, and a star-schema table of another name.
CLEANED_ATTR = {
    "resident_snapshots": "residents", "care_changes": "care_history",
    "incident_reports": "incidents", "unit_snapshots": "units", "leases": "leases",
    "shifts": "shifts", "reviews": "reviews", "leads": "leads",
}
GOLD_ATTR = {"dim_resident_care_level": "care_level_versions"}


class Warehouse:
    """All derived tables of one build over one set of inputs."""

    def __init__(self, inputs: Inputs, window: tuple[dt.date, dt.date] | None = None,
                 workdir: str | None = None, store_sources: Collection[str] = ("shifts",)):
        """``store_sources``: sources that several results read, whose deduplicated rows are written once."""
        self.inputs = inputs
        self.spark = inputs.spark
        self._window = window
        self._store_sources = store_sources
        self._landed: dict[str, DataFrame] = {}
        self.workdir = workdir or run_folder(self.spark, "build")

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None, **options) -> DataFrame:
        """Write ``df`` as table ``name`` of this build's folder and read it back.

        Used for results to keep, and for the dimensions: they are small,
        feed many later plans, and carry surrogate keys that must be
        computed exactly once.
        """
        return sinks.publish(df, os.path.join(self.workdir, name), partition_by, **options)

    def provide(self, **tables) -> None:
        """Use stored tables where this warehouse would build them; names are those of its properties."""
        vars(self).update(tables)

    def provide_cleaned(self, table: str, clean: DataFrame, rejects: DataFrame) -> None:
        """Use a source's stored clean rows and rejects."""
        self.provide(**{CLEANED_ATTR[table]: replace(self.cleaned(table), clean=clean, rejects=rejects)})

    def table(self, name: str) -> DataFrame:
        """A star-schema table by name; only what it needs is built."""
        return getattr(self, GOLD_ATTR.get(name, name))

    def _keys_dir(self, name: str) -> str:
        return os.path.join(self.workdir, "keys", name)

    # -- reporting window -------------------------------------------------
    @cached_property
    def window(self) -> tuple[dt.date, dt.date]:
        return self._window or window_bounds(self.inputs.export_files)

    @property
    def window_start(self) -> dt.date:
        return self.window[0]

    @property
    def as_of(self) -> dt.date:
        return self.window[1]

    # -- landed and cleaned sources --------------------------------------
    def landed(self, table: str) -> DataFrame:
        if table not in self._landed:
            self._landed[table] = landed_rows(self.inputs.table(table), table)
        return self._landed[table]

    def _keep(self, table: str) -> cleaning.Keep:
        if table in self._store_sources:
            return lambda df: self.store(os.path.join("deduplicated", table), df)
        return cleaning.as_is

    @cached_property
    def communities(self) -> DataFrame:
        return self.inputs.communities

    @cached_property
    def residents(self) -> cleaning.Cleaned:
        return cleaning.clean_residents(self.landed("resident_snapshots"), self.communities, self.as_of,
                                        self._keep("resident_snapshots"))

    @cached_property
    def resident_history(self) -> DataFrame:
        return cleaning.clean_residents_history(
            self.landed("resident_snapshots"), self.communities, self.as_of)

    @cached_property
    def care_history(self) -> cleaning.Cleaned:
        return cleaning.clean_care_history(self.landed("care_changes"), self._keep("care_changes"))

    @cached_property
    def incidents(self) -> cleaning.Cleaned:
        return cleaning.clean_incidents(self.landed("incident_reports"), self.communities,
                                        self._keep("incident_reports"))

    @cached_property
    def units(self) -> cleaning.Cleaned:
        return cleaning.clean_units(self.landed("unit_snapshots"), self.communities, self._keep("unit_snapshots"))

    @cached_property
    def leases(self) -> cleaning.Cleaned:
        return cleaning.clean_leases(self.landed("leases"), self.communities, self._keep("leases"))

    @cached_property
    def shifts(self) -> cleaning.Cleaned:
        return cleaning.clean_shifts(self.landed("shifts"), self.communities, self._keep("shifts"))

    @cached_property
    def reviews(self) -> cleaning.Cleaned:
        return cleaning.clean_reviews(self.landed("reviews"), self.communities, self._keep("reviews"))

    @cached_property
    def leads(self) -> cleaning.Cleaned:
        return cleaning.clean_leads(self.landed("leads"), self.communities, self._keep("leads"))

    def cleaned(self, table: str) -> cleaning.Cleaned:
        return getattr(self, CLEANED_ATTR[table])

    # -- dimensions -------------------------------------------------------
    @cached_property
    def dim_community(self) -> DataFrame:
        """Listed communities with their state and region, keyed by community_id order."""
        base = self.communities.select("community_id", "state", "region")
        keyed = with_dense_key(base, ["community_id"], "community_key", self._keys_dir("community"))
        return self.store("dim_community", keyed)

    @cached_property
    def community_lookup(self) -> DataFrame:
        """dim_community, broadcast: it holds one row per listed community."""
        from stayline.operators.joins import bounded

        return bounded(self.dim_community)

    def _community_key(self, df: DataFrame, col: str = "community_id",
                       alias: str = "community_key") -> DataFrame:
        return lookup(df, self.dim_community, col, "community_id", {"community_key": alias},
                      small=True)

    @cached_property
    def latest_residents(self) -> DataFrame:
        """Each resident's row from the latest snapshot period that holds it."""
        order = [f"({period_start_sql(cfg.SOURCE_FILE)})", cfg.INGESTED_AT, cfg.SOURCE_FILE,
                 "community_id", "care_level", "acuity_score", "admit_date", "discharge_date"]
        return self.store(
            "latest_residents", latest_per_key(self.residents.clean, ["resident_id"], order))

    @cached_property
    def care_level_versions(self) -> DataFrame:
        """Type-2 care-level history: event, opening and seed versions, keyed."""
        events = self.care_history.clean.where(F.col("change_date").isNotNull())
        order = Window.partitionBy("resident_id").orderBy(
            "change_date", F.col("new_level").asc_nulls_last(), "previous_level", "reason",
            cfg.SOURCE_FILE, cfg.INGESTED_AT)
        events = events.withColumns({
            "__next": F.lead("change_date").over(order),
            "__seq": F.row_number().over(order),
        })
        event_versions = events.select(
            "resident_id",
            F.col("new_level").alias("care_level"),
            F.col("change_date").alias("effective_date"),
            F.col("__next").alias("end_date"),
            F.col("reason").alias("change_reason"),
        )
        snaps = self.latest_residents.select("resident_id", "admit_date", "care_level")
        first = events.where(F.col("__seq") == 1).join(
            snaps.select("resident_id", "admit_date"), "resident_id", "inner")
        opening = first.where(
            F.col("previous_level").isNotNull() & F.col("admit_date").isNotNull()
            & (F.col("change_date") > F.col("admit_date"))
        ).select(
            "resident_id",
            F.col("previous_level").alias("care_level"),
            F.col("admit_date").alias("effective_date"),
            F.col("change_date").alias("end_date"),
            F.lit(cfg.OPENING_VERSION_REASON).alias("change_reason"),
        )
        seed = snaps.join(events.select("resident_id").distinct(), "resident_id", "left_anti").where(
            F.col("care_level").isNotNull()
        ).select(
            "resident_id",
            "care_level",
            F.col("admit_date").alias("effective_date"),
            F.lit(None).cast("date").alias("end_date"),
            F.lit(cfg.SEED_VERSION_REASON).alias("change_reason"),
        )
        versions = event_versions.unionByName(opening).unionByName(seed).withColumn(
            "is_current", F.col("end_date").isNull())
        keyed = with_dense_key(
            versions, ["resident_id", "effective_date", "care_level", "end_date", "change_reason"],
            "resident_care_level_key", self._keys_dir("care_level"))
        return self.store("dim_resident_care_level", keyed.select(
            "resident_care_level_key", "resident_id", "care_level", "effective_date", "end_date",
            "is_current", "change_reason"))

    @cached_property
    def dim_resident(self) -> DataFrame:
        """Latest snapshot per resident with the current care-level version's level."""
        current = self.care_level_versions.where(F.col("is_current")).select(
            "resident_id", F.col("care_level").alias("__current_level"))
        current = latest_per_key(current, ["resident_id"], ["__current_level"])
        snap = self.latest_residents.join(current, "resident_id", "left").withColumn(
            "care_level", F.coalesce("__current_level", "care_level"))
        snap = self._community_key(snap)
        cols = ["resident_id", "community_key", "first_name", "last_name", "dob", "gender",
                "admit_date", "discharge_date", "care_level", "acuity_score"]
        keyed = with_dense_key(snap.select(*cols), ["resident_id"], "resident_key",
                               self._keys_dir("resident"))
        return self.store("dim_resident", keyed.select("resident_key", *cols))

    @cached_property
    def dim_unit(self) -> DataFrame:
        """Latest snapshot per unit; units never retire."""
        order = [f"({period_start_sql(cfg.SOURCE_FILE)})", cfg.INGESTED_AT, cfg.SOURCE_FILE,
                 "snapshot_date"]
        latest = latest_per_key(self.units.clean, ["unit_id"], order)
        latest = self._community_key(latest).select("unit_id", "community_key", "unit_type",
                                                    "monthly_rent")
        keyed = with_dense_key(latest, ["unit_id"], "unit_key", self._keys_dir("unit"))
        return self.store("dim_unit", keyed.select(
            "unit_key", "unit_id", "community_key", "unit_type", "monthly_rent"))

    @cached_property
    def dim_employee(self) -> DataFrame:
        """Role and community of each employee's latest shift (an undated shift counts as latest)."""
        order = ["(shift_date IS NULL)", "shift_date", cfg.INGESTED_AT, cfg.SOURCE_FILE,
                 "shift_id"]
        latest = latest_per_key(self.shifts.clean, ["employee_id"], order)
        latest = self._community_key(latest, alias="latest_community_key").select(
            "employee_id", F.col("role").alias("latest_role"), "latest_community_key")
        keyed = with_dense_key(latest, ["employee_id"], "employee_key", self._keys_dir("employee"))
        return self.store("dim_employee", keyed.select(
            "employee_key", "employee_id", "latest_role", "latest_community_key"))

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per day of the reporting window, with English month and weekday names."""
        start, end = self.window
        days = self.spark.range(1).select(
            F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
        return days.select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.date_format("date", "MMMM").alias("month_name"),
            F.quarter("date").alias("quarter"),
            F.date_format("date", "EEEE").alias("day_of_week"),
        )

    # -- census -----------------------------------------------------------
    @cached_property
    def resident_days(self) -> DataFrame:
        """Each resident-day of every valid stay with the care-level version valid that day."""
        stays = self.dim_resident.select("resident_id", "resident_key", "community_key",
                                         "admit_date", "discharge_date")
        versions = self.care_level_versions.select(
            "resident_id", "effective_date", "end_date", "resident_care_level_key", "care_level")
        return expand_with_versions(
            stays, versions, "resident_id", "admit_date", stay_stop(F.col("discharge_date"), self.as_of),
            "effective_date", "end_date", ["resident_care_level_key", "care_level"])

    @cached_property
    def stays(self) -> DataFrame:
        """Valid stays with their first and last day: the census as intervals, from which reports count days."""
        stays = valid_stays(self.dim_resident, "admit_date", stay_stop(F.col("discharge_date"), self.as_of))
        return stays.select("resident_id", "community_key", F.col("admit_date").alias("first_day"),
                            F.col("__stop").alias("last_day"))

    def days_by_care_level(self, stays: DataFrame) -> DataFrame:
        """``stays`` split by the care level held, with the number of ``days`` in place of the dates."""
        return days_per_version(stays, self.care_level_versions, "resident_id", "first_day", "last_day",
                                "effective_date", "end_date", "care_level")

    @cached_property
    def fact_resident_day(self) -> DataFrame:
        return self.resident_days.select("resident_key", "community_key", "date",
                                         "resident_care_level_key")

    def census_by_month(self) -> DataFrame:
        """The daily census with its ``month`` as text, each month in few partitions.

        Stays are split at month ends and arranged by month before they are
        expanded, so the census is stored by month without shuffling its days.
        """
        stays = self.stays.join(self.dim_resident.select("resident_id", "resident_key"), "resident_id")
        levels = split_by_version(stays, self.care_level_versions, "resident_id", "first_day", "last_day",
                                  "effective_date", "end_date", ["resident_care_level_key"])
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        months = split_by_month(levels, "first_day", "last_day").select(
            "resident_key", "community_key", "first_day", "last_day", "resident_care_level_key",
            F.date_format("month", "yyyy-MM").alias("month")).repartitionByRange(parts, "month", "resident_key")
        return months.select("resident_key", "community_key", F.explode(F.sequence("first_day", "last_day")).alias("date"),
                             "resident_care_level_key", "month")

    # -- facts ------------------------------------------------------------
    def _resident_key(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.dim_resident, "resident_id", "resident_id",
                      {"resident_key": "resident_key"})

    @cached_property
    def fact_acuity_snapshot(self) -> DataFrame:
        readings = self.resident_history.where(F.col("acuity_score").isNotNull())
        return self._resident_key(readings).select(
            "resident_key", F.col("period_end").alias("snapshot_date"), "acuity_score")

    def lease_rows(self, *keys: str) -> DataFrame:
        """The lease fact with only these surrogate keys, so that a report builds no dimension it doesn't use."""
        if "fact_lease" in vars(self):
            return self.fact_lease
        df = self.leases.clean
        if "resident_key" in keys:
            df = self._resident_key(df)
        if "unit_key" in keys:
            df = lookup(df, self.dim_unit, "unit_id", "unit_id", {"unit_key": "unit_key"})
        if "community_key" in keys:
            df = self._community_key(df)
        return df.select("lease_id", *keys, "move_in_date", "move_out_date", "move_out_reason", "monthly_rate")

    @cached_property
    def fact_lease(self) -> DataFrame:
        return self.lease_rows("resident_key", "unit_key", "community_key")

    def labor_rows(self, *keys: str) -> DataFrame:
        """The labor fact with only these surrogate keys."""
        if "fact_labor" in vars(self):
            return self.fact_labor
        df = self.shifts.clean
        if "community_key" in keys:
            df = self._community_key(df)
        if "employee_key" in keys:
            df = lookup(df, self.dim_employee, "employee_id", "employee_id", {"employee_key": "employee_key"})
        cost = (F.col("hours_worked") * F.col("hourly_rate")).cast("decimal(38,8)")
        return df.select("shift_id", *keys, "role", "shift_date", "hours_worked", "hourly_rate",
                         cost.alias("labor_cost"))

    @cached_property
    def fact_labor(self) -> DataFrame:
        return self.labor_rows("community_key", "employee_key")

    @cached_property
    def fact_incident(self) -> DataFrame:
        df = self._community_key(self._resident_key(self.incidents.clean))
        return df.select("incident_id", "resident_key", "community_key", "incident_date",
                         "incident_type", "severity", "reported_by")

    @cached_property
    def fact_review(self) -> DataFrame:
        df = self._community_key(self.reviews.clean)
        return df.select("review_id", "community_key", "review_date", "rating",
                         F.col("response_text").isNotNull().alias("has_response"), "responded_at")

    @cached_property
    def fact_lead(self) -> DataFrame:
        df = self._community_key(self.leads.clean)
        return df.select("lead_id", "community_key", "lead_source", "created_date", "tour_date",
                         "deposit_date", "move_in_date", "status", "lost_reason")


def census_matches(events: DataFrame, wh: Warehouse, resident_key: str, day: str) -> DataFrame:
    """Events joined to the census row of the same resident and day, without the census.

    A census row exists for (resident, day) exactly when the day lies in the
    resident's valid stay, and its community and care level follow from the
    resident dimension and the version valid that day.  Matching events to
    stays (one row per resident) instead of to the expanded census keeps the
    largest table out of the shuffle.  Adds community_key,
    resident_care_level_key and care_level of the matched census row; events
    outside every stay are dropped.
    """
    stays = valid_stays(
        wh.dim_resident.select(F.col("resident_key").alias("__rk"), "resident_id",
                               F.col("community_key").alias("__census_community"),
                               "admit_date", "discharge_date"),
        "admit_date", stay_stop(F.col("discharge_date"), wh.as_of))
    packed = versions_by_entity(
        wh.care_level_versions, "resident_id", "effective_date", "end_date",
        ["resident_care_level_key", "care_level"])
    stays = stays.join(packed, "resident_id", "left")
    joined = events.join(stays, events[resident_key] == stays["__rk"], "inner").where(
        (F.col(day) >= F.col("admit_date")) & (F.col(day) <= F.col("__stop")))
    chosen = pick_version(F.col(day), F.coalesce(F.col("__versions"), F.array()))
    out = joined.withColumns({
        "__v": chosen,
    })
    out = out.withColumns({
        "census_community_key": F.col("__census_community"),
        "census_care_level_key": F.col("__v")["resident_care_level_key"],
        "census_care_level": F.col("__v")["care_level"],
    })
    return out.select(*events.columns, "census_community_key", "census_care_level_key",
                      "census_care_level")
