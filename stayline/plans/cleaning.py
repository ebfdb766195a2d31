"""Cleaning each source: typing, deduplication and quarantine.

Every cleaner takes the landed rows of one source (see
``stayline.sources.tables.landed_rows``) and returns a ``Cleaned`` result:
the clean table, its rejects (with ``reject_reason``) and the intermediate
frames whose sizes the audit records need.  Clean rows, rejects and counts all
start from the deduplicated rows; ``keep`` may store these, so that a source
is deduplicated once however many results read it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline import config as cfg
from stayline.functions import (
    care_level_code,
    keyed_rate,
    parse_decimal,
    parse_mixed_date,
    period_end,
    whole_number_of,
)
from stayline.operators.dedupe import dedupe_latest_by_key
from stayline.operators.quarantine import (
    REJECT_REASON,
    community_rule,
    repeated_keys,
    split_by_rules,
    with_known_community,
)

Keep = Callable[[DataFrame], DataFrame]


def as_is(df: DataFrame) -> DataFrame:
    return df


@dataclass
class Cleaned:
    """Outputs of one cleaner."""

    clean: DataFrame
    rejects: DataFrame
    landed: DataFrame
    deduplicated: DataFrame
    dropped_rejects: DataFrame | None = None  # rejects that also left the clean table
    keyed: DataFrame | None = None  # the rows that were deduplicated, and by which key
    key: tuple[str, ...] = ()

    @property
    def leaving_rejects(self) -> DataFrame:
        return self.rejects if self.dropped_rejects is None else self.dropped_rejects

    def repeats(self) -> DataFrame:
        """One row (n): rows beyond the first of each key, counted without the deduplicated rows."""
        if self.keyed is None:
            return self.landed.limit(0).agg(F.count(F.lit(1)).alias("n"))
        per_key = self.keyed.groupBy(*self.key).agg(F.count(F.lit(1)).alias("n"))
        return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("n"))


def _parse_dates(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: parse_mixed_date(c) for c in cols})


def _acuity_bad() -> F.Column:
    a = F.col("acuity_score")
    return a.isNull() | ~a.between(cfg.ACUITY_MIN, cfg.ACUITY_MAX)


def typed_residents(landed: DataFrame) -> DataFrame:
    """Resident snapshot rows with dates, care level and acuity typed."""
    df = _parse_dates(landed, cfg.SOURCE_DATE_COLUMNS["resident_snapshots"])
    return df.withColumns({
        "care_level": care_level_code("care_level"),
        "acuity_score": parse_decimal("acuity_score"),
    })


RESIDENT_KEY = ("resident_id", "community_id", "admit_date", "discharge_date", "care_level",
                "acuity_score")


def _resident_field_rules(df: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    return df.withColumns({
        "__bad_acuity": _acuity_bad(),
        "__future": F.coalesce(F.col("discharge_date") > F.lit(as_of), F.lit(False)),
    })


def _null_bad_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "acuity_score": F.when(~F.col("__bad_acuity"), F.col("acuity_score")),
        "discharge_date": F.when(~F.col("__future"), F.col("discharge_date")),
    })


def clean_residents(landed: DataFrame, communities: DataFrame, as_of: dt.date | F.Column,
                    keep: Keep = as_is, within: tuple[str, ...] = ()) -> Cleaned:
    """Type, deduplicate and quarantine resident snapshots.

    Bad acuity (NULL or outside 1-10) and discharges after ``as_of`` are
    nulled in the kept row; rows of unlisted communities are dropped.  Every
    flagged or dropped row is logged with its original values and the first
    matching reason: acuity, then future discharge, then community.  Rows that
    differ in the columns ``within`` are cleaned apart from each other.
    """
    typed = typed_residents(landed)
    deduped = keep(dedupe_latest_by_key(typed, [*within, *RESIDENT_KEY]))
    flagged = with_known_community(_resident_field_rules(deduped, as_of), communities)
    columns = list(typed.columns)
    rules = [
        (cfg.REASON_ACUITY, F.col("__bad_acuity")),
        (cfg.REASON_FUTURE_DISCHARGE, F.col("__future")),
        community_rule(),
    ]
    _, rejects = split_by_rules(flagged, rules)
    rejects = rejects.select(*columns, REJECT_REASON)
    clean = _null_bad_fields(flagged.where(F.col("__known"))).select(*columns)
    dropped = flagged.where(~F.col("__known")).select(*columns)
    return Cleaned(clean, rejects, landed, deduped, dropped, typed, RESIDENT_KEY)


def clean_residents_history(landed: DataFrame, communities: DataFrame, as_of: dt.date) -> DataFrame:
    """Every landed resident reading, typed with the same field rules; no dedup, no rejects."""
    typed = typed_residents(landed)
    flagged = with_known_community(_resident_field_rules(typed, as_of), communities)
    kept = _null_bad_fields(flagged.where(F.col("__known")))
    return kept.select(*typed.columns, period_end(cfg.SOURCE_FILE).alias("period_end"))


def _community_split(df: DataFrame, communities: DataFrame, extra_rules=()) -> tuple[DataFrame, DataFrame]:
    columns = list(df.columns)
    flagged = with_known_community(df, communities)
    clean, rejects = split_by_rules(flagged, [community_rule(), *extra_rules])
    return clean.select(*columns), rejects.select(*columns, REJECT_REASON)


def clean_incidents(landed: DataFrame, communities: DataFrame, keep: Keep = as_is) -> Cleaned:
    """One row per incident_id (latest delivery); typed date and whole-number severity."""
    deduped = keep(dedupe_latest_by_key(landed, ["incident_id"], few_repeats=True))
    typed = _parse_dates(deduped, ["incident_date"]).withColumn(
        "severity", whole_number_of("severity"))
    clean, rejects = _community_split(typed, communities)
    return Cleaned(clean, rejects, landed, deduped, keyed=landed, key=("incident_id",))


def _empty_rejects(df: DataFrame) -> DataFrame:
    return df.withColumn(REJECT_REASON, F.lit(None).cast("string")).limit(0)


def clean_care_history(landed: DataFrame, keep: Keep = as_is) -> Cleaned:
    """Typed care-level change events, one per (resident_id, change_date, new_level)."""
    typed = _parse_dates(landed, ["change_date"]).withColumns({
        "previous_level": care_level_code("previous_level"),
        "new_level": care_level_code("new_level"),
    })
    key = ("resident_id", "change_date", "new_level")
    deduped = keep(dedupe_latest_by_key(typed, key))
    return Cleaned(deduped, _empty_rejects(deduped), landed, deduped, keyed=typed, key=key)


def clean_units(landed: DataFrame, communities: DataFrame, keep: Keep = as_is,
                within: tuple[str, ...] = ()) -> Cleaned:
    """Typed unit snapshots, one per (unit_id, snapshot_date) and value of the columns ``within``."""
    typed = _parse_dates(landed, ["snapshot_date"]).withColumn(
        "monthly_rent", parse_decimal("monthly_rent"))
    deduped = keep(dedupe_latest_by_key(typed, [*within, "unit_id", "snapshot_date"], few_repeats=True))
    clean, rejects = _community_split(deduped, communities)
    return Cleaned(clean, rejects, landed, deduped, keyed=typed, key=("unit_id", "snapshot_date"))


def clean_leases(landed: DataFrame, communities: DataFrame, keep: Keep = as_is) -> Cleaned:
    """One row per lease_id (latest delivery) with typed dates and rate."""
    deduped = keep(dedupe_latest_by_key(landed, ["lease_id"], few_repeats=True))
    typed = _parse_dates(deduped, ["move_in_date", "move_out_date"]).withColumn(
        "monthly_rate", parse_decimal("monthly_rate"))
    clean, rejects = _community_split(typed, communities)
    return Cleaned(clean, rejects, landed, deduped, keyed=landed, key=("lease_id",))


def clean_shifts(landed: DataFrame, communities: DataFrame, keep: Keep = as_is) -> Cleaned:
    """One row per shift_id with typed date and hours and the rate resolved for its role.

    Rate cards are long texts, so they are resolved before rows move to be
    deduplicated.
    """
    typed = _parse_dates(landed, ["shift_date"]).withColumns({
        "hours_worked": parse_decimal("hours_worked"),
        "hourly_rate": keyed_rate("hourly_rate", "role"),
    })
    deduped = keep(dedupe_latest_by_key(typed, ["shift_id"], few_repeats=True))
    rate_rule = (cfg.REASON_UNRESOLVABLE_RATE, F.col("hourly_rate").isNull())
    clean, rejects = _community_split(deduped, communities, [rate_rule])
    return Cleaned(clean, rejects, landed, deduped, keyed=landed, key=("shift_id",))


def clean_reviews(landed: DataFrame, communities: DataFrame, keep: Keep = as_is) -> Cleaned:
    """One row per review_id with typed dates and whole-number rating; texts untouched."""
    deduped = keep(dedupe_latest_by_key(landed, ["review_id"], few_repeats=True))
    typed = _parse_dates(deduped, ["review_date", "responded_at"]).withColumn(
        "rating", whole_number_of("rating"))
    clean, rejects = _community_split(typed, communities)
    return Cleaned(clean, rejects, landed, deduped, keyed=landed, key=("review_id",))


def lead_collisions(landed: DataFrame) -> DataFrame:
    """Lead ids on two or more landed rows, with row counts and distinct versions."""
    business = list(cfg.SOURCE_COLUMNS["leads"])
    return landed.groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*business)).alias("distinct_versions"),
    ).where(F.col("row_count") > 1)


def clean_leads(landed: DataFrame, communities: DataFrame, keep: Keep = as_is) -> Cleaned:
    """Reject every row of a reused lead id, type funnel dates, quarantine unknown communities."""
    dates = ["created_date", "tour_date", "deposit_date", "move_in_date"]
    reused = repeated_keys(landed, "lead_id").select("lead_id", F.lit(True).alias("__reused"))
    tagged = landed.join(reused, "lead_id", "left").select(
        *landed.columns, F.coalesce("__reused", F.lit(False)).alias("__reused"))
    typed = keep(_parse_dates(tagged, dates))
    columns = list(landed.columns)
    collided = typed.where(F.col("__reused")).select(
        *columns, F.lit(cfg.REASON_LEAD_COLLISION).alias(REJECT_REASON))
    single = typed.where(~F.col("__reused")).select(*columns)
    clean, rejects = _community_split(single, communities)
    # Leads are not deduplicated: reused ids are rejected, so every landed row survives the key step.
    return Cleaned(clean, collided.unionByName(rejects), landed, landed)
