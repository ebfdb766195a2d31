"""Fixed analytical views over the star schema.

Every view aggregates the large facts first (map-side partial aggregates)
and only then joins the small per-community or per-month results, so no
fact row is shuffled for a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions import rounded_ratio
from stayline.operators.dedupe import latest_per_key
from stayline.operators.intervals import clip_intervals, split_by_month, total_days
from stayline.plans.model import Warehouse, census_matches


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def _communities(wh: Warehouse) -> DataFrame:
    return wh.community_lookup


def unit_counts(wh: Warehouse) -> DataFrame:
    """Units per community (every dimension row counts, in every month)."""
    return wh.dim_unit.groupBy("community_key").agg(F.count(F.lit(1)).alias("total_units"))


def monthly_resident_days(stays: DataFrame) -> DataFrame:
    """Resident-days per community and month, from the stays' dates."""
    return split_by_month(stays, "first_day", "last_day").groupBy("community_key", "month").agg(
        total_days("first_day", "last_day").alias("resident_days"))


def monthly_occupancy(wh: Warehouse) -> DataFrame:
    """Resident-days over unit-days per community and month of the window.

    Days of a month count only between the census's first and last day, so
    a partial first or last month is not diluted.
    """
    occupied = monthly_resident_days(clip_intervals(wh.stays, "first_day", "last_day", *wh.window)
                                     ).withColumnRenamed("resident_days", "occupied_resident_days")
    bounds = wh.stays.agg(F.min("first_day").alias("lo"), F.max("last_day").alias("hi"))
    days = (
        wh.dim_date.join(F.broadcast(bounds), F.col("date").between(F.col("lo"), F.col("hi")))
        .groupBy(_month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("days_in_month"))
    )
    out = (
        occupied
        .join(unit_counts(wh), "community_key")
        .join(F.broadcast(days), "month")
        .join(_communities(wh), "community_key")
    )
    rate = rounded_ratio("(occupied_resident_days * 100)", "(total_units * days_in_month)", 1)
    return out.select(
        "community_id", "state", "region", "month",
        F.col("occupied_resident_days").cast("long"),
        F.col("total_units").cast("long"),
        F.col("days_in_month").cast("long"),
        rate.alias("occupancy_rate_pct"),
    ).orderBy("community_id", "month")


def avg_length_of_stay(wh: Warehouse) -> DataFrame:
    """Mean stay in days by current care level, for discharges in the trailing 12 months."""
    res = wh.dim_resident
    latest = res.agg(F.max("discharge_date").alias("m"))
    recent = res.join(F.broadcast(latest), F.col("discharge_date") >= F.add_months("m", -12))
    stay = F.datediff("discharge_date", "admit_date")
    grouped = recent.groupBy("care_level").agg(
        F.count(F.lit(1)).alias("discharged_residents"),
        F.sum(stay).alias("__days"),
        F.count(stay).alias("__n"),
    )
    return grouped.select(
        "care_level",
        F.col("discharged_residents").cast("long"),
        rounded_ratio("__days", "__n", 1).alias("avg_length_of_stay_days"),
    ).orderBy(F.col("care_level").asc_nulls_last())


def _recent_moveouts(wh: Warehouse, ref: F.Column | None = None) -> DataFrame:
    leases = wh.lease_rows("community_key").where(F.col("move_out_date").isNotNull())
    latest = wh.lease_rows().agg(F.max("move_out_date").alias("__ref"))
    if ref is not None:
        latest = latest.select(F.coalesce(ref.cast("date"), F.col("__ref")).alias("__ref"))
    return leases.join(F.broadcast(latest), F.col("move_out_date") >= F.add_months("__ref", -12))


def top_moveout_reasons(wh: Warehouse) -> DataFrame:
    """Up to the top three move-out reasons per community (ties kept) and their shares."""
    counts = _recent_moveouts(wh).groupBy("community_key", "move_out_reason").agg(
        F.count(F.lit(1)).alias("reason_count"))
    per_community = Window.partitionBy("community_key")
    ranked = counts.withColumns({
        "total_moveouts": F.sum("reason_count").over(per_community),
        "__rank": F.rank().over(per_community.orderBy(F.desc("reason_count"))),
    }).where(F.col("__rank") <= 3)
    out = ranked.join(_communities(wh), "community_key")
    return out.select(
        "community_id", "move_out_reason",
        F.col("reason_count").cast("long"),
        F.col("total_moveouts").cast("long"),
        rounded_ratio("(reason_count * 100)", "total_moveouts", 1).alias("pct_of_moveouts"),
    ).orderBy("community_id", F.desc("reason_count"), F.col("move_out_reason").asc_nulls_last())


def labor_cost_per_resident_day(wh: Warehouse, labor: DataFrame | None = None,
                                stays: DataFrame | None = None) -> DataFrame:
    """Monthly labor cost over resident-days per community, months present in both."""
    labor = wh.labor_rows("community_key") if labor is None else labor
    cost = labor.where(F.col("shift_date").isNotNull()).groupBy(
        "community_key", _month("shift_date").alias("month")
    ).agg(F.sum("labor_cost").cast("decimal(38,8)").alias("total_labor_cost"))
    days = monthly_resident_days(wh.stays if stays is None else stays)
    out = cost.join(days, ["community_key", "month"]).join(_communities(wh), "community_key")
    return out.select(
        "community_id", "month", "total_labor_cost",
        F.col("resident_days").cast("long"),
        rounded_ratio("total_labor_cost", "resident_days", 2, num_scale=8, as_decimal=True).alias("labor_cost_per_resident_day"),
    ).orderBy("community_id", "month")


def incident_rate_by_care_level(wh: Warehouse) -> DataFrame:
    """Incidents per 100 resident-days by community and the care level held that day."""
    days = wh.days_by_care_level(wh.stays).groupBy("community_key", "care_level").agg(
        F.sum("days").alias("resident_days"))
    matched = census_matches(
        wh.fact_incident.where(F.col("resident_key").isNotNull()), wh, "resident_key",
        "incident_date")
    incidents = matched.groupBy(
        F.col("census_community_key").alias("community_key"),
        F.col("census_care_level").alias("care_level"),
    ).agg(F.count(F.lit(1)).alias("incident_count"))
    # A plain equality: the NULL-level group never matches and shows 0.
    joined = days.join(
        incidents,
        (days["community_key"] == incidents["community_key"])
        & (days["care_level"] == incidents["care_level"]),
        "left",
    ).select(days["community_key"], days["care_level"], "resident_days",
             F.coalesce(incidents["incident_count"], F.lit(0)).alias("incident_count"))
    out = joined.join(_communities(wh), "community_key")
    return out.select(
        "community_id", "care_level",
        F.col("incident_count").cast("long"),
        F.col("resident_days").cast("long"),
        rounded_ratio("(incident_count * 100)", "resident_days", 2)
        .alias("incidents_per_100_resident_days"),
    ).orderBy("community_id", F.col("care_level").asc_nulls_last())


def acuity_increase_alerts(wh: Warehouse) -> DataFrame:
    """Each resident's largest acuity rise of 2 or more between readings at most 90 days apart.

    For every reading, a range window over the resident's readings of the 90
    preceding days (same day excluded) finds the lowest earlier score and its
    earliest date, so no pairs are materialised.
    """
    readings = wh.fact_acuity_snapshot.where(F.col("resident_key").isNotNull()).withColumn(
        "__day", F.unix_date("snapshot_date"))
    band = Window.partitionBy("resident_key").orderBy("__day").rangeBetween(-90, -1)
    low = F.min(F.struct(F.col("acuity_score").alias("score"), F.col("snapshot_date").alias("d")))
    withlow = readings.withColumn("__low", low.over(band)).where(F.col("__low").isNotNull())
    pairs = withlow.select(
        "resident_key",
        F.col("__low.d").alias("from_date"),
        F.col("__low.score").alias("from_score"),
        F.col("snapshot_date").alias("to_date"),
        F.col("acuity_score").alias("to_score"),
        (F.col("acuity_score") - F.col("__low.score")).cast("decimal(18,4)").alias("score_increase"),
    ).where(F.col("score_increase") >= 2)
    best = latest_per_key(
        pairs, ["resident_key"],
        ["score_increase", "(-unix_date(to_date))", "(-unix_date(from_date))"])
    res = wh.dim_resident.select("resident_key", "resident_id", "community_key", "first_name",
                                 "last_name")
    out = best.join(res, "resident_key").join(_communities(wh), "community_key", "left")
    return out.select(
        "resident_id", "community_id", "first_name", "last_name", "from_date", "from_score",
        "to_date", "to_score", "score_increase",
    ).orderBy(F.desc("score_increase"), "resident_id")


def census_by_care_level_month(wh: Warehouse) -> DataFrame:
    """Resident-days of the reporting window per community, month and care level on the day."""
    months = split_by_month(clip_intervals(wh.stays, "first_day", "last_day", *wh.window), "first_day", "last_day")
    days = wh.days_by_care_level(months).groupBy("community_key", "month", "care_level").agg(
        F.sum("days").cast("long").alias("resident_days"))
    return days.join(_communities(wh), "community_key").select(
        "community_id", "month", "care_level", "resident_days")


def lead_funnel_conversion(wh: Warehouse) -> DataFrame:
    """Leads per community and month of creation, and how many of them reached each later step."""
    steps = {"toured": "tour_date", "deposited": "deposit_date", "moved_in": "move_in_date"}
    funnel = wh.fact_lead.groupBy("community_key", _month("created_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("leads_created"),
        *[F.count(day).cast("long").alias(step) for step, day in steps.items()])
    return funnel.join(_communities(wh), "community_key").select(
        "community_id", "month", "leads_created", *steps,
        rounded_ratio("(moved_in * 100)", "leads_created", 1).alias("move_in_pct"))


def lease_revenue_vs_list_rent(wh: Warehouse) -> DataFrame:
    """Rent of all leases against the list rent of their units, per community and unit type.

    The list rent and the gap count leases for which both amounts are known.
    """
    units = wh.dim_unit.select("unit_key", "unit_type", "monthly_rent")
    leases = wh.lease_rows("unit_key", "community_key").join(units, "unit_key", "left")
    known = F.col("monthly_rate").isNotNull() & F.col("monthly_rent").isNotNull()

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")

    revenue = leases.groupBy("community_key", "unit_type").agg(
        F.count(F.lit(1)).cast("long").alias("lease_count"),
        total(F.col("monthly_rate")).alias("lease_revenue"),
        total(F.when(known, F.col("monthly_rent"))).alias("list_rent"),
        total(F.when(known, F.col("monthly_rent") - F.col("monthly_rate"))).alias("rent_gap"))
    return revenue.join(_communities(wh), "community_key").select(
        "community_id", "unit_type", "lease_count", "lease_revenue", "list_rent", "rent_gap")


def review_figures(reviews: DataFrame, *keys) -> DataFrame:
    """review_count, avg_rating and response_rate_pct of the reviews by ``keys``."""
    grouped = reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("review_count"),
        F.sum("rating").alias("__rating_sum"), F.count("rating").alias("__rated"),
        F.count_if(F.col("has_response")).alias("__answered"))
    return grouped.withColumns({
        "avg_rating": rounded_ratio("__rating_sum", "__rated", 2),
        "response_rate_pct": rounded_ratio("(__answered * 100)", "review_count", 1),
    }).drop("__rating_sum", "__rated", "__answered")


def monthly_incident_rates(wh: Warehouse) -> DataFrame:
    """Incidents per 100 resident-days by community_key and month, months without resident-days left out."""
    matched = census_matches(
        wh.fact_incident.where(F.col("resident_key").isNotNull()), wh, "resident_key", "incident_date")
    incidents = matched.groupBy(
        F.col("census_community_key").alias("community_key"), _month("incident_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("__incidents"))
    counted = monthly_resident_days(wh.stays).join(incidents, ["community_key", "month"], "left").withColumn(
        "__incidents", F.coalesce("__incidents", F.lit(0)))
    return counted.select("community_key", "month", rounded_ratio("(__incidents * 100)", "resident_days", 2)
                          .alias("incidents_per_100_resident_days"))


def key_figures(wh: Warehouse, occupancy: DataFrame, labor_cost: DataFrame) -> DataFrame:
    """Every community and month of the reporting window with its key figures, NULL where there is none.

    ``occupancy`` and ``labor_cost`` are the results of the reports of these names.
    """
    reviews = review_figures(wh.fact_review, "community_key", _month("review_date").alias("month"))
    months = wh.dim_date.select(_month("date").alias("month")).distinct()
    grid = _communities(wh).select("community_key", "community_id").join(F.broadcast(months))  # both are short lists
    return (grid.join(occupancy.select("community_id", "month", "occupancy_rate_pct"), ["community_id", "month"], "left")
            .join(labor_cost.select("community_id", "month", "labor_cost_per_resident_day"), ["community_id", "month"], "left")
            .join(monthly_incident_rates(wh), ["community_key", "month"], "left")
            .join(reviews, ["community_key", "month"], "left")
            .select("community_id", "month", "occupancy_rate_pct", "labor_cost_per_resident_day",
                    "incidents_per_100_resident_days", "avg_rating", "response_rate_pct"))


REPORTS = (monthly_occupancy, avg_length_of_stay, top_moveout_reasons, labor_cost_per_resident_day,
           incident_rate_by_care_level, acuity_increase_alerts)
