"""Row-level access scope and the scoped reports.

A caller's grant (role plus region or community) and request (community,
region, dates) resolve to a list of community ids, unrestricted access or a
denial.  Scoped reports restrict facts to the allowed communities with a
semi-join on the surrogate key, so the filter is applied before any
aggregate.  An empty list always yields no rows, never all rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayline.functions import rounded_ratio
from stayline.operators.intervals import clip_intervals, total_days
from stayline.operators.joins import bounded
from stayline.plans import metrics
from stayline.plans.model import Warehouse, census_matches

ADMIN = "corporate_admin"
REGIONAL = "regional_director"
COMMUNITY_DIRECTOR = "community_executive_director"


def resolve_access_scope(requests: DataFrame, communities: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decide every request at once: allowed, unrestricted and the sorted community ids.

    Grants: the admin sees everything; a regional director the communities of
    ``grant_region``; a community director ``grant_community_id``; any other
    role is denied.  Then a requested community must be granted; a requested
    region is intersected with the grant (a restricted caller left with
    nothing is denied); with no request the whole grant applies.  The
    requests' columns ``carry`` follow unchanged.
    """
    # One row per region of the listed communities: a bounded lookup.
    members = bounded(
        communities.groupBy("region").agg(
            F.array_sort(F.collect_set("community_id")).alias("ids")))
    grant_region = members.select(F.col("region").alias("__gr"), F.col("ids").alias("__grant_ids"))
    req_region = members.select(F.col("region").alias("__rr"), F.col("ids").alias("__region_ids"))
    df = (requests
          .join(grant_region, requests["grant_region"] == grant_region["__gr"], "left")
          .join(req_region, requests["req_region"] == req_region["__rr"], "left"))
    role = F.col("role")
    is_admin = F.coalesce(role == ADMIN, F.lit(False))
    granted = (
        F.when(role == REGIONAL, F.coalesce("__grant_ids", F.array().cast("array<string>")))
        .when(role == COMMUNITY_DIRECTOR,
              F.when(F.col("grant_community_id").isNotNull(), F.array("grant_community_id"))
              .otherwise(F.array().cast("array<string>")))
    )
    known_role = is_admin | F.coalesce(role.isin(REGIONAL, COMMUNITY_DIRECTOR), F.lit(False))
    req_c = F.col("req_community_id")
    req_r = F.col("req_region")
    region_ids = F.coalesce(F.col("__region_ids"), F.array().cast("array<string>"))
    narrowed = F.array_intersect(region_ids, granted)
    allowed = (
        F.when(~known_role, F.lit(False))
        .when(req_c.isNotNull(), is_admin | F.coalesce(F.array_contains(granted, req_c), F.lit(False)))
        .when(req_r.isNotNull(), is_admin | (F.size(narrowed) > 0))
        .otherwise(F.lit(True))
    )
    unrestricted = is_admin & req_c.isNull() & req_r.isNull()
    ids = (
        F.when(~allowed | unrestricted, F.lit(None).cast("array<string>"))
        .when(req_c.isNotNull(), F.array(req_c))
        .when(req_r.isNotNull(), F.when(is_admin, region_ids).otherwise(narrowed))
        .otherwise(granted)
    )
    return df.select(
        F.col("request_id").cast("long"),
        allowed.alias("allowed"),
        unrestricted.alias("unrestricted"),
        F.array_sort(ids).alias("community_ids"),
        *carry,
    )


def _scope_keys(wh: Warehouse, community_ids: Sequence[str]) -> DataFrame:
    return wh.community_lookup.where(F.col("community_id").isin(list(community_ids))).select(
        "community_key")


def apply_scope_filter(df: DataFrame, wh: Warehouse, community_ids: Sequence[str] | None,
                       key: str = "community_key") -> DataFrame:
    """Rows of ``df`` whose community is in scope; ``None`` means unrestricted."""
    if community_ids is None:
        return df
    if len(community_ids) == 0:
        return df.where(F.lit(False))
    keys = F.broadcast(_scope_keys(wh, community_ids).withColumnRenamed("community_key", "__sk"))
    return df.join(keys, df[key] == keys["__sk"], "left_semi")


def _within(c: Column, start: dt.date | None, end: dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("date"))
    return cond


def _window_stays(wh: Warehouse) -> DataFrame:
    """Stays cut to the reporting window."""
    return clip_intervals(wh.stays, "first_day", "last_day", *wh.window)


def _scoped_stays(stays: DataFrame, wh: Warehouse, community_ids: Sequence[str] | None,
                  start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Stays of the communities in scope, cut to the requested dates."""
    return clip_intervals(apply_scope_filter(stays, wh, community_ids), "first_day", "last_day", start, end)


def _month_days(wh: Warehouse) -> DataFrame:
    return wh.dim_date.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days_in_month"))


def occupancy_scoped(wh: Warehouse, community_ids: Sequence[str] | None = None,
                     start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Monthly occupancy for a scope and optional inclusive dates; whole-month unit-days."""
    stays = _scoped_stays(_window_stays(wh), wh, community_ids, start, end)
    occupied = metrics.monthly_resident_days(stays).withColumnRenamed("resident_days", "occupied_resident_days")
    out = (occupied.join(metrics.unit_counts(wh), "community_key")
           .join(F.broadcast(_month_days(wh)), "month")
           .join(wh.community_lookup, "community_key"))
    rate = rounded_ratio("(occupied_resident_days * 100)", "(total_units * days_in_month)", 1)
    return out.select(
        "community_id", "month",
        F.col("occupied_resident_days").cast("long"),
        F.col("total_units").cast("long"),
        F.col("days_in_month").cast("long"),
        rate.alias("occupancy_rate_pct"),
    ).orderBy("community_id", "month")


def moveout_reasons_scoped(wh: Warehouse, community_ids: Sequence[str] | None = None,
                           period: dt.date | None = None) -> DataFrame:
    """All move-out reasons per community in the 12 months up to ``period`` (default: latest)."""
    leases = wh.lease_rows("community_key").where(F.col("move_out_date").isNotNull())
    ref = wh.lease_rows().agg(F.max("move_out_date").alias("__ref"))
    if period is not None:
        ref = ref.select(F.lit(period).cast("date").alias("__ref"))
    leases = apply_scope_filter(leases, wh, community_ids)
    recent = leases.join(F.broadcast(ref), F.col("move_out_date").between(
        F.add_months("__ref", -12), F.col("__ref")))
    counts = recent.groupBy("community_key", "move_out_reason").agg(
        F.count(F.lit(1)).alias("reason_count"))
    total = F.sum("reason_count").over(Window.partitionBy("community_key"))
    out = counts.withColumn("__total", total).join(wh.community_lookup, "community_key")
    return out.select(
        "community_id", "move_out_reason",
        F.col("reason_count").cast("long"),
        rounded_ratio("(reason_count * 100)", "__total", 1).alias("pct_of_moveouts"),
    ).orderBy("community_id", F.desc("reason_count"), F.col("move_out_reason").asc_nulls_last())


def incidents_summary(wh: Warehouse, community_ids: Sequence[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Incidents per 100 resident-days per community; scope and dates bound both sides."""
    days = _scoped_stays(wh.stays, wh, community_ids, start, end).groupBy("community_key").agg(
        total_days("first_day", "last_day").alias("resident_days"))
    matched = census_matches(
        wh.fact_incident.where(F.col("resident_key").isNotNull()), wh, "resident_key",
        "incident_date")
    matched = apply_scope_filter(matched, wh, community_ids, key="census_community_key").where(
        _within(F.col("incident_date"), start, end))
    counts = matched.groupBy(F.col("census_community_key").alias("community_key")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    out = days.join(counts, "community_key", "left").join(wh.community_lookup, "community_key")
    out = out.withColumn("incident_count", F.coalesce("incident_count", F.lit(0)))
    return out.select(
        "community_id",
        F.col("incident_count").cast("long"),
        F.col("resident_days").cast("long"),
        rounded_ratio("(incident_count * 100)", "resident_days", 2)
        .alias("incidents_per_100_resident_days"),
    ).orderBy("community_id")


def labor_cost_scoped(wh: Warehouse, community_ids: Sequence[str] | None = None,
                      start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Monthly labor cost per resident-day with scope and dates applied to both facts."""
    labor = apply_scope_filter(wh.labor_rows("community_key"), wh, community_ids).where(
        _within(F.col("shift_date"), start, end))
    stays = _scoped_stays(wh.stays, wh, community_ids, start, end)
    return metrics.labor_cost_per_resident_day(wh, labor, stays)


def reviews_summary(wh: Warehouse, community_ids: Sequence[str] | None = None,
                    start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Review count, mean rating and response rate per community in scope."""
    reviews = apply_scope_filter(wh.fact_review, wh, community_ids).where(
        _within(F.col("review_date"), start, end))
    return metrics.review_figures(reviews, "community_key").join(wh.community_lookup, "community_key").select(
        "community_id", "review_count", "avg_rating", "response_rate_pct").orderBy("community_id")


def _running_resident_days(wh: Warehouse) -> DataFrame:
    """Units and running resident-days of each community with stays in the window, one array entry a day."""
    start, end = wh.window
    # A stay adds one resident on its first day and takes one away on the day after its last.
    changes = _window_stays(wh).select("community_key", F.inline(F.array(
        F.struct(F.col("first_day").alias("date"), F.lit(1).alias("change")),
        F.struct(F.date_add("last_day", 1).alias("date"), F.lit(-1).alias("change")),
    ))).groupBy("community_key", "date").agg(F.sum("change").alias("change"))
    calendar = changes.select("community_key").distinct().withColumn(
        "date", F.explode(F.sequence(F.lit(start), F.lit(end))))
    by_day = Window.partitionBy("community_key").orderBy("date")
    running = (calendar.join(changes, ["community_key", "date"], "left")
               .withColumn("__n", F.sum(F.coalesce("change", F.lit(0))).over(by_day))
               .withColumn("__cum", F.sum("__n").over(by_day)))
    totals = running.groupBy("community_key").agg(
        F.array_sort(F.collect_list(F.struct("date", "__cum")))["__cum"].alias("running_days"))
    return totals.join(metrics.unit_counts(wh), "community_key").join(wh.community_lookup, "community_key").select(
        "community_id", "region", "total_units", "running_days")


def scoped_occupancy_by_request(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Occupancy for every stored access request, each under its own scope and dates.

    Per community the arrivals and departures of the window become daily
    counts and these running totals, once; a request's resident-days in a
    month are the difference of two running totals.  Scopes are resolved
    among the communities that have stays and units, as no other can have an
    occupancy: the work grows with the rows of the answer, and neither with
    census rows nor with communities that are only listed.
    """
    start, end = wh.window
    totals = wh.store("running_resident_days", _running_resident_days(wh))
    scopes = resolve_access_scope(requests, totals, ["start_date", "end_date"]).where(F.col("allowed"))
    columns = ["request_id", "start_date", "end_date"]
    listed = scopes.where(~F.col("unrestricted")).select(*columns, F.explode("community_ids").alias("community_id"))
    # The communities are a short list, so every unrestricted request takes each of them.
    everything = scopes.where("unrestricted").select(*columns).join(bounded(totals.select("community_id")))
    months = F.sequence(F.lit(start).cast("date"), F.trunc(F.lit(end).cast("date"), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    pairs = listed.unionByName(everything).join(totals, "community_id").withColumn("month", F.explode(months))
    lo = F.greatest(F.col("month"), F.coalesce(F.col("start_date"), F.col("month")))
    hi = F.least(F.last_day("month"), F.coalesce(F.col("end_date"), F.last_day("month")))
    pairs = pairs.withColumns({"__lo": lo, "__hi": hi}).where(F.col("__lo") <= F.col("__hi"))

    def days_until(day: Column) -> Column:
        return F.coalesce(F.get("running_days", F.datediff(day, F.lit(start))), F.lit(0))

    got = pairs.withColumn("occupied_resident_days", (
        days_until(F.col("__hi")) - days_until(F.date_sub("__lo", 1))).cast("long")).where(
        F.col("occupied_resident_days") > 0)
    out = got.join(F.broadcast(_month_days(wh)), "month")
    rate = rounded_ratio("(occupied_resident_days * 100)", "(total_units * days_in_month)", 1)
    return out.select(
        "request_id", "community_id", "month", "occupied_resident_days",
        rate.alias("occupancy_rate_pct"),
    ).orderBy("request_id", "community_id", "month")
