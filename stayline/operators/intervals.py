"""Interval operators: stays to days, point-in-time version lookups, overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stay_stop(discharge: Column, as_of) -> Column:
    """Last day of a stay: its discharge date, or the as-of date while open."""
    return F.coalesce(discharge, F.lit(as_of).cast("date"))


def valid_stays(df: DataFrame, start: str, stop: Column) -> DataFrame:
    """Rows with a start and a stop on or after it, with ``__stop`` added."""
    return df.withColumn("__stop", stop).where(
        F.col(start).isNotNull() & (F.col("__stop") >= F.col(start)))


def expand_days(df: DataFrame, start: str, stop: Column, out: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``stop``, both included.

    Reversed or start-less intervals give no rows (never a backward series).
    The expansion is a per-row generator, so it adds no shuffle.
    """
    stays = valid_stays(df, start, stop)
    days = stays.withColumn(out, F.explode(F.sequence(F.col(start), F.col("__stop"))))
    return days.drop("__stop")


def versions_by_entity(versions: DataFrame, entity: str, effective: str, end: str,
                       carried: list[str]) -> DataFrame:
    """Each entity's validity intervals packed into one array, ordered by start.

    An entity's versions are its own change history, a handful of rows, so
    the array is small; it lets days pick their version without shuffling
    the (much larger) expanded days.
    """
    fields = [F.col(effective).alias("eff"), F.col(end).alias("end"),
              *[F.col(c).alias(c) for c in carried]]
    return versions.groupBy(entity).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("__versions"))


def pick_version(day: Column, versions: Column) -> Column:
    """The version valid on ``day``: ``eff <= day < end`` (an open end never closes).

    When several qualify the latest-starting one wins; empty intervals never match.
    """
    valid = F.filter(versions, lambda v: (v["eff"] <= day) & (v["end"].isNull() | (day < v["end"])))
    return F.try_element_at(valid, F.lit(-1))


def split_by_version(df: DataFrame, versions: DataFrame, entity: str, first: str, last: str,
                     effective: str, end: str, carried: list[str]) -> DataFrame:
    """Intervals cut where the entity's valid version changes, with that version's ``carried`` columns.

    The version is looked up once per part and not once per day.  Parts with
    no valid version have NULL ``carried`` columns.
    """
    packed = versions_by_entity(versions, entity, effective, end, carried)
    joined = df.join(packed, entity, "left").withColumn("__versions", F.coalesce("__versions", F.array()))
    changes = F.concat(F.array(first), F.col("__versions")["eff"], F.col("__versions")["end"])
    inside = F.filter(changes, lambda day: (day >= F.col(first)) & (day <= F.col(last)))
    parts = joined.withColumn("__starts", F.array_sort(F.array_distinct(inside))).select(
        "*", F.posexplode("__starts").alias("__part", "__first"))
    following = F.get("__starts", F.col("__part") + 1)
    parts = parts.withColumns({
        last: F.coalesce(F.date_sub(following, 1), F.col(last)),
        first: F.col("__first"),
        "__v": pick_version(F.col("__first"), F.col("__versions")),
    })
    return parts.select(*df.columns, *[F.col("__v")[c].alias(c) for c in carried])


def expand_with_versions(stays: DataFrame, versions: DataFrame, entity: str, start: str,
                         stop: Column, effective: str, end: str, carried: list[str],
                         out: str = "date") -> DataFrame:
    """Expand stays to days and attach to each day the entity's version valid that day.

    The versions are joined to the stays (one row per stay) before the
    expansion, so the day rows are produced where they are consumed and are
    never shuffled.  Days with no valid version keep NULL ``carried`` columns.
    """
    known = valid_stays(stays, start, stop).withColumn("__from", F.col(start))
    parts = split_by_version(known, versions, entity, "__from", "__stop", effective, end, carried)
    return parts.withColumn(out, F.explode(F.sequence("__from", "__stop"))).select(*stays.columns, out, *carried)


def clip_intervals(df: DataFrame, first: str, last: str, start=None, end=None) -> DataFrame:
    """Intervals cut to the inclusive dates ``start`` and ``end``; those outside are dropped."""
    if start is not None:
        df = df.withColumn(first, F.greatest(F.col(first), F.lit(start).cast("date")))
    if end is not None:
        df = df.withColumn(last, F.least(F.col(last), F.lit(end).cast("date")))
    return df.where(F.col(first) <= F.col(last))


def split_by_month(df: DataFrame, first: str, last: str) -> DataFrame:
    """One row per ``month`` that an interval touches, with ``first`` and ``last`` inside that month."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    return df.withColumn("month", F.explode(months)).withColumns({
        first: F.greatest(F.col(first), F.col("month")),
        last: F.least(F.col(last), F.last_day("month")),
    })


def total_days(first: str, last: str) -> Column:
    """Aggregate: the days of all intervals, both ends included."""
    return F.sum(F.datediff(last, first) + 1).cast("long")


def days_per_version(df: DataFrame, versions: DataFrame, entity: str, first: str, last: str,
                     effective: str, end: str, carried: str) -> DataFrame:
    """Intervals split by ``carried`` of the entity's version on each day, as numbers of ``days``.

    An entity's versions must not overlap.  Days that none covers are counted
    under NULL.  The overlaps are computed from the dates, so the work grows
    with intervals and versions and not with days.
    """
    packed = versions_by_entity(versions.where(F.col(effective).isNotNull()), entity, effective, end, [carried])

    def overlap(version: Column) -> Column:
        upto = F.least(F.col(last), F.date_sub(version["end"], 1))  # an open end is NULL and is skipped
        days = F.datediff(upto, F.greatest(F.col(first), version["eff"])) + 1
        return F.struct(version[carried].alias(carried), F.greatest(F.lit(0), days).alias("days"))

    covered = df.join(packed, entity, "left").withColumn(
        "__parts", F.coalesce(F.transform("__versions", overlap), F.array()))
    rest = F.datediff(last, first) + 1 - F.aggregate("__parts", F.lit(0), lambda n, part: n + part["days"])
    uncovered = F.struct(F.lit(None).cast(versions.schema[carried].dataType).alias(carried), rest.alias("days"))
    parts = covered.withColumn("__part", F.explode(F.concat("__parts", F.array(uncovered))))
    kept = [c for c in df.columns if c not in (first, last)]
    return parts.where("__part.days > 0").select(*kept, f"__part.{carried}", "__part.days")


def overlapping_intervals(df: DataFrame, entity: str, start: str, end: str,
                          tiebreak: str) -> DataFrame:
    """Rows whose start is strictly before the latest end among the entity's earlier rows.

    Rows are ordered per entity by (start, tiebreak); a NULL end is
    infinitely late.  A running maximum over all earlier rows (not just the
    previous one) catches an interval nested in a long earlier one.
    """
    far = F.lit("9999-12-31").cast("date")
    earlier = (Window.partitionBy(entity).orderBy(F.col(start), F.col(tiebreak))
               .rowsBetween(Window.unboundedPreceding, -1))
    marked = df.withColumn("__prior_end", F.max(F.coalesce(F.col(end), far)).over(earlier))
    return marked.where(F.col(start) < F.col("__prior_end")).drop("__prior_end")
