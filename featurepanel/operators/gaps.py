"""Holes in weekly series: runs of missing weeks, and filling between weeks.

An entity has at most one value a date, so its series fits into arrays as long
as the calendar.  Only dates with values are shuffled; the full grid of entities
and dates is made last, if at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.operators.calendar import Calendar


def grid_place(date: Column, cal: Calendar) -> Column:
    """The place of a date in the calendar, from 0; null for other dates."""
    days = F.datediff(date, F.lit(cal.start))
    on_grid = (days >= 0) & (days % cal.step_days == 0) & (days <= (cal.n_dates - 1) * cal.step_days)
    return F.when(on_grid, (days / cal.step_days).cast("int"))


def grid_date(place: Column, cal: Calendar) -> Column:
    return F.date_add(F.lit(cal.start), (place * cal.step_days).cast("int"))


def missing_runs(entities: DataFrame, covered: DataFrame, cal: Calendar, entity: str = "member_id") -> DataFrame:
    """Every longest run of calendar dates without a row in ``covered`` (the
    entity and ``date_from``): gap_start, gap_end, weeks, open_start, open_end.

    Rows without an entity or off the calendar cover nothing.  An entity that is
    never covered has one run, open at both ends."""
    places = covered.select(entity, grid_place(F.col("date_from"), cal).alias("place")).where(F.col(entity).isNotNull() & F.col("place").isNotNull())
    seen = places.groupBy(entity).agg(F.sort_array(F.collect_set("place")).alias("places"))
    known = F.coalesce("places", F.array().cast("array<int>"))
    # Each date with the next one; the calendar lies between two made-up dates.
    pairs = F.zip_with(F.concat(F.array(F.lit(-1)), known), F.concat(known, F.array(F.lit(cal.n_dates))), lambda a, b: F.struct((a + 1).alias("first"), (b - 1).alias("last")))
    runs = entities.select(entity).join(seen, entity, "left").select(entity, F.inline(F.filter(pairs, lambda p: p["last"] >= p["first"])))
    return runs.select(
        entity,
        grid_date(F.col("first"), cal).alias("gap_start"),
        grid_date(F.col("last"), cal).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("weeks"),
        (F.col("first") == 0).alias("open_start"),
        (F.col("last") == cal.n_dates - 1).alias("open_end"),
    )


def _filled(points: Column, n_dates: int) -> Column:
    """A series of (value, gap) for all dates from its known points, sorted by
    place: null before the first and after the last."""
    entry = "struct<value: double, gap: bigint>"
    none = F.lit(None).cast(entry)

    def between(a: Column, b: Column) -> Column:
        """From point a up to the date before b."""

        def at(step: Column) -> Column:
            share = step / (b["place"] - a["place"])
            drawn = a["value"] * (1 - share) + b["value"] * share
            inside = F.greatest(F.least(a["value"], b["value"]), F.least(F.greatest(a["value"], b["value"]), drawn))
            gap = (b["place"] - a["place"] - 1).cast("long")
            known = step == 0
            return F.struct(F.when(known, a["value"]).otherwise(inside).alias("value"), F.when(known, F.lit(0)).otherwise(gap).cast("long").alias("gap"))

        return F.transform(F.sequence(F.lit(0), b["place"] - a["place"] - 1), at)

    last = F.element_at(points, -1)
    pairs = F.zip_with(F.slice(points, 1, F.size(points) - 1), F.slice(points, 2, F.size(points)), lambda a, b: between(a, b))
    whole = F.concat(
        F.array_repeat(none, points[0]["place"]),
        F.flatten(pairs),
        F.array(F.struct(last["value"].alias("value"), F.lit(0).cast("long").alias("gap"))),
        F.array_repeat(none, F.lit(n_dates - 1) - last["place"]),
    )
    return F.when(F.size(points) > 0, whole).otherwise(F.array_repeat(none, n_dates))


def interpolated(means: DataFrame, entities: DataFrame, cal: Calendar, features: Sequence[str], entity: str = "member_id") -> DataFrame:
    """Every entity and calendar date, with each feature drawn in a straight line
    between its nearest known values, and ``gap_<i>``: the number of dates
    between those two, 0 for known values.

    ``means`` has one row per entity and date.  Before an entity's first and after
    its last value both are null."""
    place = grid_place(F.col("date_from"), cal)
    points = [F.sort_array(F.collect_list(F.when(F.col(f).isNotNull(), F.struct(place.alias("place"), F.col(f).alias("value"))))).alias(f) for f in features]
    seen = means.groupBy(entity).agg(*points)
    dates = F.sequence(F.lit(cal.start), F.lit(cal.last_date), F.make_dt_interval(days=F.lit(cal.step_days)))
    series = [F.coalesce(_filled(F.col(f), cal.n_dates), F.array_repeat(F.lit(None).cast("struct<value: double, gap: bigint>"), cal.n_dates)).alias(f) for f in features]
    rows = entities.select(entity).join(seen, entity, "left").select(entity, dates.alias("date_from"), *series)
    rows = rows.select(entity, F.inline(F.arrays_zip("date_from", *features)))
    return rows.select(entity, "date_from", *[F.col(f)["value"].alias(f) for f in features], *[F.col(f)["gap"].alias(f"gap_{i}") for i, f in enumerate(features)])
