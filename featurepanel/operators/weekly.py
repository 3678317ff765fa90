"""Long-form observations to the wide weekly panel the audits take."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.functions.dates import utc_date
from featurepanel.operators.calendar import Calendar

# Rows of the full grid in one task where a later step sorts them.
SORTED_ROWS = 500_000


def period_start(ts: Column, cal: Calendar) -> Column:
    """The calendar date whose period ``[d, d + step)`` holds the UTC date of
    ``ts``; NULL outside the calendar.  Pure arithmetic, no lookup."""
    diff = F.datediff(utc_date(ts), F.lit(cal.start))
    k = F.floor(diff / F.lit(cal.step_days)).cast("int")
    inside = (diff >= 0) & (k < F.lit(cal.n_dates))
    return F.when(inside, F.date_add(F.lit(cal.start), k * F.lit(cal.step_days)))


def weekly_means(
    obs: DataFrame,
    cal: Calendar,
    features: Sequence[str],
    member_col: str = "member_id",
    key_col: str = "feature_key",
    ts_col: str = "obs_ts",
    value_col: str = "value",
) -> DataFrame:
    """Per member and calendar period: the mean value of each feature.

    NULL and NaN values are ignored; a feature with no value left is NULL.
    Only periods with at least one usable observation appear.  One
    aggregation with map-side partial sums, so a hot member reduces to at
    most one row per period before the shuffle.
    """
    v = F.col(value_col)
    usable = (
        obs.where(F.col(key_col).isin(list(features)) & v.isNotNull() & ~F.isnan(v))
        .withColumn("date_from", period_start(F.col(ts_col), cal))
        .where(F.col("date_from").isNotNull() & F.col(member_col).isNotNull())
    )
    return usable.groupBy(member_col, "date_from").agg(
        *[F.avg(F.when(F.col(key_col) == F.lit(f), v)).alias(f) for f in features]
    )


def weekly_feature_panel(
    obs: DataFrame,
    entities: DataFrame,
    cal: Calendar,
    features: Sequence[str],
    member_col: str = "member_id",
    to_sort: bool = False,
) -> DataFrame:
    """The full grid: every entity x every calendar date, with the feature
    means of ``weekly_means`` (NULL where nothing was observed).
    Observations of ids outside ``entities`` are ignored.  ``to_sort``: see
    ``fill_weeks``."""
    return fill_weeks(weekly_means(obs, cal, features, member_col=member_col), entities, cal, features, member_col, to_sort)


def fill_weeks(
    means: DataFrame,
    entities: DataFrame,
    cal: Calendar,
    features: Sequence[str],
    member_col: str = "member_id",
    to_sort: bool = False,
) -> DataFrame:
    """Every entity x every calendar date, with the values of ``means`` (one row
    per entity and date) where there are any.

    Each entity's weeks (at most one per calendar date) are gathered into one
    row and joined by entity; the weeks without values are filled in last, so
    the full grid is never shuffled.

    Partitions are sized by what is shuffled, and the full grid is many times
    larger.  With ``to_sort``, for steps that sort each entity's weeks, they are
    sized by the rows of the grid instead."""
    if to_sort:
        tasks = max(1, math.ceil(entities.count() * cal.n_dates / SORTED_ROWS))
        means, entities = means.repartition(tasks, member_col), entities.repartition(tasks, member_col)
    week = F.struct("date_from", *features)
    seen = means.groupBy(member_col).agg(F.collect_list(week).alias("_weeks"))
    dates = F.sequence(F.lit(cal.start), F.lit(cal.last_date), F.make_dt_interval(days=F.lit(cal.step_days)))
    weeks = F.coalesce("_weeks", F.array().cast(seen.schema["_weeks"].dataType))
    missing = F.array_except(dates, F.transform(weeks, lambda w: w["date_from"]))
    no_values = [F.lit(None).cast("double").alias(f) for f in features]
    filled = F.transform(missing, lambda d: F.struct(d.alias("date_from"), *no_values))
    return entities.select(member_col).join(seen, member_col, "left").select(member_col, F.inline(F.concat(weeks, filled)))
