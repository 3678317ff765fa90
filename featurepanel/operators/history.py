"""Features over time: values as they were known at a date, trailing averages,
and how far a period's values have moved from a baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepanel.functions.dates import utc_date
from featurepanel.sources.workspace import reliable_checkpoint

_DAY = 86_400_000_000


def known_features(requests: DataFrame, good: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each distinct (id, date_from) of ``requests`` with the member's latest
    value of each feature as known at 00:00 UTC of that date; requests for which
    nothing was known are left out.

    ``good`` holds all valid versions of observations.  A version counts from
    the day after it landed (and was measured) until a later version replaces
    it.  Requests are made by the day, so versions that count for the same days
    are reduced to the latest first: what a member brings to the join is bounded
    by the days covered, however many observations it has.
    """
    landed, measured = F.unix_micros("ingested_at"), F.unix_micros("obs_ts")
    versions = good.select("obs_id", "member_id", "feature_key", "value", landed.alias("landed"), measured.alias("measured"))
    replaced = F.lead("landed").over(Window.partitionBy("obs_id").orderBy("landed"))
    versions = versions.dropDuplicates(["obs_id", "landed"]).withColumn("replaced", replaced)
    usable = versions.where(F.col("feature_key").isin(list(features)) & F.col("value").isNotNull() & ~F.isnan("value"))
    spans = usable.select(
        "member_id",
        "feature_key",
        (F.floor(F.greatest("landed", "measured") / _DAY) + 1).alias("first_day"),
        F.coalesce(F.floor(F.col("replaced") / _DAY), F.lit(1 << 40)).alias("last_day"),
        F.struct("measured", "obs_id", "value").alias("seen"),
    ).where("first_day <= last_day")
    spans = spans.groupBy("member_id", "feature_key", "first_day", "last_day").agg(F.max("seen").alias("seen"))
    asked = requests.select("id", "date_from").where("id is not null and date_from is not null").distinct()
    day = F.unix_date("date_from")
    met = asked.join(spans, (F.col("id") == F.col("member_id")) & day.between(F.col("first_day"), F.col("last_day")))
    latest = [F.max(F.when(F.col("feature_key") == f, F.col("seen")))["value"].alias(f) for f in features]
    return met.groupBy("id", "date_from").agg(*latest)


def trailing_means(panel: DataFrame, features: Sequence[str], periods: int, entity: str = "member_id") -> DataFrame:
    """Per entity and panel date, the mean ``avg_<i>`` of each feature over the
    last ``periods`` dates and the number ``weeks_<i>`` of values behind it.

    ``panel`` has one row per entity and date, so no entity is larger than the
    calendar.  Each frame is summed afresh, so a huge value leaves no trace once
    it is out of the frame.
    """
    frame = Window.partitionBy(entity).orderBy("date_from").rowsBetween(1 - periods, 0)
    means = [F.avg(f).over(frame).alias(f"avg_{i}") for i, f in enumerate(features)]
    counts = [F.count(f).over(frame).alias(f"weeks_{i}") for i, f in enumerate(features)]
    return panel.select(entity, "date_from", *means, *counts)


def monthly_drift(clean: DataFrame, months: Sequence[dt.date], baseline_year: int) -> DataFrame:
    """Per feature and month: rows, share of missing values (null or NaN), and
    the Kolmogorov-Smirnov distance to the values of the baseline year.

    Distinct values are counted for all months at once and summed up in order.
    They are range-partitioned, and each slice adds what comes before it, so one
    feature may hold most of the rows.
    """
    day = utc_date(F.col("obs_ts"))
    value = F.when(~F.isnan("value"), F.col("value"))
    rows = clean.select("feature_key", F.trunc(day, "month").alias("month"), (F.year(day) == baseline_year).alias("is_base"), value.alias("value"))
    listed = F.col("month").isin(list(months))
    totals = rows.where(listed).groupBy("feature_key", "month").agg(F.count("*").alias("n_rows"), F.avg(F.col("value").isNull().cast("double")).alias("missing_share"))

    names = ["base", *(f"m{i}" for i in range(len(months)))]
    marks = [F.col("is_base"), *(F.col("month") == F.lit(m) for m in months)]
    counts = [F.count_if(mark).alias(name) for name, mark in zip(names, marks, strict=True)]
    values = rows.where(F.col("value").isNotNull() & (F.col("is_base") | listed)).groupBy("feature_key", "value").agg(*counts)
    # Kept, since ranges may be drawn differently when computed again.
    values = reliable_checkpoint(values.repartitionByRange("feature_key", "value").withColumn("slice", F.spark_partition_id()))

    slices = values.groupBy("feature_key", "slice").agg(*[F.sum(n).alias(n) for n in names])
    whole = Window.partitionBy("feature_key")
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("feature_key").alias("of"),
        F.col("slice").alias("at"),
        *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names],
        *[F.sum(n).over(whole).alias(f"{n}_all") for n in names],
    )
    inside = Window.partitionBy("feature_key", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = values.select("feature_key", "slice", *[F.sum(n).over(inside).alias(n) for n in names])
    placed = summed.join(slices, (F.col("feature_key") == F.col("of")) & (F.col("slice") == F.col("at")))

    def share(name: str):
        return F.try_divide(F.col(name) + F.col(f"{name}_before"), F.col(f"{name}_all"))

    farthest = placed.groupBy("feature_key").agg(*[F.max(F.abs(share(n) - share("base"))).alias(n) for n in names[1:]])
    pairs = F.array(*[F.struct(F.lit(m).alias("month"), F.col(n).alias("distance")) for m, n in zip(months, names[1:], strict=True)])
    return totals.join(farthest.select("feature_key", F.inline(pairs)), ["feature_key", "month"], "left")
