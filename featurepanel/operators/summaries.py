"""Summaries that merge: of active members by week, of pairs of features, and
samples of a fixed size per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weekly_sketches(rows: DataFrame, entity: str = "member_id", accuracy: int = 13) -> DataFrame:
    """Per ``date_from`` a sketch of its distinct entities, nulls left out.

    Sketches of the same week can be merged in any number and order.  Counts of
    a few entities are exact; others are off by about 1 %."""
    return rows.where(F.col(entity).isNotNull() & F.col("date_from").isNotNull()).groupBy("date_from").agg(F.hll_sketch_agg(entity, accuracy).alias("sketch"))


def trailing_distinct(sketches: DataFrame, dates: DataFrame, step_days: int, spans: Sequence[int]) -> DataFrame:
    """For each of ``dates``, the estimated number of entities in the last k
    dates up to it, as ``active_<k>`` for each k of ``spans``; 0 for none."""
    merged = sketches.groupBy("date_from").agg(F.hll_union_agg("sketch").alias("sketch"))
    # A week counts in its own window and the following ones.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("weeks_ago")
    met = merged.select("sketch", "date_from", ahead).select("sketch", "weeks_ago", F.date_add("date_from", F.col("weeks_ago") * step_days).alias("date_from"))
    unions = [F.hll_union_agg(F.when(F.col("weeks_ago") < k, F.col("sketch"))).alias(f"active_{k}") for k in spans]
    found = dates.select("date_from").join(met.groupBy("date_from").agg(*unions), "date_from", "left")
    return found.select("date_from", *[F.coalesce(F.hll_sketch_estimate(f"active_{k}"), F.lit(0)).cast("long").alias(f"active_{k}") for k in spans])


def pairwise_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The Pearson correlation of every two columns, over the rows in which both
    are neither null nor NaN: feature_a, feature_b, n_rows, correlation.

    All pairs come from one pass that keeps means and centred products, which
    stay accurate beside huge values.  The correlation is null if there are no
    rows or one of the columns has a single value in them."""
    totals: list[Column] = []
    for a, b in combinations(features, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull() & ~F.isnan(a) & ~F.isnan(b)
        x, y = (F.when(both, F.col(c).cast("double")) for c in (a, b))
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        share = F.try_divide(F.try_divide(F.covar_pop(x, y), F.stddev_pop(x)), F.stddev_pop(y))
        correlation = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share)))
        totals.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.count(x).alias("n_rows"), correlation.alias("correlation")))
    return df.agg(F.array(*totals).alias("pairs")).select(F.inline("pairs"))


def smallest_per_group(df: DataFrame, group: str, order: Sequence[Column | str], size: int) -> DataFrame:
    """The first ``size`` rows of each group by ``order``, with a ``weight``: rows
    in the group divided by rows taken.  Nulls form a group.

    Each task reduces its rows to ``size`` for each group before they are
    shuffled, so no group is gathered whole.  If no two rows have the same
    order, the choice does not depend on partitioning."""
    ranked = df.withColumn("_rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    taken = ranked.where(F.col("_rank") <= size).drop("_rank")
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_n"))
    weighted = taken.join(sizes, F.col(group).eqNullSafe(F.col("_group")))
    return weighted.withColumn("weight", F.col("_n") / F.least(F.col("_n"), F.lit(size))).drop("_group", "_n")
