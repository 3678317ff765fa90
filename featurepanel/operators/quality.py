"""Data-quality checks for weekly panels: duplicate panel keys, dates off
the calendar grid, rows pointing at unknown entities, and key enforcement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepanel.operators.calendar import Calendar
from featurepanel.operators.joins import maybe_broadcast


def key_violations(df: DataFrame, keys: Sequence[str] = ("id", "date_from")) -> DataFrame:
    """Keys that occur more than once: ``n_rows`` and ``n_versions``.

    Rows with a NULL key part are left out.  ``n_versions`` counts distinct
    rows over all columns, with NULL equal to NULL and NaN equal to NaN (SQL
    grouping semantics); ``n_versions = 1`` means the repeats are exact
    copies.

    Both aggregations combine map-side before they shuffle: exact copies
    collapse first, then each task sends one partial count per key, so a
    key holding a large share of the rows never lands whole in one task.
    """
    keys = list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    versions = df.where(cond).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def off_grid_rows(df: DataFrame, cal: Calendar, date_col: str = "date_from") -> DataFrame:
    """Rows whose non-null date is not a date of ``cal``, with ``days_off`` =
    (date - calendar start) in days modulo the step, taken as 0 .. step-1.

    Membership is arithmetic on the date, so no join with the calendar is
    needed.
    """
    d = F.col(date_col)
    diff = F.datediff(d, F.lit(cal.start))
    on_grid = (d >= F.lit(cal.start)) & (d <= F.lit(cal.last_date)) & (F.pmod(diff, F.lit(cal.step_days)) == 0)
    return df.where(d.isNotNull() & ~on_grid).withColumn(
        "days_off", F.pmod(diff, F.lit(cal.step_days)).cast("int")
    )


def orphans(df: DataFrame, ref: DataFrame, key: str, ref_key: str) -> DataFrame:
    """Rows of ``df`` whose non-null ``key`` matches no ``ref_key`` in ``ref``.

    A left anti join; the reference keys are broadcast when they pass the
    size check.
    """
    ref_keys = ref.select(F.col(ref_key).alias("_ref_key")).where(F.col("_ref_key").isNotNull())
    ref_keys = maybe_broadcast(ref_keys)
    return df.where(F.col(key).isNotNull()).join(
        ref_keys, F.col(key) == F.col("_ref_key"), "left_anti"
    )


def dedupe_on_key(df: DataFrame, keys: Sequence[str] = ("id", "date_from")) -> DataFrame:
    """Exactly one row per non-null key.

    Exact copies collapse.  Among conflicting versions the most complete row
    wins (most non-null values), and remaining ties go to the greatest row
    in column order -- a deterministic choice that does not depend on input
    order or partitioning.  Rows with a NULL key part cannot carry the key
    and are dropped.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    filled = sum((F.col(c).isNotNull().cast("int") for c in rest), F.lit(0))
    best = F.max(F.struct(filled.alias("_filled"), *[F.col(c) for c in rest])).alias("_best")
    out = df.where(cond).groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)
