"""Coverage audits: how completely one table's feature covers another.

The audit is defined on the pairs of a left outer join: every left row with
every right row of equal key (repeated keys multiply), and one pair with a
NULL feature for a left row without a match or with a NULL key.  A pair is
*missing* when its feature is NULL (NaN is a value, so it is *present*).
The report has five numbers::

    entities          distinct non-null left entities
    entities_missing  entities with at least one missing pair
    entities_present  entities with at least one present pair
    rows_missing      missing pairs      (NULL on an empty left table)
    rows_present      present pairs      (NULL on an empty left table)

Materialising the pairs is quadratic in repeated keys: two panels of 157
weeks per entity give 157^2 pairs per entity.  The audit never builds them.
It counts per key instead -- ``n`` left rows, ``m`` right rows with a NULL
feature and ``p`` with a value -- and a key then contributes ``n * m`` (or
``n`` when unmatched) missing and ``n * p`` present pairs.  Both sides are
reduced by partial (map-side) aggregation before any shuffle, so a hot key
holding a third of the rows costs one row per task, and the join that
follows sees one row per key on each side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("entities", "entities_missing", "entities_present", "rows_missing", "rows_present")


def _names(cols: str | Sequence[str] | None) -> list[str]:
    if cols is None:
        return []
    return [cols] if isinstance(cols, str) else list(cols)


def _unique(names: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for n in names:
        if n not in seen:
            seen.append(n)
    return seen


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def right_key_summary(right: DataFrame, on: Sequence[str], feature: str) -> DataFrame:
    """Per right key: ``_m`` rows with a NULL feature, ``_p`` rows with a value.

    Rows with a NULL key can never match, so they are dropped before the
    shuffle (the filter reaches the Parquet scan).
    """
    f = F.col(feature)
    return (
        right.where(_not_null(on))
        .groupBy(*on)
        .agg(F.count(F.when(f.isNull(), F.lit(1))).alias("_m"), F.count(f).alias("_p"))
    )


def pair_counts(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    feature: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per distinct left ``(keep, on)`` combination: ``_n`` left rows and the
    numbers of missing (``_miss``) and present (``_pres``) pairs it yields."""
    on = _names(on)
    group = _unique([*keep, *on])
    lsum = left.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    rsum = right_key_summary(right.select(*on, feature), on, feature)
    joined = lsum.join(rsum, on, "left")
    return joined.select(
        *group,
        F.col("_n"),
        (F.col("_n") * F.coalesce(F.col("_m"), F.lit(1))).alias("_miss"),
        (F.col("_n") * F.coalesce(F.col("_p"), F.lit(0))).alias("_pres"),
    )


def coverage_audit(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    feature: str,
    entity: str | None = None,
    by: str | Sequence[str] | None = None,
) -> DataFrame:
    """The five-number coverage report of ``right[feature]`` over ``left``.

    ``on``      join key column(s), present under the same names on both sides.
    ``feature`` the right-side column whose NULLs mean *missing*.
    ``entity``  the left column counted by the ``entities*`` numbers; defaults
                to the single join key.  It may be narrower than the key, e.g.
                ``entity='id'`` with ``on=['id', 'date_from']``.
    ``by``      left columns to split the report by (one row per group, NULL
                as its own group); without it the report is one row.
    """
    on = _names(on)
    by = _names(by)
    if entity is None:
        if len(on) != 1:
            raise ValueError("entity is required when joining on several columns")
        entity = on[0]
    pairs = pair_counts(left, right, on, feature, keep=[*by, entity])
    if not set(on) <= set(by) | {entity}:
        # The key is wider than (by, entity): fold keys into entities first.
        pairs = pairs.groupBy(*by, entity).agg(
            F.sum("_miss").alias("_miss"), F.sum("_pres").alias("_pres")
        )
    return coverage_report(pairs, entity, by)


def coverage_report(pairs: DataFrame, entity: str, by: str | Sequence[str] | None = None) -> DataFrame:
    """Final aggregation of ``pair_counts`` output that is unique per
    ``(by, entity)``: the five report columns, per ``by`` group."""
    by = _names(by)
    e = F.col(entity)
    aggs = [
        F.count(e).alias("entities"),
        F.count(F.when(F.col("_miss") > 0, e)).alias("entities_missing"),
        F.count(F.when(F.col("_pres") > 0, e)).alias("entities_present"),
        F.sum("_miss").cast("bigint").alias("rows_missing"),
        F.sum("_pres").cast("bigint").alias("rows_present"),
    ]
    if by:
        return pairs.groupBy(*by).agg(*aggs)
    return pairs.agg(*aggs)


def coverage_by_features(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """One coverage report row per right-side feature, with ``feature``
    naming it.  Each side is scanned and summarised once for all features
    (one join), instead of once per feature."""
    on = _names(on)
    entity = on[0]
    if len(on) != 1:
        raise ValueError("coverage_by_features joins on a single entity key")
    lsum = left.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.count(F.when(F.col(f).isNull(), F.lit(1))).alias(f"_m{i}"), F.count(F.col(f)).alias(f"_p{i}")]
    rsum = right.where(F.col(entity).isNotNull()).groupBy(entity).agg(*aggs)
    joined = lsum.join(rsum, entity, "left")
    e, n = F.col(entity), F.col("_n")
    cols = []
    for i, f in enumerate(features):
        miss = n * F.coalesce(F.col(f"_m{i}"), F.lit(1))
        pres = n * F.coalesce(F.col(f"_p{i}"), F.lit(0))
        cols += [
            F.count(e).alias(f"_e{i}"),
            F.count(F.when(miss > 0, e)).alias(f"_em{i}"),
            F.count(F.when(pres > 0, e)).alias(f"_ep{i}"),
            F.sum(miss).cast("bigint").alias(f"_rm{i}"),
            F.sum(pres).cast("bigint").alias(f"_rp{i}"),
        ]
    wide = joined.agg(*cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"_e{i}").alias("entities"),
                F.col(f"_em{i}").alias("entities_missing"),
                F.col(f"_ep{i}").alias("entities_present"),
                F.col(f"_rm{i}").alias("rows_missing"),
                F.col(f"_rp{i}").alias("rows_present"),
            )
            for i, f in enumerate(features)
        ]
    )
    return wide.select(F.inline(rows))


def on_calendar(date_col: str, cal) -> Column:
    """True when the date is one of the calendar's dates (arithmetic test)."""
    d = F.col(date_col)
    diff = F.datediff(d, F.lit(cal.start))
    return d.isNotNull() & (diff >= 0) & (d <= F.lit(cal.last_date)) & (F.pmod(diff, F.lit(cal.step_days)) == 0)


def calendar_grid_coverage(
    entities: DataFrame,
    right: DataFrame,
    cal,
    entity: str,
    feature: str,
    date_col: str = "date_from",
) -> DataFrame:
    """Coverage of ``right[feature]`` over the grid *entities x calendar
    dates*, joined on (entity, date) -- without building the grid.

    Every grid cell of an entity has the same left multiplicity (its rows in
    ``entities``), so per entity it is enough to know how many calendar dates
    the right side matches and its NULL / non-NULL counts on them.  A
    cell without a match yields one missing pair.  The plan joins one row
    per entity on each side instead of ``len(calendar)`` rows per entity.
    """
    n_dates = cal.n_dates
    f = F.col(feature)
    cells = (
        right.where(F.col(entity).isNotNull() & on_calendar(date_col, cal))
        .groupBy(entity, date_col)
        .agg(F.count(F.when(f.isNull(), F.lit(1))).alias("_m"), F.count(f).alias("_p"))
    )
    per_entity = cells.groupBy(entity).agg(
        F.count(F.lit(1)).alias("_k"), F.sum("_m").alias("_msum"), F.sum("_p").alias("_psum")
    )
    lsum = entities.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    joined = lsum.join(per_entity, entity, "left")
    unmatched = F.lit(n_dates) - F.coalesce(F.col("_k"), F.lit(0))
    pairs = joined.select(
        entity,
        (F.col("_n") * (unmatched + F.coalesce(F.col("_msum"), F.lit(0)))).alias("_miss"),
        (F.col("_n") * F.coalesce(F.col("_psum"), F.lit(0))).alias("_pres"),
    )
    return coverage_report(pairs, entity)


def coverage_detail(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    feature: str,
    entity: str | None = None,
) -> DataFrame:
    """Per non-null left entity: ``left_rows``, ``rows_missing``,
    ``rows_present``, ``has_missing`` and ``has_present``."""
    on = _names(on)
    entity = entity or on[0]
    pairs = pair_counts(left.where(F.col(entity).isNotNull()), right, on, feature, keep=[entity])
    return (
        pairs.groupBy(entity)
        .agg(
            F.sum("_n").cast("bigint").alias("left_rows"),
            F.sum("_miss").cast("bigint").alias("rows_missing"),
            F.sum("_pres").cast("bigint").alias("rows_present"),
        )
        .withColumn("has_missing", F.col("rows_missing") > 0)
        .withColumn("has_present", F.col("rows_present") > 0)
    )


def approx_coverage_audit(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    feature: str,
    entity: str | None = None,
    lg_config_k: int = 14,
) -> DataFrame:
    """The coverage report with the three entity counts estimated by HLL
    sketches (Apache DataSketches, ``hll_sketch_agg``).

    Row counts stay exact.  With ``lg_config_k=14`` the relative standard
    error is about 0.8%; small counts are held exactly in the sketch's list
    mode.  Only the right side is grouped by key.  Left rows look up their key
    there and go straight into the sketches of their task, so a left side of
    any size is not shuffled as long as the right summary is small enough for
    Spark to broadcast.
    """
    on = _names(on)
    entity = entity or on[0]
    rsum = right_key_summary(right.select(*on, feature), on, feature)
    pairs = left.select(*_unique([*on, entity])).join(rsum, on, "left")
    pairs = pairs.select(entity, F.coalesce("_m", F.lit(1)).alias("_miss"), F.coalesce("_p", F.lit(0)).alias("_pres"))
    e = F.col(entity)

    def est(c: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)), F.lit(0)).cast("bigint")

    return pairs.agg(
        est(e).alias("entities"),
        est(F.when(F.col("_miss") > 0, e)).alias("entities_missing"),
        est(F.when(F.col("_pres") > 0, e)).alias("entities_present"),
        F.sum("_miss").cast("bigint").alias("rows_missing"),
        F.sum("_pres").cast("bigint").alias("rows_present"),
    )


def audit_pairs(pairs: DataFrame, entity: str, feature: str) -> DataFrame:
    """The report computed directly on materialised pairs (a joined table).

    Exact distinct counts of entities with a missing / present feature and
    0/1 sums for the rows; the sums are NULL on an empty input.  Use it on
    joins that are already built; ``coverage_audit`` avoids building them.
    """
    e, f = F.col(entity), F.col(feature)
    return pairs.agg(
        F.count_distinct(e).alias("entities"),
        F.count_distinct(F.when(f.isNull(), e)).alias("entities_missing"),
        F.count_distinct(F.when(f.isNotNull(), e)).alias("entities_present"),
        F.sum(F.when(f.isNull(), 1).otherwise(0)).cast("bigint").alias("rows_missing"),
        F.sum(F.when(f.isNotNull(), 1).otherwise(0)).cast("bigint").alias("rows_present"),
    )
