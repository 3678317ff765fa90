"""Synthetic weekly panels: entities x calendar dates with ISO week, a
per-entity index and hashed features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from featurepanel.operators.calendar import Calendar, expand_calendar
from featurepanel.operators.features import with_features
from featurepanel.sources.tables import entity_range

# Target output rows per task when generating a panel.
ROWS_PER_PARTITION = 4_000_000


def generation_partitions(spark: SparkSession, n_rows: int) -> int:
    """Enough partitions to keep every task near ``ROWS_PER_PARTITION`` rows,
    and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_PARTITION))


def synthetic_panel(
    spark: SparkSession,
    n_entities: int,
    n_features: int,
    cal: Calendar,
    seed: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """A reproducible panel: one row per id in ``0 .. n_entities-1`` and
    calendar date, with ``id, gid, date_from, weekofyear, idx, feat_*``.

    ``idx`` is the row's position among its entity's rows ordered by
    ``(weekofyear, date_from)``; ``feat_i = U(seed+i, id|date_from) *
    100*(i+1)``.  Ids are generated on the executors, expansion is a narrow
    explode, and nothing shuffles.
    """
    parts = num_partitions or generation_partitions(spark, n_entities * cal.n_dates)
    ids = entity_range(spark, n_entities, parts)
    panel = expand_calendar(ids, cal, week_col="weekofyear", index_col="idx", spread=False)
    panel = with_features(panel, n_features, keys=["id", "date_from"], seed=seed)
    feats = [f"feat_{i}" for i in range(max(n_features, 0))]
    return panel.select("id", "gid", "date_from", "weekofyear", "idx", *feats)
