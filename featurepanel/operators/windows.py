"""Row numbering within groups, including groups too large for one task.

A plain ``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every
row of a key to one task.  When one key holds a large share of the data (a
bot account, a default id), that task sorts it alone and the job waits for
it.  ``with_row_number(..., skew_safe=True)`` numbers rows without ever
gathering a group in one place:

1. Range-partition by ``(key, order...)`` and sort within partitions.  The
   boundaries fall on the full sort key, so a hot key is split over many
   partitions, each holding a contiguous, ordered slice of it.
2. Tag each row with ``monotonically_increasing_id``: partition index in
   the high bits, position in the sorted partition in the low bits.
3. Summarise per ``(partition, key)``: rows and first position -- one row
   per slice, a tiny fraction of the data.
4. A window over that summary gives each slice the number of rows of its key
   in earlier partitions.
5. Join the summary back: ``idx = position - first + 1 + earlier rows``.

The tagged rows are checkpointed (to the shared checkpoint folder) between
steps 2 and 3, so steps 3 and 5 read the same slices even if an executor is
lost and range sampling would be redone.

Ties in the order are numbered consecutively in an arbitrary order, exactly
as with ``row_number``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurepanel.sources.workspace import reliable_checkpoint

_POS_BITS = 33


def with_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    name: str = "idx",
    skew_safe: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of the row within its ``partition_by``
    group, ordered ascending by the ``order_by`` columns.  Rows with NULL
    group keys form one group per NULL combination, as in SQL windows.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    if not skew_safe:
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(w).cast("int"))

    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*partition_by, *order_by]
    t = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    t = t.withColumn("_rid", F.monotonically_increasing_id())
    t = t.withColumns(
        {
            "_pid": F.shiftright("_rid", _POS_BITS),
            "_pos": F.col("_rid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
        }
    ).drop("_rid")
    # The range boundaries come from sampling, and a resample may differ
    # between two evaluations; both uses below must see the same slices, so
    # the numbered rows are written once to the shared checkpoint folder.
    t = reliable_checkpoint(t)
    slices = t.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_off", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    slices = slices.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(k).alias(f"_s_{k}") for k in partition_by],
        "_first",
        "_off",
    )
    cond = [t["_pid"] == slices["_s_pid"]] + [t[k].eqNullSafe(slices[f"_s_{k}"]) for k in partition_by]
    joined = t.join(slices, cond, "inner")
    idx = (F.col("_pos") - F.col("_first") + F.lit(1) + F.col("_off")).cast("int")
    return joined.withColumn(name, idx).select(*df.columns, name)
