"""Jobs that sum up the panel tables: active members over trailing weeks,
correlated features, and a small sample of all tables for local runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.hashing import seeded_uniform
from featurepanel.functions.keys import trim_blanks
from featurepanel.operators.calendar import calendar_frame
from featurepanel.operators.summaries import pairwise_correlations, smallest_per_group, trailing_distinct, weekly_sketches
from featurepanel.operators.versions import PART, VersionedTables
from featurepanel.operators.weekly import period_start
from featurepanel.plans._tables import PANEL_FEATURES, calendar, table
from featurepanel.plans.merges import landed_since
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.workspace import new_workspace

# Members taken from each segment for local runs.
SAMPLE_SIZE = 100


def trailing_active_members(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Estimated members active in the last 4, 13 and 52 weeks, for each week.

    A run reads only what has landed since the last one on the same ``root``.  It
    stores a sketch for each week in which members were active; sketches of late
    rows are merged with those their week already has."""
    cal = calendar(spark, folder)
    stored = VersionedTables(spark, f"{root or new_workspace(spark, 'active')}/active_members", {"weeks": "date_from date, sketch binary, since int"})
    rows = table(spark, folder, "feature_values").select("member_id", "obs_ts", "ingested_at")
    rows, mark = landed_since(rows, stored.mark)
    if mark is not None and mark != stored.mark:
        weeks = weekly_sketches(rows.select("member_id", period_start(F.col("obs_ts"), cal).alias("date_from")))
        stored.commit({"weeks": weeks.withColumns({"since": F.lit(0), PART: F.lit(0)})}, mark)
    return trailing_distinct(stored.rows("weeks"), calendar_frame(spark, cal), cal.step_days, (4, 13, 52))


def feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation of every pair of weekly activity features."""
    return pairwise_correlations(table(spark, folder, "activity_panel"), PANEL_FEATURES)


def stratified_member_sample(spark: SparkSession, folder: str, root: str | None = None, size: int = SAMPLE_SIZE) -> DataFrame:
    """Equally many members of each segment, with the weight that projects totals
    to all members, and how many rows of each table they have.

    The rows of the taken members are written as datasets of the same names under
    ``root``."""
    root = root or new_workspace(spark, "sample")
    members = table(spark, folder, "members")
    segments = members.select("member_id", F.lower(trim_blanks("segment")).alias("segment"), seeded_uniform(1, "member_id").alias("_u"))
    write_dataset(smallest_per_group(segments, "segment", ["_u", "member_id"], size).drop("_u"), root, "sample")
    found = read_dataset(spark, root, "sample")
    for name, key, count in (("members", "member_id", None), ("activity_panel", "id", "activity_rows"), ("score_panel", "id", "score_rows"), ("feature_values", "member_id", "value_rows")):
        taken = found.select(F.col("member_id").alias("_taken"))
        rows = table(spark, folder, name)
        write_dataset(rows.join(taken, rows[key] == F.col("_taken"), "left_semi"), root, name)
        if count:
            counts = read_dataset(spark, root, name).groupBy(F.col(key).alias("member_id")).agg(F.count("*").alias(count))
            found = found.join(counts, "member_id", "left").withColumn(count, F.coalesce(count, F.lit(0)))
    return found.select("member_id", "segment", "weight", "activity_rows", "score_rows", "value_rows")
