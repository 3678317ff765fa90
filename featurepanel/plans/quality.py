"""Data-quality and ingestion jobs: duplicate panel keys, off-grid dates,
orphan scores, key enforcement, observation validation and the weekly
panel built from clean observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.keys import feature_key
from featurepanel.operators.ingest import (
    calendar_span,
    clean_observations,
    check_observations,
    quarantined,
)
from featurepanel.operators.joins import maybe_broadcast
from featurepanel.operators.quality import dedupe_on_key, key_violations, off_grid_rows, orphans
from featurepanel.operators.weekly import weekly_feature_panel as build_weekly_panel
from featurepanel.plans._tables import PANEL_FEATURES, calendar, table
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.workspace import new_workspace

# Declared schema of raw observations; files are read with it, never inferred.
OBSERVATION_SCHEMA = (
    "obs_id bigint, member_id bigint, feature string, obs_ts timestamp, value double, "
    "source string, ingested_at timestamp, note string"
)


def panel_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """(id, date_from) groups of activity_panel with more than one row."""
    return key_violations(table(spark, folder, "activity_panel"), ["id", "date_from"]).select(
        "id", "date_from", "n_rows", "n_versions"
    )


def off_calendar_rows(spark: SparkSession, folder: str) -> DataFrame:
    """activity_panel rows whose date is not a panel week."""
    cal = calendar(spark, folder)
    panel = table(spark, folder, "activity_panel").select("id", "date_from")
    return off_grid_rows(panel, cal).select("id", "date_from", "days_off")


def orphan_scores(spark: SparkSession, folder: str) -> DataFrame:
    """score_panel rows whose id belongs to no member."""
    scores = table(spark, folder, "score_panel")
    members = table(spark, folder, "members")
    return orphans(scores, members, "id", "member_id").select("id", "date_from", "feat_0", "feat_1")


def panel_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """activity_panel with exactly one row per member and ISO week; a row one
    day off the calendar competes with the regular row of its week."""
    panel = table(spark, folder, "activity_panel")
    keyed = panel.withColumn("_week", F.date_trunc("week", "date_from").cast("date"))
    return dedupe_on_key(keyed, ["id", "_week"]).select(panel.columns)


def checked_observations(spark: SparkSession, folder: str) -> DataFrame:
    """feature_values with feature_key and the reason a row is bad, if it is."""
    cal = calendar(spark, folder)
    specs = table(spark, folder, "feature_specs")
    obs = spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{folder.rstrip('/')}/feature_values.parquet")
    return check_observations(obs, specs, calendar_span(cal))


def feature_values_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Quarantine bad observations with a reason, keep the latest version of
    each good one, write both tables and return the clean one."""
    checked = checked_observations(spark, folder)
    root = root or new_workspace(spark, "ingest")
    write_dataset(quarantined(checked), root, "feature_values_quarantine")
    write_dataset(clean_observations(checked), root, "feature_values_clean")
    return read_dataset(spark, root, "feature_values_clean")


def weekly_feature_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Clean observations as the wide weekly panel: every member x panel
    week with the mean of each feature; stored and read back."""
    cal = calendar(spark, folder)
    clean = clean_observations(checked_observations(spark, folder))
    members = table(spark, folder, "members").select("member_id")
    panel = build_weekly_panel(clean, members, cal, PANEL_FEATURES)
    root = root or new_workspace(spark, "weekly_panel")
    write_dataset(panel, root, "weekly_feature_panel")
    return read_dataset(spark, root, "weekly_feature_panel")


def approx_members_per_feature(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct members with a usable value, per registered feature.

    HLL sketches per feature merge across partitions, so the hot member or a
    billion members never gather in one task.
    """
    obs = table(spark, folder, "feature_values").select("member_id", "feature", "value")
    v = F.col("value")
    usable = obs.where(F.col("member_id").isNotNull() & v.isNotNull() & ~F.isnan(v))
    per_feature = usable.groupBy(feature_key("feature").alias("feature")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("member_id", lg_config_k)).alias("_est")
    )
    specs = maybe_broadcast(table(spark, folder, "feature_specs").select("feature"))
    return specs.join(per_feature, "feature", "left").select(
        "feature", F.coalesce(F.col("_est"), F.lit(0)).cast("bigint").alias("members_est")
    )


def feature_lateness(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """How late each registered feature's observations land: rows, share
    landing more than 7 days after measurement, and the median, 95th
    percentile and maximum lag in hours (valid observations only).

    Quantiles are approximate (Greenwald-Khanna summaries merged across
    partitions, relative rank error 1/accuracy), so a hot feature never
    gathers its values in one task.  The figures size streaming watermarks.
    """
    checked = checked_observations(spark, folder).where(F.col("reason").isNull())
    lag_h = (F.unix_micros("ingested_at") - F.unix_micros("obs_ts")) / F.lit(3_600_000_000)
    per_feature = checked.select("feature_key", lag_h.alias("lag_h")).groupBy("feature_key").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.avg((F.col("lag_h") > 7 * 24).cast("double")).alias("share_late_7d"),
        F.percentile_approx("lag_h", 0.5, accuracy).alias("lag_p50_h"),
        F.percentile_approx("lag_h", 0.95, accuracy).alias("lag_p95_h"),
        F.max("lag_h").alias("lag_max_h"),
    )
    specs = maybe_broadcast(table(spark, folder, "feature_specs").select(F.col("feature").alias("feature_key")))
    out = specs.join(per_feature, "feature_key", "left")
    return out.select(
        F.col("feature_key").alias("feature"),
        F.coalesce("n_obs", F.lit(0)).alias("n_obs"),
        "share_late_7d",
        "lag_p50_h",
        "lag_p95_h",
        "lag_max_h",
    )
