"""Jobs on features over time: scores with the features known when they were
made, smoothed weekly panels, and drift of incoming values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.operators.gaps import interpolated
from featurepanel.operators.history import known_features, monthly_drift, trailing_means
from featurepanel.operators.ingest import calendar_span, clean_observations
from featurepanel.operators.weekly import weekly_feature_panel, weekly_means
from featurepanel.plans._tables import PANEL_FEATURES, calendar, table
from featurepanel.plans.quality import checked_observations
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.workspace import new_workspace

BASELINE_YEAR = 2021


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every score with the member's feature values as they were known when its
    week began, to explain or back-test scores without hindsight."""
    scores = table(spark, folder, "score_panel").select("id", "date_from", F.col("feat_0").alias("f_0"), F.col("feat_1").alias("f_1"))
    good = checked_observations(spark, folder).where("reason is null")
    return scores.join(known_features(scores, good, PANEL_FEATURES), ["id", "date_from"], "left")


def trailing_feature_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The weekly feature panel smoothed over 13 weeks, with the number of weeks
    each average rests on; stored and read back."""
    clean = clean_observations(checked_observations(spark, folder))
    members = table(spark, folder, "members").select("member_id")
    panel = weekly_feature_panel(clean, members, calendar(spark, folder), PANEL_FEATURES, to_sort=True)
    root = root or new_workspace(spark, "trailing_panel")
    write_dataset(trailing_means(panel, PANEL_FEATURES, 13), root, "trailing_feature_panel")
    return read_dataset(spark, root, "trailing_feature_panel")


def interpolated_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The weekly feature panel with the holes between observed weeks filled by
    straight lines, and the length of each hole; stored and read back."""
    cal = calendar(spark, folder)
    means = weekly_means(clean_observations(checked_observations(spark, folder)), cal, PANEL_FEATURES)
    panel = interpolated(means, table(spark, folder, "members").select("member_id"), cal, PANEL_FEATURES)
    root = root or new_workspace(spark, "interpolated_panel")
    write_dataset(panel, root, "interpolated_panel")
    return read_dataset(spark, root, "interpolated_panel")


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature's values of each month have moved from those of the
    baseline year, and how many are missing."""
    last = calendar_span(calendar(spark, folder))[1] - dt.timedelta(days=1)
    months = [dt.date(y, m, 1) for y in range(BASELINE_YEAR + 1, last.year + 1) for m in range(1, 13) if dt.date(y, m, 1) <= last]
    drift = monthly_drift(clean_observations(checked_observations(spark, folder)), months, BASELINE_YEAR)
    return drift.select(F.col("feature_key").alias("feature"), "month", "n_rows", "missing_share", "distance")
