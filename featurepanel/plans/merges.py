"""Incremental jobs: the observation table and the weekly panel kept current
batch by batch, readable as they stood after each one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.dates import utc_date
from featurepanel.operators.ingest import latest_versions
from featurepanel.operators.panel_versions import add_observations, panel_tables, read_panel
from featurepanel.operators.versions import PART, VersionedTables
from featurepanel.plans._tables import PANEL_FEATURES, calendar, table
from featurepanel.plans.quality import OBSERVATION_SCHEMA, checked_observations
from featurepanel.sources.workspace import new_workspace

# The month whose panel is kept for reports.
REPORT_MONTH = dt.date(2022, 12, 1)
# Folders of the observation table above which it is put into one again.
MOST_FOLDERS = 24


def landing_day(ingested_at: str = "ingested_at") -> Column:
    """The daily batch of a row: days since 1970-01-01 (UTC) of its landing."""
    return F.unix_date(utc_date(ingested_at))


def month_number(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day)


def landed_since(rows: DataFrame, mark: str | None) -> tuple[DataFrame, str | None]:
    """Rows that landed at or after ``mark``, and the mark to record with them.

    Marks are landing times.  That of the mark is included, as more rows can
    land at the same instant."""
    if mark is not None:
        rows = rows.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(int(mark)).cast("long")))
    last = rows.agg(F.max(F.unix_micros("ingested_at"))).head()[0]
    return rows, mark if last is None else str(last)


def observation_table(spark: SparkSession, path: str) -> VersionedTables:
    """A stored table of raw observations with all their versions."""
    return VersionedTables(spark, path, {"observations": f"{OBSERVATION_SCHEMA}, since int"})


def merge_observations(merged: VersionedTables, batch: DataFrame, since: Column, mark: str) -> None:
    """Add a batch: of each observation its latest row for each version."""
    latest = F.max_by(F.struct(*[c for c in batch.columns if c != "obs_id"]), "ingested_at").alias("_row")
    rows = batch.withColumn("_since", since).repartition("obs_id").groupBy("obs_id", F.col("_since").alias("since")).agg(latest)
    merged.commit({"observations": rows.select("obs_id", "since", "_row.*", F.lit(0).alias(PART))}, mark)
    if merged.folders("observations") > MOST_FOLDERS:
        merged.compact("observations", ["obs_id"])


def merged_observations(merged: VersionedTables, until: int | None = None) -> DataFrame:
    """The latest row of each observation, as of now or of a version."""
    rows = merged.rows("observations")
    if until is not None:
        rows = rows.where(F.col("since") <= until)
    return latest_versions(rows, columns=[field.split()[0] for field in OBSERVATION_SCHEMA.split(", ")])


def feature_values_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert feature_values by obs_id in daily batches; a stored row is replaced
    only by a later ``ingested_at``.

    Another run on the same ``root`` takes in what has landed since.  All days
    that are new to it are committed together, each as a version of its own."""
    merged = observation_table(spark, f"{root or new_workspace(spark, 'merge')}/feature_values_merged")
    before = merged.mark
    batch, mark = landed_since(spark.read.schema(OBSERVATION_SCHEMA).parquet(f"{folder.rstrip('/')}/feature_values.parquet"), before)
    if before is not None:
        again = landed_since(merged.rows("observations"), before)[0].select("obs_id", "ingested_at")
        batch = batch.join(again, ["obs_id", "ingested_at"], "left_anti")
    if mark is not None:
        merge_observations(merged, batch, landing_day(), mark)
    return merged_observations(merged)


def weekly_panel_upsert(spark: SparkSession, folder: str, root: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Keep the stored weekly feature panel current as observations land, in
    daily batches.

    Only the member-weeks that a day's rows change are stored, as a version for
    that day.  With ``until``, the panel is returned as it stood after that day."""
    return _panel_by(spark, folder, root or new_workspace(spark, "weekly_upsert"), landing_day(), until and (until - dt.date(1970, 1, 1)).days)


def panel_snapshots(spark: SparkSession, folder: str, root: str | None = None, month: dt.date = REPORT_MONTH) -> DataFrame:
    """The weekly feature panel as it stood at the end of ``month``, from a panel
    that keeps a version for each month in which observations landed.  Later
    corrections do not show, and what they replaced is still there."""
    versions = month_number(utc_date("ingested_at"))
    return _panel_by(spark, folder, root or new_workspace(spark, "panel_snapshots"), versions, month.year * 12 + month.month)


def _panel_by(spark: SparkSession, folder: str, root: str, since: Column, until: int | None) -> DataFrame:
    cal = calendar(spark, folder)
    tables = panel_tables(spark, f"{root}/weekly_feature_panel", PANEL_FEATURES)
    good = checked_observations(spark, folder).where("reason is null")
    batch, mark = landed_since(good, tables.mark)
    if mark is not None:
        add_observations(tables, batch.withColumn("since", since), cal, PANEL_FEATURES, mark)
    return read_panel(tables, table(spark, folder, "members").select("member_id"), cal, PANEL_FEATURES, until)
