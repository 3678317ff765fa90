"""Streaming jobs over the feature_values and members files.

Each job reads the table's files from ``folder`` as a file stream, runs
until the backlog is consumed, then runs again on the same checkpoint -- a
stop and restart -- which must take in nothing twice.  The result returned
is the job's output as stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.dates import iso_week, iso_year, utc_date
from featurepanel.functions.keys import feature_key
from featurepanel.operators.calendar import expand_calendar
from featurepanel.operators.features import with_features
from featurepanel.operators.ingest import CLEAN_COLUMNS, calendar_span, check_observations
from featurepanel.operators.panel_versions import add_observations, panel_tables, read_panel
from featurepanel.operators.versions import VersionedTables
from featurepanel.plans._tables import PANEL_FEATURES, calendar, table
from featurepanel.plans.merges import merge_observations, merged_observations, observation_table
from featurepanel.plans.quality import OBSERVATION_SCHEMA
from featurepanel.sources import files
from featurepanel.sources.workspace import new_workspace
from featurepanel.streaming.files import (
    append_files,
    epoch_folders,
    file_stream,
    latest_per_key,
    read_epochs,
    run_available,
    run_microbatch,
    write_epoch,
)

MEMBER_SCHEMA = "member_id bigint, gid string, segment string, country string, signup_ts timestamp, status string"

# How many times each job is started on its checkpoint: a first run and a restart.
RUNS = 2


def table_stream(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Files of table ``name`` as a stream: the folder ``<folder>/<name>.parquet``
    when the table is stored as a folder of part files (new parts are picked
    up as they land), else the single file of that name in ``folder``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if files.is_dir(spark, path):
        return file_stream(spark, path, schema)
    return file_stream(spark, folder, schema, glob=f"{name}.parquet")


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "feature_values", OBSERVATION_SCHEMA)


def _run_twice(start) -> None:
    for _ in range(RUNS):
        run_available(start())


def observation_keys(obs: DataFrame) -> DataFrame:
    """Per observation: normalised feature name and the UTC date's ISO keys."""
    d = utc_date("obs_ts")
    return obs.select(
        "obs_id",
        "member_id",
        feature_key("feature").alias("feature_key"),
        d.alias("obs_date"),
        iso_year(d).alias("year"),
        iso_week(d).alias("weekofyear"),
        "value",
    )


def stream_microbatch(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """feature_values with panel keys per row, appended to a Parquet folder."""
    root = root or new_workspace(spark, "stream_keys")
    out, ckpt = f"{root}/output", f"{root}/checkpoint"
    _run_twice(lambda: run_microbatch(_observations(spark, folder), observation_keys, out, ckpt))
    return spark.read.parquet(out)


def stream_dedupe(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each (obs_id, ingested_at) written once, however late a copy arrives.

    The seen identities are kept in streaming state (in the checkpoint), so
    a copy arriving after a restart is still recognised.
    """
    root = root or new_workspace(spark, "stream_dedupe")
    out, ckpt = f"{root}/output", f"{root}/checkpoint"
    _run_twice(
        lambda: append_files(_observations(spark, folder).dropDuplicates(["obs_id", "ingested_at"]), out, ckpt)
    )
    return spark.read.parquet(out)


def stream_ingest_quarantine(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows checked one by one: good rows to ``clean``, bad rows with their
    reason to ``quarantine``.  Returns the clean output."""
    cal = calendar(spark, folder)
    specs = table(spark, folder, "feature_specs")
    span = calendar_span(cal)
    root = root or new_workspace(spark, "stream_ingest")
    clean, bad, ckpt = f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoint"

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = check_observations(batch, specs, span).persist()
        try:
            write_epoch(checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS), clean, batch_id)
            write_epoch(checked.where(F.col("reason").isNotNull()), bad, batch_id)
        finally:
            checked.unpersist()

    _run_twice(lambda: epoch_folders(_observations(spark, folder), ckpt, write))
    return read_epochs(spark, clean).drop("epoch")


def stream_coverage_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running per-member row counts, missing and present values.

    A streaming aggregation in update mode: each micro-batch writes only
    the members it changed, and the current counts are the latest written
    row per member.
    """
    root = root or new_workspace(spark, "stream_counts")
    out, ckpt = f"{root}/output", f"{root}/checkpoint"
    obs = _observations(spark, folder).where(F.col("member_id").isNotNull())
    v = F.col("value")
    counts = obs.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("n_missing"),
        F.count(v).alias("n_present"),
    )
    _run_twice(lambda: epoch_folders(counts, ckpt, lambda df, i: write_epoch(df, out, i), output_mode="update"))
    return latest_per_key(read_epochs(spark, out), ["member_id"]).select(
        "member_id", "n_rows", "n_missing", "n_present"
    )


def stream_calendar_expand(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Arriving members expanded over the panel calendar with hashed features."""
    cal = calendar(spark, folder)
    root = root or new_workspace(spark, "stream_panel")
    out, ckpt = f"{root}/output", f"{root}/checkpoint"

    def panel() -> DataFrame:
        members = table_stream(spark, folder, "members", MEMBER_SCHEMA).select("member_id")
        rows = expand_calendar(members, cal, year_col="year", week_col="weekofyear")
        rows = rows.withColumn("gid", F.col("member_id").cast("string"))
        rows = with_features(rows, 3, keys=["member_id", "date_from"])
        return rows.select("member_id", "gid", "date_from", "year", "weekofyear", "feat_0", "feat_1", "feat_2")

    _run_twice(lambda: append_files(panel(), out, ckpt))
    return spark.read.parquet(out)


def _once(tables: VersionedTables, take_in: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Skips micro-batches that ``tables`` have committed already, which Spark
    repeats if the job stopped before its own checkpoint was written."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if tables.mark is None or int(tables.mark) < batch_id:
            take_in(batch, batch_id)

    return write


def stream_feature_values_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Streaming upsert by obs_id: each micro-batch adds its rows to a stored
    table, of which the version with the latest ingested_at counts."""
    root = root or new_workspace(spark, "stream_merge")
    merged = observation_table(spark, f"{root}/table")
    write = _once(merged, lambda df, i: merge_observations(merged, df, F.lit(i), str(i)))
    _run_twice(lambda: epoch_folders(_observations(spark, folder), f"{root}/checkpoint", write))
    return merged_observations(merged)


def stream_weekly_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The weekly feature panel, kept current while files of observations arrive.

    Files can come in any order.  A micro-batch changes only the member-weeks of
    its rows and those that a correction moves an observation away from."""
    cal = calendar(spark, folder)
    specs = table(spark, folder, "feature_specs")
    root = root or new_workspace(spark, "stream_weekly_panel")
    tables = panel_tables(spark, f"{root}/panel", PANEL_FEATURES)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        good = check_observations(batch, specs, calendar_span(cal)).where("reason is null")
        add_observations(tables, good.withColumn("since", F.lit(batch_id)), cal, PANEL_FEATURES, str(batch_id))

    _run_twice(lambda: epoch_folders(_observations(spark, folder), f"{root}/checkpoint", _once(tables, take_in)))
    return read_panel(tables, table(spark, folder, "members").select("member_id"), cal, PANEL_FEATURES)


def stream_weekly_counts_late(
    spark: SparkSession, folder: str, root: str | None = None, lateness: str = "14 days"
) -> DataFrame:
    """Observations per feature and event-time week (Thursday to Wednesday,
    UTC), with a watermark on obs_ts: rows more than ``lateness`` behind the
    latest event time seen are dropped.  Weeks that are still open are written
    too and replaced as their counts grow.  Rows outside the panel span are left
    out first, so junk far-future times cannot push the watermark ahead."""
    cal = calendar(spark, folder)
    specs = table(spark, folder, "feature_specs")
    span = calendar_span(cal)
    root = root or new_workspace(spark, "stream_weekly")
    out, ckpt = f"{root}/output", f"{root}/checkpoint"

    def counts() -> DataFrame:
        checked = check_observations(_observations(spark, folder), specs, span)
        valid = checked.where(F.col("reason").isNull())
        # 7-day windows from the epoch start on Thursdays, like the panel weeks.
        weekly = (
            valid.withWatermark("obs_ts", lateness)
            .groupBy(F.window("obs_ts", "7 days"), F.col("feature_key"))
            .agg(F.count(F.lit(1)).alias("n_obs"))
        )
        return weekly.select(
            utc_date(F.col("window.start")).alias("week_start"), "feature_key", "n_obs"
        )

    _run_twice(lambda: epoch_folders(counts(), ckpt, lambda df, i: write_epoch(df, out, i), output_mode="update"))
    return latest_per_key(read_epochs(spark, out), ["week_start", "feature_key"]).select("week_start", "feature_key", "n_obs")
