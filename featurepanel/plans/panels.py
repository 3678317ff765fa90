"""Panel jobs: calendars, panel keys, synthetic panels and features, and
the column-level building blocks they are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.dates import iso_week, utc_date
from featurepanel.functions.hashing import seeded_uniform
from featurepanel.operators.calendar import expand_calendar, parse_calendars, with_panel_key
from featurepanel.operators.features import spec_features, with_features
from featurepanel.operators.panel import synthetic_panel as build_synthetic_panel
from featurepanel.operators.windows import with_row_number
from featurepanel.plans._tables import LEGACY_CALENDAR, PANEL_CALENDAR, SYNTHETIC_CALENDAR, calendar, table
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.tables import entity_range as build_entity_range
from featurepanel.sources.workspace import new_workspace


def synthetic_panel(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible panel for ids 0..n-1 (n = members) over the legacy
    1984-1986 weekly calendar, with five hashed features."""
    n = table(spark, folder, "members").count()
    return build_synthetic_panel(spark, n, 5, SYNTHETIC_CALENDAR)


def member_panel(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every member over the panel calendar with panel key, index and three
    hashed features, stored as a Parquet dataset and read back."""
    cal = calendar(spark, folder, PANEL_CALENDAR)  # raises on invalid bounds
    members = table(spark, folder, "members").select("member_id")
    panel = expand_calendar(members, cal, year_col="year", week_col="weekofyear", index_col="idx")
    panel = panel.withColumn("gid", F.col("member_id").cast("string"))
    panel = with_features(panel, 3, keys=["member_id", "date_from"])
    cols = ["member_id", "gid", "date_from", "year", "weekofyear", "idx", "feat_0", "feat_1", "feat_2"]
    root = root or new_workspace(spark, "member_panel")
    write_dataset(panel.select(*cols), root, "member_panel")
    return read_dataset(spark, root, "member_panel")


def calendar_expand(spark: SparkSession, folder: str) -> DataFrame:
    """Every member row repeated for each date of the legacy calendar."""
    cal = calendar(spark, folder, LEGACY_CALENDAR)
    members = table(spark, folder, "members").select("member_id", "gid")
    return expand_calendar(members, cal, week_col="weekofyear")


def panel_key(spark: SparkSession, folder: str) -> DataFrame:
    """(gid, ISO week-year, ISO week) for every activity_panel row."""
    panel = table(spark, folder, "activity_panel").select("id", "date_from")
    return with_panel_key(panel, "id", "date_from")


def feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Three hashed features per member, keyed by member_id."""
    members = table(spark, folder, "members").select("member_id")
    return with_features(members, 3, keys=["member_id"])


def spec_driven_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed values for every member and every active registered feature."""
    members = table(spark, folder, "members").select("member_id")
    specs = table(spark, folder, "feature_specs")
    return spec_features(members, specs, key="member_id")


def seeded_uniform_job(spark: SparkSession, folder: str) -> DataFrame:
    """U(1, member_id) per member."""
    members = table(spark, folder, "members").select("member_id")
    return members.select("member_id", seeded_uniform(1, "member_id").alias("u"))


def entity_range(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids 0..n-1 and their text, n = number of members."""
    n = table(spark, folder, "members").count()
    return build_entity_range(spark, n)


def entity_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's observations numbered by ISO week, then time, id and
    ingestion time.  Uses the skew-safe numbering: one member may hold a
    large share of all observations."""
    obs = table(spark, folder, "feature_values").select("obs_id", "member_id", "obs_ts", "ingested_at")
    obs = obs.withColumn("_week", iso_week(utc_date("obs_ts")))
    numbered = with_row_number(
        obs, ["member_id"], ["_week", "obs_ts", "obs_id", "ingested_at"], name="idx", skew_safe=True
    )
    return numbered.select("obs_id", "member_id", "ingested_at", "idx")


def iso_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """ISO week of each observation's UTC date."""
    obs = table(spark, folder, "feature_values").select("obs_id", "ingested_at", "obs_ts")
    return obs.select("obs_id", "ingested_at", iso_week(utc_date("obs_ts")).alias("weekofyear"))


def cast_key(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical decimal text of each member id, and whether the stored gid equals it."""
    members = table(spark, folder, "members").select("member_id", "gid")
    text = F.col("member_id").cast("string")
    return members.select(
        "member_id",
        text.alias("gid_text"),
        F.coalesce(F.col("gid") == text, F.lit(False)).alias("gid_ok"),
    )


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """activity_panel with feat_3 in cents (in place) and the next panel week."""
    panel = table(spark, folder, "activity_panel")
    return panel.withColumns(
        {"feat_3": F.col("feat_3") * F.lit(100), "next_week": F.date_add("date_from", 7)}
    )


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calendar bounds parsed to dates (bad text gives NULL)."""
    cals = parse_calendars(table(spark, folder, "calendars"))
    return cals.select("cal_name", "start_date", "end_date")


def date_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar's dates, their count and the last one (NULL if invalid)."""
    cals = parse_calendars(table(spark, folder, "calendars"))
    return cals.select("cal_name", "dates", "n_dates", "last_date")


def explode_array(spark: SparkSession, folder: str) -> DataFrame:
    """One row per date of each valid calendar."""
    cals = parse_calendars(table(spark, folder, "calendars"))
    return cals.select("cal_name", F.explode("dates").alias("date_from"))


def calendar_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each calendar definition's first problem, or ok."""
    cals = parse_calendars(table(spark, folder, "calendars"))
    return cals.select("cal_name", "reason", "valid")
