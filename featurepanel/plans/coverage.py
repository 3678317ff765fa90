"""Coverage jobs: how well score_panel (and raw observations) cover the
activity panel and the member base."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurepanel.functions.keys import feature_key, trim_blanks
from featurepanel.operators.coverage import (
    approx_coverage_audit,
    audit_pairs,
    calendar_grid_coverage,
    coverage_by_features,
    coverage_audit,
    coverage_detail,
    coverage_report,
    pair_counts,
)
from featurepanel.operators.coverage_history import coverage_reports, extend_history, history_tables
from featurepanel.operators.gaps import missing_runs
from featurepanel.operators.joins import attach
from featurepanel.operators.panel import synthetic_panel
from featurepanel.operators.workflow import audit_and_store
from featurepanel.plans._tables import SYNTHETIC_CALENDAR, calendar, table
from featurepanel.plans.quality import checked_observations
from featurepanel.sources.workspace import new_workspace

REPORT = ["entities", "entities_missing", "entities_present", "rows_missing", "rows_present"]


def _scores(spark: SparkSession, folder: str, feature: str, alias: str, keys=("id",)) -> DataFrame:
    return table(spark, folder, "score_panel").select(*keys, F.col(feature).alias(alias))


def _activity(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return table(spark, folder, "activity_panel").select(*(cols or ("id",)))


def coverage_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of score_panel's feat_1 (as f_1) over activity_panel, on id."""
    left = _activity(spark, folder, "id")
    right = _scores(spark, folder, "feat_1", "f_1")
    return coverage_audit(left, right, on="id", feature="f_1").select(*REPORT)


def audit_workflow(spark: SparkSession, folder: str, root: str | None = None, name: str = "coverage_report") -> DataFrame:
    """Audit score_panel's feat_0 (as f_0) over activity_panel on id, store
    the one-row report as a single Parquet file at ``<root>/data/<name>.parquet``,
    reload it and read it through a view.

    ``root`` is the storage root (a folder or bucket URI); by default a new
    workspace in the shared folder.
    """
    left = _activity(spark, folder, "id")
    right = _scores(spark, folder, "feat_0", "f_0")
    return audit_and_store(left, right, "id", "f_0", root or new_workspace(spark, "audit"), name)


def generated_panel_audit(spark: SparkSession, folder: str, root: str | None = None, name: str = "generated_panel_report") -> DataFrame:
    """Audit a generated panel of 200 entities over one with as many entities as
    there are members; the report is stored and read back as in ``audit_workflow``."""
    left = synthetic_panel(spark, table(spark, folder, "members").count(), 5, SYNTHETIC_CALENDAR)
    right = synthetic_panel(spark, 200, 2, SYNTHETIC_CALENDAR).select("id", F.col("feat_0").alias("f_0"), F.col("feat_1").alias("f_1"))
    return audit_and_store(left, right, "id", "f_0", root or new_workspace(spark, "generated_audit"), name)


def week_aligned_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of feat_0 matching on (id, date_from); entities are ids."""
    left = _activity(spark, folder, "id", "date_from")
    right = _scores(spark, folder, "feat_0", "f_0", keys=("id", "date_from"))
    return coverage_audit(left, right, on=["id", "date_from"], feature="f_0", entity="id").select(*REPORT)


def coverage_by_feature(spark: SparkSession, folder: str) -> DataFrame:
    """One coverage report per right-side feature (feat_0, feat_1), from a
    single scan and summary of each side."""
    left = _activity(spark, folder, "id")
    right = table(spark, folder, "score_panel").select("id", "feat_0", "feat_1")
    return coverage_by_features(left, right, "id", ["feat_0", "feat_1"]).select("feature", *REPORT)


def entity_coverage_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per-member breakdown of the feat_0 audit."""
    left = _activity(spark, folder, "id")
    right = _scores(spark, folder, "feat_0", "feat_0")
    return coverage_detail(left, right, on="id", feature="feat_0").select(
        "id", "left_rows", "rows_missing", "rows_present", "has_missing", "has_present"
    )


def weekly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel week: coverage of feat_0, joining on (id, date_from)."""
    left = _activity(spark, folder, "id", "date_from").where(F.col("date_from").isNotNull())
    right = _scores(spark, folder, "feat_0", "feat_0", keys=("id", "date_from"))
    rep = coverage_audit(left, right, on=["id", "date_from"], feature="feat_0", entity="id", by="date_from")
    return rep.select("date_from", "entities", "entities_present", "rows_missing", "rows_present")


def calendar_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How completely activity_panel fills the member x week grid."""
    cal = calendar(spark, folder)
    members = table(spark, folder, "members").select(F.col("member_id").alias("id"))
    right = _activity(spark, folder, "id", "date_from", "feat_0")
    return calendar_grid_coverage(members, right, cal, entity="id", feature="feat_0").select(*REPORT)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken run of weeks in which activity_panel lacks a member."""
    covered = _activity(spark, folder, "id", "date_from", "feat_0").where("feat_0 is not null")
    covered = covered.select(F.col("id").alias("member_id"), "date_from")
    return missing_runs(table(spark, folder, "members").select("member_id"), covered, calendar(spark, folder))


def incremental_coverage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The coverage of every registered feature after each day of landings.

    Another run on the same ``root`` reads only the days that are new and adds
    their reports to the stored ones."""
    tables = history_tables(spark, f"{root or new_workspace(spark, 'coverage')}/coverage_history")
    extend_history(tables, checked_observations(spark, folder), table(spark, folder, "members"), table(spark, folder, "feature_specs"))
    return coverage_reports(tables)


def feature_values_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the raw feature feat_3 in feature_values over all members."""
    members = table(spark, folder, "members").select("member_id")
    obs = table(spark, folder, "feature_values")
    right = obs.where(feature_key("feature") == F.lit("feat_3")).select("member_id", "value")
    return coverage_audit(members, right, on="member_id", feature="value").select(*REPORT)


def coverage_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The feat_0 audit split by the member's normalised segment.

    Pairs are counted per id first; the segment is attached to that per-id
    summary (one row per id), not to every panel row.
    """
    left = _activity(spark, folder, "id")
    right = _scores(spark, folder, "feat_0", "f_0")
    per_id = pair_counts(left, right, on="id", feature="f_0")
    segments = table(spark, folder, "members").select(
        F.col("member_id").alias("id"), F.lower(trim_blanks("segment")).alias("segment")
    )
    with_segment = attach(per_id, segments, on="id", how="left", broadcast=None)
    return coverage_report(with_segment, "id", by="segment").select("segment", *REPORT)


def approx_coverage_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """The feat_0 audit with sketch-estimated entity counts."""
    left = _activity(spark, folder, "id")
    right = _scores(spark, folder, "feat_0", "f_0")
    return approx_coverage_audit(left, right, on="id", feature="f_0").select(*REPORT)


def _member_score_pairs(spark: SparkSession, folder: str, feature: str) -> DataFrame:
    members = table(spark, folder, "members").select("member_id")
    scores = table(spark, folder, "score_panel").select(F.col("id").alias("member_id"), feature)
    return attach(members, scores.where(F.col("member_id").isNotNull()), on="member_id", how="left")


def null_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and score pair: is feat_1 missing / present (NaN is present)."""
    pairs = _member_score_pairs(spark, folder, "feat_1")
    f = F.col("feat_1")
    return pairs.select("member_id", f.isNull().alias("missing"), f.isNotNull().alias("present"))


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and score pair: the id when feat_1 is missing, and a 0/1 flag."""
    pairs = _member_score_pairs(spark, folder, "feat_1")
    f = F.col("feat_1")
    return pairs.select(
        "member_id",
        F.when(f.isNull(), F.col("member_id")).alias("missing_id"),
        F.when(f.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("missing_flag"),
    )


def broadcast_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Attach score_panel's feat_0 (as f_0) to every activity row by id."""
    left = _activity(spark, folder, "id", "date_from")
    right = _scores(spark, folder, "feat_0", "f_0")
    return attach(left, right, on="id", how="left", broadcast=True).select("id", "date_from", "f_0")


def count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null members in feature_values."""
    obs = table(spark, folder, "feature_values").select("member_id")
    return obs.agg(F.count_distinct("member_id").alias("entities"))


def conditional_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Members with at least one missing / present observation value."""
    members = table(spark, folder, "members").select("member_id")
    obs = table(spark, folder, "feature_values").select("member_id", "value")
    rep = coverage_audit(members, obs, on="member_id", feature="value")
    return rep.select("entities_missing", "entities_present")


def conditional_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Member and score pairs with a missing / present feat_0."""
    members = table(spark, folder, "members").select("member_id")
    scores = table(spark, folder, "score_panel").select(F.col("id").alias("member_id"), "feat_0")
    rep = coverage_audit(members, scores, on="member_id", feature="feat_0")
    return rep.select("rows_missing", "rows_present")


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """score_panel's key with feat_0, feat_1 renamed f_0, f_1."""
    scores = table(spark, folder, "score_panel")
    return scores.select("id", F.col("feat_0").alias("f_0"), F.col("feat_1").alias("f_1"))


def direct_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The feat_0 audit computed on the materialised join, as a check of the
    summary-based audit (quadratic in repeated keys; use on small tables)."""
    pairs = attach(_activity(spark, folder, "id"), _scores(spark, folder, "feat_0", "f_0"), on="id")
    return audit_pairs(pairs, "id", "f_0")

