"""Storage and SQL jobs: named datasets in workspaces and buckets, save
modes, views, SQL-defined tables, driver-side lookups and bounded
collection."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from featurepanel.operators.joins import attach
from featurepanel.plans._tables import table
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.tables import (
    empty_table,
    local_table as make_local_table,
    preview,
    query,
    register_view,
    to_pandas,
)
from featurepanel.sources.workspace import new_workspace

# Segment tiers, a driver-side lookup: (segment, tier).
SEGMENT_TIERS = [("consumer", "bronze"), ("smb", "silver"), ("enterprise", "gold")]

# The declared schema of an always-empty side table.
EMPTY_SIDE_SCHEMA = "id string, name int, attr_one double, attr_two double"


def _as_uri(root: str) -> str:
    """A bucket-style URI for a root: kept as is when it has a scheme
    (``gs://b``, ``file:/x``), else a ``file://`` URI of the absolute path."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", root):
        return root
    return f"file://{root}"


def parquet_scan(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """members stored at <workspace>/data/members.parquet, read back by name."""
    workspace = workspace or new_workspace(spark, "scan")
    write_dataset(table(spark, folder, "members"), workspace, "members")
    return read_dataset(spark, workspace, "members")


def object_store_scan(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """score_panel stored under a root URI and read back from that URI."""
    root = _as_uri(root or new_workspace(spark, "bucket"))
    write_dataset(table(spark, folder, "score_panel"), root, "score_panel")
    return read_dataset(spark, root, "score_panel")


def parquet_sink(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """activity_panel written as one part file (overwrite), then reloaded."""
    workspace = workspace or new_workspace(spark, "sink")
    write_dataset(table(spark, folder, "activity_panel"), workspace, "activity_panel",
                  mode="overwrite", single_file=True)
    return read_dataset(spark, workspace, "activity_panel")


def object_store_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """feature_values written under a root URI (overwrite), then reloaded."""
    root = _as_uri(root or new_workspace(spark, "bucket"))
    write_dataset(table(spark, folder, "feature_values"), root, "feature_values", mode="overwrite")
    return read_dataset(spark, root, "feature_values")


def save_modes(spark: SparkSession, folder: str, workspace: str | None = None) -> DataFrame:
    """member_id written with overwrite, overwrite, append, ignore; then a
    write with mode error must fail.  Returns the reloaded dataset, which
    holds every member_id twice."""
    workspace = workspace or new_workspace(spark, "modes")
    ids = table(spark, folder, "members").select("member_id")
    for mode in ("overwrite", "overwrite", "append", "ignore"):
        write_dataset(ids, workspace, "member_ids", mode=mode)
    try:
        write_dataset(ids, workspace, "member_ids", mode="error")
    except AnalysisException:
        pass
    else:
        raise RuntimeError("mode 'error' wrote over an existing dataset")
    return read_dataset(spark, workspace, "member_ids")


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per week of activity_panel, through a view."""
    register_view(table(spark, folder, "activity_panel"), "panel")
    return spark.sql(
        "SELECT date_from, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM panel GROUP BY date_from"
    )


def sql_source(spark: SparkSession, folder: str) -> DataFrame:
    """Active members and their segment, defined by SQL text."""
    return query(
        spark,
        "SELECT member_id, segment FROM members WHERE status = 'active'",
        {"members": table(spark, folder, "members")},
    )


SOURCE_COUNTS_SQL = "SELECT source, count(*) AS n FROM feature_values GROUP BY source"


def sql_to_pandas(spark: SparkSession, folder: str, max_rows: int = 1000):
    """Rows per source of feature_values, computed on the cluster and
    returned as a driver-side pandas frame (refused above ``max_rows``)."""
    register_view(table(spark, folder, "feature_values"), "feature_values")
    return to_pandas(spark.sql(SOURCE_COUNTS_SQL), max_rows)


def sql_to_pandas_table(spark: SparkSession, folder: str) -> DataFrame:
    """``sql_to_pandas`` as a Spark table again (for callers that need one)."""
    pdf = sql_to_pandas(spark, folder)
    return spark.createDataFrame(pdf, schema="source string, n bigint")


def local_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every member with its segment's tier from a driver-side lookup
    (exact match: case and blanks matter)."""
    tiers = make_local_table(spark, SEGMENT_TIERS, "segment string, tier string")
    members = table(spark, folder, "members").select("member_id", "segment")
    return attach(members, tiers, on="segment", how="left").select("member_id", "segment", "tier")


def empty_typed_table(spark: SparkSession, folder: str) -> DataFrame:
    """members left-joined to a zero-row table with a declared schema."""
    empty = empty_table(spark, EMPTY_SIDE_SCHEMA)
    members = table(spark, folder, "members").select("member_id", "gid")
    joined = members.join(F.broadcast(empty), members["gid"] == empty["id"], "left")
    return joined.select("member_id", "name", "attr_one", "attr_two")


def limit_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five members by member_id."""
    members = table(spark, folder, "members").select("member_id", "gid")
    return preview(members, 5, order=["member_id"])

