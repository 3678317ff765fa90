"""The weekly panel as it stood after each batch of observations.

Three tables change together (see ``operators.versions``):

* ``observations``: every version of every observation, by month;
* ``places``: which weeks an observation has ever been in, by the hash of its id;
* ``panel``: the means of a member's week, from each version in which they changed.

A batch is looked up in ``places``, then only the months it touches are read, and
only the member-weeks it changes are written.  Where a correction moves an
observation to another week, a marker in the old week says that it has left, so
that each week can be computed from its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurepanel.operators.calendar import Calendar
from featurepanel.operators.versions import PART, VersionedTables
from featurepanel.operators.weekly import fill_weeks, period_start
from featurepanel.sources.workspace import reliable_checkpoint

# Hash buckets of ``places``, and weeks in one part of ``observations``.
BUCKETS = 16
WEEKS = 4
# Folders of a table above which it is put into one again.
MOST_FOLDERS = 24

PANEL_KEY = ["member_id", "date_from"]
VERSION_KEY = ["obs_id", "date_from", "ingested_at", "here"]


def panel_tables(spark: SparkSession, path: str, features: Sequence[str]) -> VersionedTables:
    """The three tables, stored under ``path``."""
    return VersionedTables(
        spark,
        path,
        {
            "observations": "obs_id bigint, date_from date, member_id bigint, feature_key string, value double, ingested_at timestamp, here boolean, since int",
            "places": "obs_id bigint, date_from date, ingested_at timestamp, since int",
            "panel": ", ".join(["member_id bigint, date_from date", *[f"{f} double" for f in features], "since int"]),
        },
    )


def _bucket(obs_id: str) -> Column:
    return F.pmod(F.xxhash64(obs_id), F.lit(BUCKETS)).cast("int")


def _month(date_from: str) -> Column:
    """The part of ``observations`` that holds a date."""
    return F.floor(F.unix_date(date_from) / (7 * WEEKS)).cast("int")


def _numbers(df: DataFrame, column: str) -> list[int]:
    """The distinct parts that a batch touches: few, as they are buckets or months."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _with_markers(new: DataFrame, known: DataFrame) -> DataFrame:
    """New versions, and for observations that have been in several weeks a
    marker of each version in all of their other weeks."""
    places = known.select(*VERSION_KEY[:3], "since").withColumn("_stored", F.lit(True))
    versions = new.withColumn("_stored", F.lit(False)).unionByName(places, allowMissingColumns=True)
    weeks = F.collect_set("date_from").over(Window.partitionBy("obs_id"))
    # Rows without an id are not versions of one observation.
    versions = versions.withColumn("_weeks", F.when(F.col("obs_id").isNull(), F.array("date_from")).otherwise(weeks))
    placed = versions.withColumn("_week", F.explode("_weeks")).withColumn("here", F.col("_week") == F.col("date_from"))
    content = [F.when(F.col("here"), F.col(c)).alias(c) for c in new.columns if c not in (*VERSION_KEY, "since")]
    return placed.where("not (here and _stored)").select("obs_id", F.col("_week").alias("date_from"), "ingested_at", "since", "here", *content)


def _changes(versions: DataFrame, first: int, features: Sequence[str]) -> DataFrame:
    """The means of each member-week that changes in version ``first`` or later,
    from each such version on.  ``versions`` holds all rows of these weeks."""
    later = Window.partitionBy("obs_id", "date_from").orderBy("ingested_at").rowsBetween(1, Window.unboundedFollowing)
    spans = versions.withColumn("until", F.coalesce(F.min("since").over(later), F.lit(2**31 - 1))).where("here")
    # Means change only where a row with a value begins or ceases to count.
    usable = spans.where(F.col("feature_key").isin(list(features)) & F.col("value").isNotNull() & ~F.isnan("value"))
    # Rows that count for the same versions are added up first: what a member's
    # week brings to the next steps is bounded by the versions, not by its rows.
    sums = usable.groupBy(*PANEL_KEY, "feature_key", "since", "until").agg(F.sum("value").alias("total"), F.count("*").alias("n"))
    week = Window.partitionBy(*PANEL_KEY)
    times = F.array_union(F.collect_set("since").over(week), F.collect_set("until").over(week))
    at, since, until = F.col("at"), F.col("since"), F.col("until")
    counts = (at >= since) & (at < until)
    met = sums.withColumn("_times", times).withColumn("at", F.explode("_times")).where(at.between(first, 2**31 - 2) & (counts | (at == since) | (at == until)))
    # Dealt anew, so that no task holds the sorted weeks and the means at once.
    met = met.select(*PANEL_KEY, "at", F.when(counts, F.col("feature_key")).alias("feature_key"), "total", "n").repartition(*PANEL_KEY, "at")

    def added_up(f: str, what: str) -> Column:
        return F.sum(F.when(F.col("feature_key") == f, F.col(what)))

    return met.groupBy(*PANEL_KEY, at.alias("since")).agg(*[F.try_divide(added_up(f, "total"), added_up(f, "n")).alias(f) for f in features])


def add_observations(tables: VersionedTables, good: DataFrame, cal: Calendar, features: Sequence[str], mark: str) -> None:
    """Take a batch of valid observations into the tables and record ``mark``.

    ``good`` has obs_id, member_id, feature_key, obs_ts, value, ingested_at and
    ``since``, the version that each row belongs to.  Of an observation, the row
    with the greatest ``ingested_at`` counts, in whatever order they come; rows
    that are stored already change nothing.
    """
    new = good.select("obs_id", "member_id", "feature_key", period_start(F.col("obs_ts"), cal).alias("date_from"), "value", "ingested_at", "since")
    new = new.where("date_from is not null")
    first_copy = F.min_by(F.struct("member_id", "feature_key", "date_from", "value", "since"), "since").alias("_row")
    # Dealt by id, so that the versions of an observation are together from here on.
    new = new.repartition("obs_id").groupBy("obs_id", "ingested_at").agg(first_copy).select("obs_id", "ingested_at", "_row.*")
    if tables.mark is None:
        known = tables.rows("places")
    else:
        new = reliable_checkpoint(new)
        known = tables.rows("places", _numbers(new.select(_bucket("obs_id").alias("b")), "b")).join(new.select("obs_id"), "obs_id", "left_semi")
        known = reliable_checkpoint(known)
        new = new.join(known.select("obs_id", "ingested_at"), ["obs_id", "ingested_at"], "left_anti")
    added = reliable_checkpoint(_with_markers(new, known).withColumn(PART, _month("date_from")))
    first = added.where("here").agg(F.min("since")).head()[0]
    if first is None:
        tables.commit({}, mark)
        return
    stored = tables.rows("observations", _numbers(added, PART)).select(added.columns)
    tables.commit(
        {
            "observations": added,
            "places": added.where("here").withColumn(PART, _bucket("obs_id")),
            "panel": _changes(stored.unionByName(added), first, features),
        },
        mark,
    )
    for table, keys in (("observations", VERSION_KEY), ("places", VERSION_KEY[:3]), ("panel", PANEL_KEY)):
        if tables.folders(table) > MOST_FOLDERS:
            tables.compact(table, keys)


def read_panel(tables: VersionedTables, members: DataFrame, cal: Calendar, features: Sequence[str], until: int | None = None) -> DataFrame:
    """Every member and calendar date with the means as they stand now, or as
    they stood after version ``until``."""
    means = tables.latest("panel", PANEL_KEY, until, deal_by="member_id").select(*PANEL_KEY, *features)
    return fill_weeks(means, members, cal, features)
