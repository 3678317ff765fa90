"""Coverage reports after each day of landings, carried forward day by day.

What a day changes is worked out per entity and feature: a new observation adds
one to a count of present or missing values, and a correction takes the version
it replaces away again.  From the counts before and after follow the changes of
the report, and their running sums are the reports.  All of it is whole numbers,
so a report equals a full audit of what had landed by that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurepanel.functions.dates import utc_date
from featurepanel.operators.versions import PART, VersionedTables
from featurepanel.sources.workspace import reliable_checkpoint

BUCKETS = 16
# Folders of a table above which it is put into one again.
MOST_FOLDERS = 24
KEY = ["member_id", "feature_key"]
REPORT = ["entities_missing", "entities_present", "rows_missing", "rows_present"]


def history_tables(spark: SparkSession, path: str) -> VersionedTables:
    """Latest observations, counts per member and feature, and the reports; the
    version of a row is the UTC day (since 1970-01-01) from which it holds."""
    return VersionedTables(
        spark,
        path,
        {
            "observations": "obs_id bigint, member_id bigint, feature_key string, missing boolean, since int",
            "counts": "member_id bigint, feature_key string, missing bigint, present bigint, since int",
            "reports": ", ".join(["feature string, entities bigint", *[f"{c} bigint" for c in REPORT], "since int"]),
        },
    )


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BUCKETS)).cast("int")


def _touched(tables: VersionedTables, table: str, keys: list[str], by: DataFrame) -> DataFrame:
    """The latest stored rows of the keys in ``by``, from the buckets they are in."""
    buckets = [row[0] for row in by.select(_bucket(keys[0])).distinct().collect()]
    return tables.latest(table, keys, parts=buckets).join(by.select(*keys).distinct(), keys, "left_semi")


def _report(missing: Column, present: Column) -> list[Column]:
    """What an entity with these counts adds to the report of a feature.  One
    without rows has a single missing value."""
    none = (missing + present == 0).cast("long")
    return [((missing > 0).cast("long") + none), (present > 0).cast("long"), missing + none, present]


def extend_history(tables: VersionedTables, checked: DataFrame, members: DataFrame, specs: DataFrame) -> None:
    """Add the reports of all days that have landed since the last stored one.

    ``checked`` comes from ``check_observations``.  Days without valid rows get a
    report too.  A day is taken in once, so call this after it is over.
    ``members`` must be the same for the whole history.
    """
    rows = checked.withColumn("since", F.unix_date(utc_date("ingested_at")))
    if tables.mark is not None:
        rows = rows.where(F.col("ingested_at") >= F.timestamp_seconds(F.lit((int(tables.mark) + 1) * 86_400)))
    days = [row[0] for row in rows.select("since").distinct().collect()]
    if not days:
        return
    members = members.where("member_id is not null").select("member_id").distinct()

    newest = F.max_by(F.struct("member_id", "feature_key", F.col("value").isNull().alias("missing")), "ingested_at").alias("at")
    new = reliable_checkpoint(rows.where("reason is null").groupBy("obs_id", "since").agg(newest))
    place = F.struct("member_id", "feature_key", "missing").alias("at")
    stored = _touched(tables, "observations", ["obs_id"], new).select("obs_id", "since", place)
    versions = new.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False)))
    versions = versions.withColumn("was", F.lag("at").over(Window.partitionBy("obs_id").orderBy("since"))).where("new")
    steps = F.array(F.struct(F.lit(1).alias("n"), "at"), F.struct(F.lit(-1).alias("n"), F.col("was").alias("at")))
    steps = versions.select("since", F.inline(steps)).where("at is not null").select("since", "n", "at.*")
    counts = [F.sum(F.when(F.col("missing") == kind, F.col("n")).otherwise(0)).alias(name) for kind, name in ((True, "d_missing"), (False, "d_present"))]
    daily = reliable_checkpoint(steps.join(members, "member_id", "left_semi").groupBy(*KEY, "since").agg(*counts))

    before = _touched(tables, "counts", KEY, daily).drop("since")
    running = Window.partitionBy(*KEY).orderBy("since")
    after = [(F.coalesce(name, F.lit(0)) + F.sum(f"d_{name}").over(running)).alias(name) for name in ("missing", "present")]
    states = reliable_checkpoint(daily.join(before, KEY, "left").select(*KEY, "since", "d_missing", "d_present", *after))
    now = _report(F.col("missing"), F.col("present"))
    then = _report(F.col("missing") - F.col("d_missing"), F.col("present") - F.col("d_present"))
    changes = states.groupBy(F.col("feature_key").alias("feature"), "since").agg(*[F.sum(a - b).alias(name) for name, a, b in zip(REPORT, now, then, strict=True)])

    n = members.count()
    start = tables.latest("reports", ["feature"]).select("feature", *[F.col(c).alias(f"_{c}") for c in REPORT])
    grid = specs.select("feature").distinct().select("feature", F.explode(F.lit(days)).alias("since")).join(changes, ["feature", "since"], "left").join(start, "feature", "left")
    whole = Window.partitionBy("feature").orderBy("since")
    first = {"entities_missing": n, "entities_present": 0, "rows_missing": n, "rows_present": 0}
    reports = [(F.coalesce(f"_{c}", F.lit(first[c])) + F.sum(F.coalesce(c, F.lit(0))).over(whole)).alias(c) for c in REPORT]
    reports = grid.select("feature", "since", F.lit(n).cast("long").alias("entities"), *reports)

    kept = F.max_by(F.struct("missing", "present", "since"), "since").alias("_row")
    tables.commit(
        {
            "observations": new.select("obs_id", "since", "at.*").withColumn(PART, _bucket("obs_id")),
            "counts": states.groupBy(*KEY).agg(kept).select(*KEY, "_row.*").withColumn(PART, _bucket("member_id")),
            "reports": reports.withColumn(PART, F.lit(0)),
        },
        str(max(days)),
    )
    for table, keys in (("observations", ["obs_id"]), ("counts", KEY), ("reports", ["feature"])):
        if tables.folders(table) > MOST_FOLDERS:
            tables.compact(table, keys)


def coverage_reports(tables: VersionedTables) -> DataFrame:
    """One report per day and feature; without entities there are no rows to
    count, so both row counts are null."""
    rows = [F.when(F.col("entities") > 0, F.col(c)).alias(c) for c in REPORT[2:]]
    return tables.rows("reports").select(F.date_from_unix_date("since").alias("day"), "feature", "entities", *REPORT[:2], *rows)
