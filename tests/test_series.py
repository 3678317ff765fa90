"""Gaps, filled series and summaries on small rows made up for the tests."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurepanel.operators.calendar import Calendar
from featurepanel.operators.gaps import interpolated, missing_runs
from featurepanel.operators.summaries import pairwise_correlations, smallest_per_group, trailing_distinct, weekly_sketches
from featurepanel.plans import coverage, summaries

START = dt.date(2021, 1, 7)
CAL = Calendar("six weeks", START, START + dt.timedelta(days=40), 7)
WEEKS = [START + dt.timedelta(days=7 * i) for i in range(6)]


def test_missing_runs(spark):
    covered = {1: [0, 1, 2, 3, 4, 5], 2: [1, 1, 4], 3: [0, 5], 4: []}
    rows = [(m, WEEKS[w]) for m, weeks in covered.items() for w in weeks]
    rows += [(4, WEEKS[0] + dt.timedelta(days=1)), (4, START - dt.timedelta(days=7)), (4, START + dt.timedelta(days=42)), (4, None), (None, START), (9, START)]
    members = spark.createDataFrame([(m,) for m in covered], "member_id long")
    found = missing_runs(members, spark.createDataFrame(rows, "member_id long, date_from date"), CAL).collect()
    assert sorted(map(tuple, found)) == [
        (2, WEEKS[0], WEEKS[0], 1, True, False),
        (2, WEEKS[2], WEEKS[3], 2, False, False),
        (2, WEEKS[5], WEEKS[5], 1, False, True),
        (3, WEEKS[1], WEEKS[4], 4, False, False),
        (4, WEEKS[0], WEEKS[5], 6, True, True),
    ]


def test_interpolated_weeks(spark):
    rows = [(1, WEEKS[1], 10.0, None), (1, WEEKS[4], 40.0, 7.0), (2, WEEKS[0], 1e15, -1.0), (2, WEEKS[1], None, -1.0), (2, WEEKS[2], -1.0, -1.0)]
    members = spark.createDataFrame([(1,), (2,), (3,)], "member_id long")
    found = interpolated(spark.createDataFrame(rows, "member_id long, date_from date, a double, b double"), members, CAL, ["a", "b"])
    series = {m: [tuple(r)[2:] for r in sorted(found.where(F.col("member_id") == m).collect())] for m in (1, 2, 3)}
    none = (None, None)
    assert [(r[0], r[2]) for r in series[1]] == [none, (10.0, 0), (pytest.approx(20.0), 2), (pytest.approx(30.0), 2), (40.0, 0), none]
    assert [(r[1], r[3]) for r in series[1]] == [none] * 4 + [(7.0, 0), none]
    assert [(r[0], r[2]) for r in series[2]] == [(1e15, 0), ((1e15 - 1) / 2, 1), (-1.0, 0), none, none, none]
    assert series[3] == [(None,) * 4] * 6


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 3)) + [0, 5, 1e6]
    x[:, 1] += x[:, 0]
    x[7, 0] = 1e15
    rows = [[None if rng.random() < 0.1 else float(v) for v in row] + [4.0] for row in x] + [[float("nan"), 1.0, 2.0, 4.0]]
    found = pairwise_correlations(spark.createDataFrame(rows, "a double, b double, c double, same double").repartition(7), ["a", "b", "c", "same"])
    found = {(r.feature_a, r.feature_b): (r.n_rows, r.correlation) for r in found.collect()}
    for i, j in ((0, 1), (0, 2), (1, 2)):
        both = np.array([(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None and r[i] == r[i]])
        assert found["abc"[i], "abc"[j]] == (len(both), pytest.approx(np.corrcoef(both.T)[0, 1], rel=1e-6))
    assert found["a", "same"][1] is None and found["a", "same"][0] > 400


def test_smallest_per_group_for_any_partitioning(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("g"), (F.col("id") % 3).cast("string"))).alias("g"), ((F.col("id") * 7919) % 1000).alias("u"))
    one, many = (smallest_per_group(rows.repartition(n), "g", ["u", "id"], 20).collect() for n in (1, 9))
    assert sorted(one, key=repr) == sorted(many, key=repr) and len(one) == 60
    everyone = rows.collect()
    for g in (None, "g1", "g2"):
        own = sorted((r.u, r.id) for r in everyone if r.g == g)
        assert sorted((r.u, r.id) for r in one if r.g == g) == own[:20]
        assert sum(r.weight for r in one if r.g == g) == pytest.approx(len(own))


def test_sketches_of_late_rows_merge(spark):
    rows = spark.createDataFrame([(m, WEEKS[w]) for m, w in [(1, 0), (2, 0), (2, 0), (3, 2), (None, 2), (1, 5)]], "member_id long, date_from date")
    late = spark.createDataFrame([(2, WEEKS[0]), (4, WEEKS[0])], rows.schema)
    dates = spark.createDataFrame([(w,) for w in WEEKS], "date_from date")
    found = trailing_distinct(weekly_sketches(rows).union(weekly_sketches(late)), dates, 7, (1, 3)).orderBy("date_from").collect()
    assert [(r.active_1, r.active_3) for r in found] == [(3, 3), (0, 3), (1, 4), (0, 1), (0, 1), (1, 1)]


OBS = "obs_id bigint, member_id bigint, feature string, obs_ts timestamp, value double, source string, ingested_at timestamp, note string"


def test_reports_and_sketches_grow_with_new_days_only(spark, small):
    """Days that land later extend what is stored, and equal a run over all."""
    folder, root = tempfile.mkdtemp(prefix="days-", dir="/tmp"), tempfile.mkdtemp(prefix="days-", dir="/tmp")
    for name in ("calendars", "feature_specs"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1,), (2,), (3,)], "member_id long").write.parquet(f"{folder}/members.parquet")

    def at(day):
        return dt.datetime(2021, 1, day, 5)

    days = [
        [(1, 1, "feat_0", at(8), 1.0, at(10)), (2, 2, "feat_0", at(8), None, at(10)), (3, 1, "feat_1", at(8), None, at(10))],
        [(9, None, "feat_0", at(8), 1.0, at(11))],  # nothing valid
        [(1, 2, "feat_0", at(8), 5.0, at(12)), (2, 2, "feat_1", at(8), 2.0, at(12)), (4, 77, "feat_0", at(8), 2.0, at(12))],  # corrections that move
        [(4, 3, "feat_0", at(8), None, at(14)), (1, 2, "feat_0", at(8), 5.0, at(14))],  # moves to a member
    ]
    found = []
    for rows in days:
        spark.createDataFrame([(*r[:5], "app", r[5], None) for r in rows], OBS).write.mode("append").parquet(f"{folder}/feature_values.parquet")
        reports = coverage.incremental_coverage(spark, folder, root).where("feature = 'feat_0'").orderBy("day").collect()
        assert [tuple(r) for r in reports[: len(found)]] == found
        found = [tuple(r) for r in reports]
        active = summaries.trailing_active_members(spark, folder, root).where("active_4 > 0").collect()
    assert [r[2:] for r in found] == [(3, 2, 1, 2, 1), (3, 2, 1, 2, 1), (3, 2, 1, 2, 1), (3, 2, 1, 2, 1)]
    assert [r[0].day for r in found] == [10, 11, 12, 14]
    assert sorted(coverage.incremental_coverage(spark, folder, root).collect()) == sorted(coverage.incremental_coverage(spark, folder).collect())
    assert {r.active_4 for r in active} == {4}
