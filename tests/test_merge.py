"""Tables that keep all versions of their rows, and the jobs built on them, on
rows made up for the tests."""

import datetime as dt
import glob
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from featurepanel.operators.calendar import Calendar
from featurepanel.operators.panel_versions import add_observations, panel_tables, read_panel
from featurepanel.operators.versions import PART, VersionedTables
from featurepanel.plans import merges, quality, streams
from featurepanel.sources import files


def _ts(d, h=0, month=1):
    return dt.datetime(2021, month, d, h, tzinfo=dt.timezone.utc)


def _folder(name):
    return os.path.join(tempfile.mkdtemp(prefix="merge-", dir="/tmp"), name)


def _tables(spark, path):
    return VersionedTables(spark, path, {"a": "k int, v string, since int", "b": "k int, since int"})


def _add(spark, tables, rows, mark):
    tables.commit({"a": spark.createDataFrame(rows, "k int, v string, since int").withColumn(PART, F.col("k") % 2)}, mark)


def _state(tables, until=None):
    return sorted((r.k, r.v) for r in tables.latest("a", ["k"], until).collect())


def test_tables_read_as_of_each_version(spark):
    t = _tables(spark, _folder("t"))
    assert t.mark is None and t.rows("a").count() == 0
    _add(spark, t, [(1, "x", 1), (2, "y", 1), (1, "x2", 3)], "3")
    _add(spark, t, [(2, None, 5), (1, "x3", 3)], "5")  # version 3 again, then 5
    for _ in range(2):
        assert [_state(t, n) for n in (0, 1, 3, None)] == [[], [(1, "x"), (2, "y")], [(1, "x3"), (2, "y")], [(1, "x3"), (2, None)]]
        assert t.mark == "5" and {r.k for r in t.rows("a", [1]).collect()} == {1}
        t.compact("a", ["k"])
    assert t.folders("a") == 1 and t.rows("a").count() == 4


def test_readers_see_whole_commits_only(spark, monkeypatch):
    t = _tables(spark, _folder("t"))
    _add(spark, t, [(1, "x", 1)], "1")
    reader = t.latest("a", ["k"])
    stored = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{t.path}/*/*/*/*.parquet")}

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(files, "write_text", stopped)
    with pytest.raises(RuntimeError):
        _add(spark, t, [(1, "lost", 2)], "2")
    monkeypatch.undo()
    assert _state(t) == [(1, "x")] and t.mark == "1"
    files.write_text(spark, f"{t.path}/commits/000000002.json", '{"mark": "2", "fol')  # cut off while it was written
    assert _state(t) == [(1, "x")]
    _add(spark, t, [(1, "z", 2)], "2")
    assert _state(t) == [(1, "z")] and [tuple(r)[:2] for r in reader.collect()] == [(1, "x")]
    assert all(os.stat(f).st_mtime_ns == at for f, at in stored.items())


OBS = "obs_id bigint, member_id bigint, feature string, obs_ts timestamp, value double, source string, ingested_at timestamp, note string"


class Landing:
    """A folder of made-up tables to which observations and members are added."""

    def __init__(self, spark, lookups):
        self.spark, self.path, self.rows = spark, tempfile.mkdtemp(prefix="landing-", dir="/tmp"), []
        for name in ("calendars", "feature_specs"):
            spark.read.parquet(f"{lookups}/{name}.parquet").write.parquet(f"{self.path}/{name}.parquet")
        self.members(1)

    def members(self, *ids):
        self.spark.createDataFrame([(i,) for i in ids], "member_id bigint").write.mode("overwrite").parquet(f"{self.path}/members.parquet")

    def land(self, *rows):
        rows = [(i, m, "feat_0", at, v, "app", landed, None) for i, m, at, v, landed in rows]
        self.spark.createDataFrame(rows, OBS).write.mode("append").parquet(f"{self.path}/feature_values.parquet")


def _panel(df):
    return sorted((r.member_id, r.date_from, r.feat_0) for r in df.collect())


def test_rows_landing_later_on_a_merged_day_are_taken_in(spark, small):
    landing, root = Landing(spark, small), _folder("root")
    landing.land((1, 1, _ts(5), 1.0, _ts(6, 8)), (2, 1, _ts(5), 2.0, _ts(6, 9)))
    merges.feature_values_merge(spark, landing.path, root)
    landing.land((3, 1, _ts(5), 3.0, _ts(6, 15)), (4, 1, _ts(5), 3.0, _ts(6, 9)))
    ids = merges.feature_values_merge(spark, landing.path, root).select("obs_id").collect()
    assert sorted(r.obs_id for r in ids) == [1, 2, 3, 4]


def test_panel_stays_equal_to_a_full_build(spark, small):
    landing, root = Landing(spark, small), _folder("root")
    steps = [
        lambda: landing.land((1, 1, _ts(5), 1.0, _ts(6, 8)), (9, 2, _ts(5), 8.0, _ts(6, 8))),
        lambda: landing.land((2, 1, _ts(5), 9.0, _ts(6, 15))),  # same day, later
        lambda: landing.members(1, 2),  # member 2 joins after its first observation
        lambda: landing.land((1, 1, _ts(15), 4.0, _ts(16))),  # moves to another week
    ]
    for step in steps:
        step()
        expected = _panel(quality.weekly_feature_panel(spark, landing.path))
        assert _panel(merges.weekly_panel_upsert(spark, landing.path, root)) == expected


def test_panel_is_right_after_a_stopped_commit(spark, small, monkeypatch):
    landing, root = Landing(spark, small), _folder("root")
    landing.land((1, 1, _ts(5), 1.0, _ts(6)), (2, 1, _ts(5), 3.0, _ts(6)))
    merges.weekly_panel_upsert(spark, landing.path, root)
    landing.land((1, 1, _ts(15), 4.0, _ts(16)))
    write = VersionedTables._write

    def stopping(self, rows, table, number):
        if table == "panel":
            raise RuntimeError("stopped")
        write(self, rows, table, number)

    monkeypatch.setattr(VersionedTables, "_write", stopping)
    with pytest.raises(RuntimeError):
        merges.weekly_panel_upsert(spark, landing.path, root)
    monkeypatch.undo()
    expected = _panel(quality.weekly_feature_panel(spark, landing.path))
    assert _panel(merges.weekly_panel_upsert(spark, landing.path, root)) == expected


def _busy_days(days=6):
    """Observations of three members over several days: corrections that move to
    another member, week or feature, return, or come with a null."""
    rng, rows = random.Random(5), []
    for day in range(1, days + 1):
        for obs in rng.sample(range(12), 7):
            value = rng.choice([1.0, 2.0, 1e15, -1.0, None, float("nan")])
            rows.append((obs, rng.randint(1, 3), _ts(rng.choice([5, 6, 14, 20])), value, _ts(20 + day, rng.randint(0, 23))))
    return rows


def test_panel_equals_a_full_build_after_each_day(spark, small):
    rows, root = _busy_days(), _folder("root")
    landing = Landing(spark, small)
    landing.members(1, 2)
    expected = {}
    for day in range(1, 7):
        landing.land(*[r for r in rows if r[-1].day == 20 + day])
        expected[day] = _panel(quality.weekly_feature_panel(spark, landing.path))
        if day in (2, 3, 6):  # some runs take in several days
            assert _panel(merges.weekly_panel_upsert(spark, landing.path, root)) == expected[day]
    for day in (1, 4, 5):
        assert _panel(merges.weekly_panel_upsert(spark, landing.path, root, until=dt.date(2021, 1, 20 + day))) == expected[day]


def test_panel_of_odd_observations(spark):
    cal = Calendar("weekly", dt.date(2021, 1, 7), dt.date(2021, 1, 28), 7)
    rows = [
        (None, 1, "feat_0", _ts(8), 1.0, _ts(9), 9),  # without an id, rows do not replace each other
        (None, 1, "feat_0", _ts(15), 2.0, _ts(16), 16),
        (5, None, "feat_0", _ts(8), 3.0, _ts(9), 9),
        (6, 2, "feat_0", _ts(8), 4.0, _ts(9), 9),
        (6, 2, "feat_0", _ts(8), 4.0, _ts(9), 9),
        (6, 2, "other", _ts(8), 4.0, _ts(10), 10),  # the correction belongs to another feature
        (7, 2, "other", _ts(22), 5.0, _ts(23), 23),
        (8, 2, None, _ts(22), 5.0, _ts(23), 23),
    ]
    good = spark.createDataFrame(rows, "obs_id long, member_id long, feature_key string, obs_ts timestamp, value double, ingested_at timestamp, since int")
    tables = panel_tables(spark, _folder("panel"), ["feat_0"])
    add_observations(tables, good, cal, ["feat_0"], "1")
    members = spark.createDataFrame([(1,), (2,), (None,)], "member_id long")

    def known(until=None):
        return {(r.member_id, r.date_from.day): r.feat_0 for r in read_panel(tables, members, cal, ["feat_0"], until).collect() if r.feat_0 is not None}

    assert read_panel(tables, members, cal, ["feat_0"]).count() == 12
    assert known(9) == {(1, 7): 1.0, (2, 7): 4.0} and known() == {(1, 7): 1.0, (1, 14): 2.0}
    # Weeks that never had a value of the panel's features are not stored.
    stored = tables.rows("panel").where("member_id is not null").select("member_id", F.day("date_from"), "since", "feat_0").collect()
    assert {tuple(r) for r in stored} == {(1, 7, 9, 1.0), (1, 14, 16, 2.0), (2, 7, 9, 4.0), (2, 7, 10, None)}


def test_panel_is_read_with_one_shuffle_of_its_rows(spark):
    cal = Calendar("weekly", dt.date(2021, 1, 7), dt.date(2021, 1, 28), 7)
    good = spark.createDataFrame([(1, 1, "feat_0", _ts(8), 1.0, _ts(9), 9)], "obs_id long, member_id long, feature_key string, obs_ts timestamp, value double, ingested_at timestamp, since int")
    tables = panel_tables(spark, _folder("panel"), ["feat_0"])
    add_observations(tables, good, cal, ["feat_0"], "1")
    members = spark.range(3).withColumnRenamed("id", "member_id").hint("merge")
    plan = read_panel(tables, members, cal, ["feat_0"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the panel's rows and the members


def test_streamed_panel_takes_files_in_any_order(spark, small, monkeypatch):
    rows, root = _busy_days(), _folder("root")
    landing = Landing(spark, small)
    landing.members(1, 2)
    for days in ((5, 6), (1, 2), (3, 4)):
        landing.land(*[r for r in rows if r[-1].day - 20 in days])
        found = _panel(streams.stream_weekly_panel(spark, landing.path, root))
        assert found == _panel(quality.weekly_feature_panel(spark, landing.path))
    # A micro-batch that was committed before the job stopped comes again.
    tables = merges.panel_tables(spark, f"{root}/panel", merges.PANEL_FEATURES)
    before = tables.folders("panel")
    streams._once(tables, lambda df, i: pytest.fail("taken in twice"))(None, int(tables.mark))
    assert tables.folders("panel") == before


def test_merging_a_batch_again_changes_nothing(spark, small):
    landing, root = Landing(spark, small), _folder("root")
    landing.land((1, 1, _ts(5), 1.0, _ts(6)), (1, 1, _ts(5), 2.0, _ts(7)), (2, 1, _ts(5), 5.0, _ts(7)), (2, 1, _ts(5), 5.0, _ts(7)))
    first = sorted(merges.feature_values_merge(spark, landing.path, root).collect())
    assert [(r.obs_id, r.value) for r in first] == [(1, 2.0), (2, 5.0)]
    stored = merges.observation_table(spark, f"{root}/feature_values_merged")
    rows = stored.rows("observations").count()
    assert sorted(merges.feature_values_merge(spark, landing.path, root).collect()) == first
    assert stored.rows("observations").count() == rows == 3
    day = (dt.date(2021, 1, 6) - dt.date(1970, 1, 1)).days
    assert [(r.obs_id, r.value) for r in merges.merged_observations(stored, day).collect()] == [(1, 1.0)]
