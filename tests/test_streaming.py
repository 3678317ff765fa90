"""Streaming jobs stopped and restarted while files keep landing.

The observation rows are made up for the tests."""

import datetime as dt
import os
import shutil
import tempfile

import pytest

from featurepanel.plans import streams

OBS = "obs_id bigint, member_id bigint, feature string, obs_ts timestamp, value double, source string, ingested_at timestamp, note string"


def _ts(d, h=0):
    return dt.datetime(2021, 3, d, h, tzinfo=dt.timezone.utc)


FIRST = [
    (1, 10, " FEAT_1", _ts(1), 1.0, "app", _ts(1), None),
    (2, 10, "feat_2", _ts(1), None, "app", _ts(1), None),
    (3, None, "feat_2", _ts(2), 2.0, "web", _ts(2), "x"),
    (3, None, "feat_2", _ts(2), 2.0, "web", _ts(2), "x"),        # re-delivery in the same file
]
SECOND = [
    (1, 10, "feat_1", _ts(1), 5.0, "app", _ts(3), "fix"),        # correction
    (2, 10, "feat_2", _ts(1), None, "app", _ts(1), None),        # late re-delivery
    (4, 11, "feat_9", _ts(3), float("nan"), "import", _ts(3), None),
]


@pytest.fixture()
def landing(spark, small):
    """A tables folder whose feature_values is a folder of landing parts,
    with the calendars and feature_specs tables of the small scale."""
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for t in ("calendars", "feature_specs", "members"):
        shutil.copy(os.path.join(small, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    return folder


def _land(spark, folder, rows, part):
    df = spark.createDataFrame(rows, OBS).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/_staging_{part}")
    src = [f for f in os.listdir(f"{folder}/_staging_{part}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/feature_values.parquet", exist_ok=True)
    shutil.copy(f"{folder}/_staging_{part}/{src}", f"{folder}/feature_values.parquet/part-{part}.parquet")


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_microbatch_restart_takes_only_new_files(spark, landing):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(spark, landing, FIRST, 1)
    assert streams.stream_microbatch(spark, landing, root).count() == 4
    _land(spark, landing, SECOND, 2)
    out = streams.stream_microbatch(spark, landing, root)
    assert out.count() == 7
    assert _rows(out.where("obs_id = 1"), "feature_key", "value") == [("feat_1", 1.0), ("feat_1", 5.0)]


def test_dedupe_across_restart(spark, landing):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(spark, landing, FIRST, 1)
    streams.stream_dedupe(spark, landing, root)
    _land(spark, landing, SECOND, 2)
    out = streams.stream_dedupe(spark, landing, root)
    assert _rows(out, "obs_id", "ingested_at") == sorted(
        {(r[0], r[6].replace(tzinfo=None)) for r in FIRST + SECOND}, key=repr)


def test_coverage_counts_across_restart(spark, landing):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(spark, landing, FIRST, 1)
    streams.stream_coverage_counts(spark, landing, root)
    _land(spark, landing, SECOND, 2)
    out = streams.stream_coverage_counts(spark, landing, root)
    assert _rows(out, "member_id", "n_rows", "n_missing", "n_present") == [(10, 4, 2, 2), (11, 1, 0, 1)]


def test_merge_and_quarantine_across_restart(spark, landing):
    root_m = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    root_q = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _land(spark, landing, FIRST, 1)
    streams.stream_feature_values_merge(spark, landing, root_m)
    streams.stream_ingest_quarantine(spark, landing, root_q)
    _land(spark, landing, SECOND, 2)
    merged = streams.stream_feature_values_merge(spark, landing, root_m)
    assert _rows(merged, "obs_id")  == [(1,), (2,), (3,), (4,)]
    assert _rows(merged.where("obs_id < 4"), "obs_id", "value") == [(1, 5.0), (2, None), (3, 2.0)]
    assert dict(_rows(merged, "obs_id", "ingested_at"))[1] == _ts(3).replace(tzinfo=None)
    clean = streams.stream_ingest_quarantine(spark, landing, root_q)
    # Good rows only (member present, registered feature, inside the span), repeats kept.
    assert _rows(clean, "obs_id") == [(1,), (1,), (2,), (2,)]
    bad = spark.read.parquet(f"{root_q}/quarantine")
    assert _rows(bad, "obs_id", "reason") == [(3, "no_member"), (3, "no_member"), (4, "unknown_feature")]
