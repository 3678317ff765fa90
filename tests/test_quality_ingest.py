import datetime as dt

from featurepanel.operators.calendar import Calendar
from featurepanel.operators.ingest import (
    calendar_span,
    clean_observations,
    check_observations,
    latest_versions,
)
from featurepanel.operators.quality import dedupe_on_key, key_violations, off_grid_rows, orphans
from featurepanel.operators.weekly import weekly_feature_panel

D = dt.date
NAN = float("nan")
PANEL = "id bigint, gid string, date_from date, feat_0 double"


def test_key_violations(spark):
    # Made-up panel rows covering copies, NaN, NULL and conflicting versions.
    rows = [
        (1, "1", D(2021, 1, 7), 1.0), (1, "1", D(2021, 1, 7), 1.0),          # exact copies
        (2, "2", D(2021, 1, 7), NAN), (2, "2", D(2021, 1, 7), NAN),          # NaN equals NaN
        (3, None, D(2021, 1, 7), None), (3, None, D(2021, 1, 7), None),      # NULL equals NULL
        (4, "4", D(2021, 1, 7), 1.0), (4, "4", D(2021, 1, 7), 2.0), (4, "4", D(2021, 1, 7), 2.0),
        (5, "5", D(2021, 1, 7), 1.0),                                         # single row
        (None, "x", D(2021, 1, 7), 1.0), (None, "x", D(2021, 1, 7), 1.0),    # null key: left out
        (6, "6", None, 1.0), (6, "6", None, 1.0),
    ]
    df = spark.createDataFrame(rows, PANEL)
    got = {(r.id, r.n_rows, r.n_versions) for r in key_violations(df).collect()}
    assert got == {(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 3, 2)}


def test_off_grid_rows(spark):
    cal = Calendar("w", D(2020, 12, 24), D(2023, 12, 24), 7)
    rows = [(1, "1", D(2020, 12, 24), 1.0), (1, "1", D(2020, 12, 26), 1.0), (1, "1", D(2020, 12, 17), 1.0),
            (1, "1", D(2023, 12, 28), 1.0), (1, "1", D(2020, 12, 23), 1.0), (1, "1", None, 1.0)]
    df = spark.createDataFrame(rows, PANEL)
    got = sorted((r.date_from, r.days_off) for r in off_grid_rows(df, cal).collect())
    assert got == [(D(2020, 12, 17), 0), (D(2020, 12, 23), 6), (D(2020, 12, 26), 2), (D(2023, 12, 28), 0)]


def test_orphans(spark):
    scores = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, 2.0), (None, 3.0)], "id bigint, v double")
    members = spark.createDataFrame([(1,), (3,)], "member_id bigint")
    assert sorted(map(tuple, orphans(scores, members, "id", "member_id").collect())) == [(2, 2.0), (2, 2.0)]


def test_dedupe_on_key_is_deterministic(spark):
    rows = [(1, "1", D(2021, 1, 7), None), (1, "1", D(2021, 1, 7), 3.0), (1, "1", D(2021, 1, 7), 2.0),
            (2, "2", D(2021, 1, 7), 1.0), (2, "2", D(2021, 1, 7), 1.0), (None, "x", D(2021, 1, 7), 1.0)]
    df = spark.createDataFrame(rows, PANEL)
    a = sorted(map(tuple, dedupe_on_key(df.coalesce(1)).collect()))
    b = sorted(map(tuple, dedupe_on_key(df.repartition(5)).collect()))
    assert a == b == [(1, "1", D(2021, 1, 7), 3.0), (2, "2", D(2021, 1, 7), 1.0)]


OBS = "obs_id bigint, member_id bigint, feature string, obs_ts timestamp, value double, source string, ingested_at timestamp, note string"


def _ts(*a):
    return dt.datetime(*a, tzinfo=dt.timezone.utc)


def test_check_and_clean(spark):
    # The observation rows below are made up for the test.
    cal = Calendar("w", D(2020, 12, 24), D(2023, 12, 24), 7)
    t, late = _ts(2021, 5, 1), _ts(2021, 6, 1)
    rows = [
        (1, 10, " FEAT_1", t, 1.0, "app", t, None),
        (1, 10, "feat_1", t, 2.0, "app", late, "fix"),        # correction, later
        (1, 10, "feat_1", t, 2.0, "app", late, "fix"),        # re-delivery
        (2, None, "feat_1", t, 1.0, "web", t, None),          # no member
        (3, 10, "feat_legacy", t, 1.0, "web", t, None),       # unknown feature
        (4, 10, None, _ts(1970, 1, 1), 1.0, "web", t, None),  # unknown before out of span
        (5, 10, "feat_2", _ts(2099, 12, 31), 1.0, "web", t, None),
        (6, 10, "feat_2", _ts(2023, 12, 27, 23, 59), NAN, "web", t, None),  # last instant inside
        (7, 10, "feat_2", _ts(2023, 12, 28), 1.0, "web", t, None),          # first instant outside
    ]
    obs = spark.createDataFrame(rows, OBS)
    checked = check_observations(obs, spark.createDataFrame([("feat_1",), ("feat_2",), (None,)], "feature string"), calendar_span(cal))
    reasons = sorted((r.obs_id, r.reason) for r in checked.collect() if r.reason)
    assert reasons == [(2, "no_member"), (3, "unknown_feature"), (4, "unknown_feature"),
                       (5, "out_of_span"), (7, "out_of_span")]
    clean = {r.obs_id: r for r in clean_observations(checked).collect()}
    assert sorted(clean) == [1, 6]
    assert clean[1].value == 2.0 and clean[1].feature_key == "feat_1"
    assert clean[6].value != clean[6].value  # NaN kept


def test_latest_versions(spark):
    t1, t2 = _ts(2021, 1, 1), _ts(2021, 1, 2)
    df = spark.createDataFrame([(1, "a", t1), (1, "b", t2), (1, "b", t2), (2, "c", t1)], "k bigint, v string, ver timestamp")
    assert sorted((r.k, r.v) for r in latest_versions(df, "k", "ver").collect()) == [(1, "b"), (2, "c")]


def test_weekly_panel_is_not_shuffled_after_expansion(spark):
    obs = spark.createDataFrame([], "member_id long, feature_key string, obs_ts timestamp, value double")
    cal = Calendar("weeks", dt.date(2021, 1, 7), dt.date(2021, 3, 4), 7)
    panel = weekly_feature_panel(obs, spark.range(3).withColumnRenamed("id", "member_id"), cal, ["feat_0"])
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]
    assert panel.count() == 3 * 9 and panel.where("feat_0 is not null").isEmpty()
