"""Features over time on small rows made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from featurepanel.operators import weekly
from featurepanel.operators.calendar import Calendar
from featurepanel.operators.history import known_features, trailing_means
from featurepanel.plans.quality import panel_dedupe


def test_known_features_ignore_later_corrections(spark):
    def jan(day, hour=0):
        return datetime(2021, 1, day, hour)

    rows = [
        (1, 7, "feat_0", 1.0, jan(1), jan(2)),
        (1, 8, "feat_0", 5.0, jan(1), jan(9, 12)),  # the correction moves it to member 8
        (2, 7, "feat_0", float("nan"), jan(3), jan(3)),
        (3, 7, "feat_1", 3.0, jan(4), jan(9)),  # lands exactly when a week begins
    ]
    good = spark.createDataFrame(rows, "obs_id long, member_id long, feature_key string, value double, obs_ts timestamp, ingested_at timestamp")
    asked = [(m, date(2021, 1, d)) for m in (7, 8) for d in (2, 9, 10)] + [(None, date(2021, 1, 9))]
    found = known_features(spark.createDataFrame(asked, "id long, date_from date"), good, ["feat_0", "feat_1"]).collect()
    assert {(r.id, r.date_from.day): (r.feat_0, r.feat_1) for r in found} == {(7, 9): (1.0, None), (7, 10): (None, 3.0), (8, 10): (5.0, None)}


def test_panel_dedupe_keeps_one_row_a_week(spark, tmp_path):
    rows = [(1, date(2021, 1, 7), 1.0), (1, date(2021, 1, 8), None), (1, date(2021, 1, 14), 2.0), (None, date(2021, 1, 7), 3.0)]
    spark.createDataFrame(rows, "id long, date_from date, feat_0 double").write.parquet(f"{tmp_path}/activity_panel.parquet")
    assert sorted(map(tuple, panel_dedupe(spark, str(tmp_path)).collect())) == [rows[0], rows[2]]


def test_trailing_means_sort_few_rows_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(weekly, "SORTED_ROWS", 200)
    cal = Calendar("weekly", date(2021, 1, 7), date(2021, 3, 11), 7)
    obs = [(3, "feat_0", 1.0, datetime(2021, 1, 8)), (3, "feat_0", 4.0, datetime(2021, 1, 22)), (None, "feat_0", 9.0, datetime(2021, 1, 8)), (-1, "feat_0", 9.0, datetime(2021, 1, 8))]
    obs = spark.createDataFrame(obs, "member_id long, feature_key string, value double, obs_ts timestamp")
    members = spark.range(400).withColumnRenamed("id", "member_id").union(spark.sql("select cast(null as bigint)"))
    panel = weekly.weekly_feature_panel(obs, members, cal, ["feat_0"], to_sort=True)
    assert sorted(map(str, panel.collect())) == sorted(map(str, weekly.weekly_feature_panel(obs, members, cal, ["feat_0"]).collect()))

    means = trailing_means(panel, ["feat_0"], 3)
    # 401 series of 10 weeks in 21 parts; hashing makes some of them larger.
    assert means.groupBy(F.spark_partition_id()).count().agg(F.max("count")).head()[0] <= 500
    found = means.where("member_id = 3").orderBy("date_from").select("avg_0", "weeks_0").collect()
    assert [tuple(r) for r in found] == [(1.0, 1), (1.0, 1), (2.5, 2), (4.0, 1), (4.0, 1)] + [(None, 0)] * 5


def test_trailing_means_of_no_members(spark):
    obs = spark.createDataFrame([], "member_id long, feature_key string, value double, obs_ts timestamp")
    cal = Calendar("weekly", date(2021, 1, 7), date(2021, 3, 11), 7)
    panel = weekly.weekly_feature_panel(obs, obs.select("member_id"), cal, ["feat_0"], to_sort=True)
    assert trailing_means(panel, ["feat_0"], 3).count() == 0
