import random

from pyspark.sql import functions as F

from featurepanel.operators.features import spec_features, with_features
from featurepanel.operators.windows import with_row_number


def _rows(rng):
    rows = []
    for i in range(3000):
        key = 0 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])  # key 0 is hot
        rows.append((i, key, rng.randint(0, 50), rng.choice(["a", "b"])))
    rows += rows[:200]  # exact copies
    return rows


def test_skew_safe_row_number_equals_window(spark):
    rows = _rows(random.Random(3))
    df = spark.createDataFrame(rows, "obs bigint, k bigint, t int, s string")
    plain = with_row_number(df, ["k"], ["t", "obs"], skew_safe=False)
    safe = with_row_number(df, ["k"], ["t", "obs"], skew_safe=True, num_partitions=7)
    assert safe.columns == plain.columns
    assert sorted(map(tuple, safe.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_skew_safe_numbers_each_group_once(spark):
    rows = _rows(random.Random(5))
    df = spark.createDataFrame(rows, "obs bigint, k bigint, t int, s string")
    safe = with_row_number(df, ["k"], ["t"], skew_safe=True, num_partitions=11)
    check = safe.groupBy("k").agg(F.count("*").alias("n"), F.min("idx").alias("lo"),
                                  F.max("idx").alias("hi"), F.count_distinct("idx").alias("d"))
    for r in check.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    # The order holds: a larger t never gets a smaller idx within a key.
    ordered = safe.orderBy("k", "idx").collect()
    for a, b in zip(ordered, ordered[1:]):
        if a.k == b.k:
            assert a.t <= b.t


def test_features_replace_and_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 6.0)], "id bigint, feat_0 double")
    assert with_features(df, 0, ["id"]).collect() == df.collect()
    out = with_features(df, 2, ["id"])
    assert out.columns == ["id", "feat_0", "feat_1"]
    for r in out.collect():
        assert 0 <= r.feat_0 < 100 and 0 <= r.feat_1 < 200 and r.feat_0 != 5.0


def test_features_independent_of_partitioning(spark):
    df = spark.range(0, 500).withColumn("d", F.date_add(F.lit("2021-01-07").cast("date"), (F.col("id") % 9).cast("int")))
    a = with_features(df.coalesce(1), 3, ["id", "d"]).orderBy("id").collect()
    b = with_features(df.repartition(8), 3, ["id", "d"]).orderBy("id").collect()
    assert a == b


def test_spec_features(spark):
    members = spark.createDataFrame([(10,), (11,)], "member_id bigint")
    specs = spark.createDataFrame(
        [("feat_0", 1, 100.0, False), ("feat_6", 7, 700.0, True), ("feat_7", 8, 800.0, None)],
        "feature string, salt int, scale double, retired boolean",
    )
    out = spec_features(members, specs, "member_id")
    rows = out.collect()
    assert sorted((r.member_id, r.feature) for r in rows) == [
        (10, "feat_0"), (10, "feat_7"), (11, "feat_0"), (11, "feat_7")]
    direct = with_features(members, 1, ["member_id"]).collect()
    by_member = {r.member_id: r.feat_0 for r in direct}
    for r in rows:
        if r.feature == "feat_0":
            assert r.value == by_member[r.member_id]


def test_registry_of_20000_specs(spark):
    specs = spark.range(20_000).select(F.concat(F.lit("f"), "id").alias("feature"), F.col("id").alias("salt"), F.lit(1.0).alias("scale"))
    out = spec_features(spark.createDataFrame([(10,), (11,)], "member_id bigint"), specs, "member_id", retired_col=None)
    assert out.select("member_id", "feature").distinct().count() == 40_000
    assert spec_features(spark.range(3), specs.where("false"), "id", retired_col=None).count() == 0


def test_rand_method_and_string_keys(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c")], "x string, y string")
    rows = with_features(df, 1, ["x", "y"]).collect()
    assert rows[0].feat_0 != rows[1].feat_0  # escaped separators keep keys apart
    keyless = with_features(spark.range(10), 2, method="rand")
    assert all(0 <= r.feat_0 < 100 and 0 <= r.feat_1 < 200 for r in keyless.collect())


def test_synthetic_panel_same_on_any_partitioning(spark):
    import datetime as dt

    from featurepanel.operators.calendar import Calendar
    from featurepanel.operators.panel import synthetic_panel

    cal = Calendar("c", dt.date(1984, 1, 1), dt.date(1987, 1, 1), 7)
    one = synthetic_panel(spark, 30, 2, cal, num_partitions=1)
    many = synthetic_panel(spark, 30, 2, cal, num_partitions=8)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    idx = one.groupBy("id").agg(F.count("*").alias("n"), F.count_distinct("idx").alias("d"), F.max("idx").alias("hi"))
    assert {(r.n, r.d, r.hi) for r in idx.collect()} == {(157, 157, 157)}
