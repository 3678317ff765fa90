import datetime as dt
import hashlib

from pyspark.sql import functions as F

from featurepanel.functions import (
    feature_key,
    iso_week,
    iso_year,
    parse_date_text,
    seeded_uniform,
    utc_date,
    valid_date_sequence,
)


def test_parse_date_text(spark):
    cases = [
        ("1984", dt.date(1984, 1, 1)),
        (" 2021-03-04 ", dt.date(2021, 3, 4)),
        ("\t2021-04-29\t", dt.date(2021, 4, 29)),
        ("2021-02-30", None),
        ("2021-3-4", None),
        ("84", None),
        ("", None),
        ("next week", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [e for _, e in cases]


def test_iso_week_and_year(spark):
    dates = [dt.date(2021, 1, 1), dt.date(2021, 1, 4), dt.date(1984, 1, 1), dt.date(2020, 12, 31), dt.date(2023, 12, 21)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [(r[0], r[1]) for r in df.select(iso_year("d"), iso_week("d")).collect()]
    assert got == [d.isocalendar()[:2] for d in dates]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2021, 1, 1, 2, 30, tzinfo=dt.timezone.utc)
    before = dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts,), (before,), (None,)], "ts timestamp")
        got = [r[0] for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.date(2021, 1, 1), dt.date(1969, 12, 31), None]


def _u(seed, *keys):
    text = "|".join([str(seed), *[k.isoformat() if isinstance(k, dt.date) else str(k) for k in keys]])
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16) / 2**52


def test_seeded_uniform_matches_definition(spark):
    rows = [(7100000003, dt.date(2020, 12, 24)), (0, dt.date(1984, 1, 1)), (-5, dt.date(2023, 12, 21))]
    df = spark.createDataFrame(rows, "k bigint, d date")
    got = [r[0] for r in df.select(seeded_uniform(3, "k", "d")).collect()]
    assert got == [_u(3, k, d) for k, d in rows]
    assert all(0 <= u < 1 for u in got)


def test_seeded_uniform_null_key_gives_null(spark):
    df = spark.createDataFrame([(None,), (1,)], "k bigint")
    got = [r[0] for r in df.select(seeded_uniform(1, "k")).collect()]
    assert got[0] is None and got[1] == _u(1, 1)


def test_seeded_uniform_same_on_any_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id"))
    one = {r[0]: r[1] for r in df.coalesce(1).select("id", seeded_uniform(2, "id")).collect()}
    many = {r[0]: r[1] for r in df.repartition(13).select("id", seeded_uniform(2, "id")).collect()}
    assert one == many


def test_feature_key(spark):
    names = ["FEAT_2", " feat_1", "Feat_3", "feat_0 ", "\tfeat_4\t", "Feat_ 1", "", None]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(feature_key("f")).collect()]
    assert got == ["feat_2", "feat_1", "feat_3", "feat_0", "feat_4", "feat_ 1", "", None]


def test_valid_date_sequence(spark):
    rows = [
        (dt.date(2021, 1, 7), dt.date(2021, 1, 21), 7),
        (dt.date(2021, 1, 7), dt.date(2021, 1, 20), 7),
        (dt.date(2021, 6, 17), dt.date(2021, 6, 17), 7),
        (dt.date(2023, 1, 1), dt.date(2022, 1, 1), 7),
        (dt.date(2021, 1, 7), dt.date(2021, 3, 4), 0),
        (dt.date(2021, 1, 7), dt.date(2021, 3, 4), None),
        (dt.date(2021, 1, 7), None, 7),
    ]
    df = spark.createDataFrame(rows, "s date, e date, st int")
    got = [r[0] for r in df.select(valid_date_sequence("s", "e", "st")).collect()]
    d = dt.date
    assert got[0] == [d(2021, 1, 7), d(2021, 1, 14), d(2021, 1, 21)]
    assert got[1] == [d(2021, 1, 7), d(2021, 1, 14)]
    assert got[2] == [d(2021, 6, 17)]
    assert got[3:] == [None, None, None, None]
