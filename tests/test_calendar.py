import datetime as dt

import pytest

from featurepanel.operators.calendar import Calendar, expand_calendar, load_calendar, parse_calendars

D = dt.date
AS_COMPUTED = Calendar("as_computed", D(1984, 1, 1), D(1987, 1, 1), 7)
AS_MEANT = Calendar("as_meant", D(2020, 12, 24), D(2023, 12, 24), 7)


def _expanded(spark, cal):
    one = spark.createDataFrame([(1,)], "id bigint")
    rows = expand_calendar(one, cal, year_col="year", week_col="weekofyear", index_col="idx").collect()
    return {r["date_from"]: r for r in rows}


def test_legacy_calendar(spark):
    rows = _expanded(spark, AS_COMPUTED)
    assert len(rows) == 157 and AS_COMPUTED.n_dates == 157
    assert max(rows) == D(1986, 12, 28) == AS_COMPUTED.last_date
    first = rows[D(1984, 1, 1)]
    assert (first.year, first.weekofyear, first.idx) == (1983, 52, 154)
    assert (rows[D(1986, 12, 28)].weekofyear, rows[D(1986, 12, 28)].idx) == (52, 157)
    assert sorted(d for d, r in rows.items() if r.idx in (1, 2, 3)) == [D(1984, 1, 8), D(1985, 1, 6), D(1986, 1, 5)]
    assert not [d for d, r in rows.items() if r.weekofyear == 53]


def test_meant_calendar(spark):
    rows = _expanded(spark, AS_MEANT)
    assert len(rows) == 157 and max(rows) == D(2023, 12, 21)
    assert (rows[D(2020, 12, 24)].weekofyear, rows[D(2020, 12, 24)].idx) == (52, 154)
    assert (rows[D(2023, 12, 21)].weekofyear, rows[D(2023, 12, 21)].idx) == (51, 153)
    assert [d for d, r in rows.items() if r.weekofyear == 53] == [D(2020, 12, 31)]
    assert (rows[D(2020, 12, 31)].year, rows[D(2020, 12, 31)].weekofyear) == (2020, 53)
    assert sorted(r.idx for r in rows.values()) == list(range(1, 158))


def test_calendar_of_30000_days(spark):
    people = spark.createDataFrame([(1,), (None,)], "id bigint")
    days = Calendar("daily", D(1950, 1, 1), D(1950, 1, 1) + dt.timedelta(days=29_999), 1)
    rows = expand_calendar(people, days, year_col="year", index_col="idx").where("id = 1").collect()
    order = sorted(rows, key=lambda r: (r.date_from.isocalendar()[1], r.date_from))
    assert len({r.date_from for r in rows}) == 30_000 and [r.idx for r in order] == list(range(1, 30_001))
    assert all((r.year, r.weekofyear) == r.date_from.isocalendar()[:2] for r in rows)


def test_only_inputs_with_few_partitions_are_shuffled(spark):
    plans = [expand_calendar(spark.range(0, 100, 1, n), AS_MEANT)._jdf.queryExecution().toString() for n in (1, 64)]
    assert ["Exchange RoundRobin" in plan for plan in plans] == [True, False]


def test_equal_bounds_and_invalid_calendars(spark):
    assert Calendar("one", D(2021, 6, 17), D(2021, 6, 17), 7).n_dates == 1
    with pytest.raises(ValueError):
        Calendar("rev", D(2023, 1, 1), D(2022, 1, 1), 7)
    with pytest.raises(ValueError):
        Calendar("zero", D(2021, 1, 1), D(2022, 1, 1), 0)


def test_load_calendar_rejects_bad_definitions(spark):
    defs = spark.createDataFrame(
        [
            ("good", " 2021-01-07", "2021-03-04\t", 7),
            ("rev", "2023-01-01", "2022-01-01", 7),
            ("bad_day", "2021-02-30", "2021-06-01", 7),
            ("no_step", "2021-01-07", "2021-03-04", None),
            ("bare", "1984", "1987", 7),
        ],
        "cal_name string, start_text string, end_text string, step_days int",
    )
    cal = load_calendar(defs, "good")
    assert (cal.start, cal.end, cal.n_dates, cal.last_date) == (D(2021, 1, 7), D(2021, 3, 4), 9, D(2021, 3, 4))
    assert load_calendar(defs, "bare").last_date == D(1986, 12, 28)
    for name in ("rev", "bad_day", "no_step", "missing"):
        with pytest.raises(ValueError):
            load_calendar(defs, name)
    reasons = {r.cal_name: r.reason for r in parse_calendars(defs).collect()}
    assert reasons == {"good": "ok", "rev": "reversed", "bad_day": "bad_start", "no_step": "bad_step", "bare": "ok"}
