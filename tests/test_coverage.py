import random

import pytest
from pyspark.sql import functions as F

from featurepanel.operators.coverage import (
    approx_coverage_audit,
    audit_pairs,
    coverage_audit,
    coverage_detail,
)
from featurepanel.operators.joins import attach
from featurepanel.operators.panel import synthetic_panel as build_panel
from featurepanel.plans._tables import SYNTHETIC_CALENDAR

LEFT = [(1,), (1,), (2,), (3,), (4,), (None,)]
RIGHT = [(1, 10.0), (1, 20.0), (2, None), (2, 5.0), (3, None), (9, 1.0), (None, 7.0)]


def _frames(spark, left, right):
    return (
        spark.createDataFrame(left, "id bigint"),
        spark.createDataFrame(right, "id bigint, f_0 double"),
    )


def _report(df):
    r = df.collect()
    assert len(r) == 1
    return tuple(r[0])


@pytest.mark.parametrize(
    "left,right,expected",
    [
        (LEFT, RIGHT, (4, 3, 2, 4, 5)),
        (LEFT, [], (4, 4, 0, 6, 0)),
        ([], RIGHT, (0, 0, 0, None, None)),
    ],
)
def test_hand_worked_cases(spark, left, right, expected):
    l, r = _frames(spark, left, right)
    assert _report(coverage_audit(l, r, "id", "f_0")) == expected
    assert _report(audit_pairs(attach(l, r, "id"), "id", "f_0")) == expected


def test_nan_counts_as_present(spark):
    l, r = _frames(spark, [(1,), (2,)], [(1, float("nan")), (2, None)])
    assert _report(coverage_audit(l, r, "id", "f_0")) == (2, 1, 1, 1, 1)


def _brute(left, right, on_idx, by_idx):
    """Pairs built in plain Python: NULL keys never match, NaN is a value."""
    pairs = []
    for lrow in left:
        key = tuple(lrow[i] for i in on_idx)
        hits = [r for r in right if None not in key and tuple(r[i] for i in on_idx) == key]
        if hits:
            pairs.extend((lrow, r[2] is None) for r in hits)
        else:
            pairs.append((lrow, True))
    groups = {}
    for lrow, missing in pairs:
        groups.setdefault(tuple(lrow[i] for i in by_idx), []).append((lrow[0], missing))
    out = []
    for g, rows in groups.items():
        ents = {e for e, _ in rows if e is not None}
        miss = {e for e, m in rows if m and e is not None}
        pres = {e for e, m in rows if not m and e is not None}
        n_miss = sum(1 for _, m in rows if m)
        out.append((*g, len(ents), len(miss), len(pres), n_miss, len(rows) - n_miss))
    return sorted(out, key=repr)


def test_matches_brute_force_on_random_panels(spark):
    rng = random.Random(7)
    for trial in range(4):
        left = [(rng.choice([1, 2, 3, 4, 5, None]), rng.choice([10, 11, 12, None])) for _ in range(40)]
        right = [
            (rng.choice([1, 2, 3, 6, None]), rng.choice([10, 11, None]), rng.choice([1.0, None, float("nan")]))
            for _ in range(30)
        ]
        l = spark.createDataFrame(left, "id bigint, wk bigint")
        r = spark.createDataFrame(right, "id bigint, wk bigint, f double")
        for on, by in ((["id"], None), (["id", "wk"], None), (["id", "wk"], "wk")):
            got = sorted(map(tuple, coverage_audit(l, r, on, "f", entity="id", by=by).collect()), key=repr)
            on_idx = [0] if on == ["id"] else [0, 1]
            exp = _brute(left, right, on_idx, [1] if by else [])
            assert got == exp, (trial, on, by)


def test_detail_sums_match_report(spark):
    l, r = _frames(spark, LEFT, RIGHT)
    detail = {row.id: row for row in coverage_detail(l, r, "id", "f_0").collect()}
    assert detail[1].left_rows == 2 and detail[1].rows_present == 4 and detail[1].rows_missing == 0
    assert detail[2].has_missing and detail[2].has_present
    assert detail[4].rows_missing == 1 and not detail[4].has_present
    assert None not in detail


def test_approx_matches_exact_on_small_counts(spark):
    l, r = _frames(spark, LEFT, RIGHT)
    assert _report(approx_coverage_audit(l, r, "id", "f_0")) == (4, 3, 2, 4, 5)


def test_approx_report_on_a_key_wider_than_the_entity(spark):
    """Repeated keys multiply, null keys and unmatched weeks are missing."""
    l = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (None, 1), (3, None)], "id long, week int")
    r = spark.createDataFrame([(1, 1, 5.0), (1, 1, None), (2, 1, float("nan")), (None, 1, 1.0), (3, None, 1.0)], "id long, week int, f_0 double")
    assert _report(approx_coverage_audit(l, r, ["id", "week"], "f_0", entity="id")) == (3, 2, 2, 5, 3)
    assert _report(approx_coverage_audit(l.limit(0), r, ["id", "week"], "f_0", entity="id")) == (0, 0, 0, None, None)


def test_single_key_plan_has_no_expand(spark):
    l, r = _frames(spark, LEFT, RIGHT)
    plan = coverage_audit(l, r, "id", "f_0")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_attach_broadcasts_small_side(spark, tmp_path):
    l, r = _frames(spark, LEFT, RIGHT)
    # The size of stored tables is known; that of rows from Python is not.
    r.write.parquet(str(tmp_path / "right"))
    r = spark.read.parquet(str(tmp_path / "right"))
    plan = attach(l, r, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    no = attach(l, r, "id", broadcast=True, max_broadcast_bytes=3)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in no.lower() or "BroadcastHashJoin" not in no


def test_attach_keeps_unmatched_and_multiplies(spark):
    l, r = _frames(spark, LEFT, RIGHT)
    rows = attach(l, r, "id").collect()
    assert len(rows) == 2 * 2 + 2 + 1 + 1 + 1
    assert sum(1 for x in rows if x.id is None) == 1
    assert F is not None


def test_audit_of_generated_panels(spark):
    """30 entities against 5: pairs of the 5 shared ones repeat 157 x 157 times."""
    left = build_panel(spark, 30, 5, SYNTHETIC_CALENDAR)
    right = build_panel(spark, 5, 2, SYNTHETIC_CALENDAR).select("id", "feat_0")
    report = coverage_audit(left, right, on="id", feature="feat_0").head()
    assert tuple(report) == (30, 25, 5, 3925, 123245)
