"""Every job against its reference SQL, on the small tables and on the
odd copy (nulls, repeated rows and repeated keys)."""

import pytest
from pyspark.sql import functions as F

from featurepanel.plans import coverage, history, merges, panels, quality, reference_sql, storage, streams, summaries
from tests.oracle import duckdb_rows

JOBS = {
    "coverage_audit": coverage.coverage_audit_job,
    "audit_workflow": coverage.audit_workflow,
    "week_aligned_coverage": coverage.week_aligned_coverage,
    "coverage_by_feature": coverage.coverage_by_feature,
    "entity_coverage_detail": coverage.entity_coverage_detail,
    "weekly_coverage": coverage.weekly_coverage,
    "calendar_coverage_audit": coverage.calendar_coverage_audit,
    "feature_values_coverage": coverage.feature_values_coverage,
    "coverage_by_segment": coverage.coverage_by_segment,
    "null_predicates": coverage.null_predicates,
    "case_when": coverage.case_when,
    "broadcast_left_join": coverage.broadcast_left_join,
    "count_distinct": coverage.count_distinct,
    "conditional_count_distinct": coverage.conditional_count_distinct,
    "conditional_row_count": coverage.conditional_row_count,
    "project_rename": coverage.project_rename,
    "generated_panel_audit": coverage.generated_panel_audit,
    "feature_drift": history.feature_drift,
    "point_in_time_features": history.point_in_time_features,
    "trailing_feature_panel": history.trailing_feature_panel,
    "interpolated_panel": history.interpolated_panel,
    "coverage_gaps": coverage.coverage_gaps,
    "incremental_coverage": coverage.incremental_coverage,
    "feature_correlation": summaries.feature_correlation,
    "stratified_member_sample": summaries.stratified_member_sample,
    "synthetic_panel": panels.synthetic_panel,
    "member_panel": panels.member_panel,
    "calendar_expand": panels.calendar_expand,
    "panel_key": panels.panel_key,
    "feature_columns": panels.feature_columns,
    "spec_driven_features": panels.spec_driven_features,
    "seeded_uniform": panels.seeded_uniform_job,
    "entity_range": panels.entity_range,
    "entity_row_number": panels.entity_row_number,
    "iso_week": panels.iso_week_job,
    "cast_key": panels.cast_key,
    "derive_column": panels.derive_column,
    "parse_date": panels.parse_date,
    "date_sequence": panels.date_sequence,
    "explode_array": panels.explode_array,
    "calendar_validation": panels.calendar_validation,
    "parquet_scan": storage.parquet_scan,
    "object_store_scan": storage.object_store_scan,
    "parquet_sink": storage.parquet_sink,
    "object_store_sink": storage.object_store_sink,
    "save_modes": storage.save_modes,
    "temp_view_sql": storage.temp_view_sql,
    "sql_source": storage.sql_source,
    "sql_to_pandas": storage.sql_to_pandas_table,
    "local_table": storage.local_table,
    "empty_typed_table": storage.empty_typed_table,
    "limit_preview": storage.limit_preview,
    "panel_key_violations": quality.panel_key_violations,
    "off_calendar_rows": quality.off_calendar_rows,
    "orphan_scores": quality.orphan_scores,
    "feature_values_ingest": quality.feature_values_ingest,
    "weekly_feature_panel": quality.weekly_feature_panel,
    "feature_values_merge": merges.feature_values_merge,
    "weekly_panel_upsert": merges.weekly_panel_upsert,
    "panel_snapshots": merges.panel_snapshots,
    "stream_microbatch": streams.stream_microbatch,
    "stream_dedupe": streams.stream_dedupe,
    "stream_ingest_quarantine": streams.stream_ingest_quarantine,
    "stream_coverage_counts": streams.stream_coverage_counts,
    "stream_calendar_expand": streams.stream_calendar_expand,
    "stream_feature_values_merge": streams.stream_feature_values_merge,
    "stream_weekly_panel": streams.stream_weekly_panel,
}


# The odd copy: long-running generators are covered on the small tables.
ODD = sorted(set(JOBS) - {"synthetic_panel", "member_panel", "calendar_expand", "stream_calendar_expand"})


def test_approx_coverage_audit_within_bounds(spark, medium):
    got = coverage.approx_coverage_audit_job(spark, medium).collect()[0]
    _, exact = duckdb_rows(reference_sql("audit_workflow"), medium)
    exact = exact[0]
    assert got.rows_missing == exact[3] and got.rows_present == exact[4]
    for g, e in zip(got[:3], exact[:3]):
        assert g == e if e <= 100 else abs(g - e) <= 0.05 * e


def test_approx_members_per_feature(spark, medium):
    got = {r.feature: r.members_est for r in quality.approx_members_per_feature(spark, medium).collect()}
    _, exact = duckdb_rows(
        """SELECT s.feature, count(DISTINCT f.member_id) FROM feature_specs s
           LEFT JOIN feature_values f ON lower(trim(f.feature, ' ' || chr(9))) = s.feature
             AND f.value IS NOT NULL AND NOT isnan(f.value)
           GROUP BY s.feature""",
        medium,
    )
    assert set(got) == {f for f, _ in exact}
    for f, e in exact:
        assert got[f] == e if e <= 100 else abs(got[f] - e) <= 0.05 * e


def test_trailing_active_members(spark, medium):
    got = {r.date_from: (r.active_4, r.active_13, r.active_52) for r in summaries.trailing_active_members(spark, medium).collect()}
    _, exact = duckdb_rows(
        """WITH a AS (SELECT DISTINCT member_id AS m, ((obs_ts AT TIME ZONE 'UTC')::DATE - DATE '2020-12-24') // 7 AS w
                      FROM feature_values WHERE member_id IS NOT NULL AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00')
           SELECT DATE '2020-12-24' + (7 * i)::INTEGER, count(DISTINCT m) FILTER (WHERE w > i - 4),
                  count(DISTINCT m) FILTER (WHERE w > i - 13), count(DISTINCT m)
           FROM range(157) t(i) LEFT JOIN a ON w <= i AND w > i - 52 GROUP BY i""",
        medium,
    )
    assert set(got) == {day for day, *_ in exact}
    off = [abs(g - e) / max(e, 1) for day, *counts in exact for g, e in zip(got[day], counts, strict=True) if abs(g - e) > 1]
    assert sum(x > 0.03 for x in off) <= 0.05 * 3 * 157 and max(off, default=0) <= 0.1


def test_panel_dedupe(spark, odd):
    out = quality.panel_dedupe(spark, odd)
    raw = spark.read.parquet(f"{odd}/activity_panel.parquet")
    assert out.columns == raw.columns
    keys = raw.where(F.col("id").isNotNull() & F.col("date_from").isNotNull()).select("id", "date_from").distinct()
    assert out.count() == keys.count() == out.select("id", "date_from").distinct().count()
    # Every kept row is one of the input rows.
    assert out.exceptAll(raw).count() == 0


VALID_OBS = """
    SELECT lower(trim(feature, ' ' || chr(9))) AS feature_key, obs_ts, ingested_at,
           (obs_ts AT TIME ZONE 'UTC')::DATE AS d
    FROM feature_values
    WHERE member_id IS NOT NULL
      AND lower(trim(feature, ' ' || chr(9))) IN (SELECT feature FROM feature_specs)
      AND obs_ts >= TIMESTAMPTZ '2020-12-24 00:00:00+00' AND obs_ts < TIMESTAMPTZ '2023-12-28 00:00:00+00'
"""


def test_stream_weekly_counts_late(spark, small):
    out = streams.stream_weekly_counts_late(spark, small)
    assert out.columns == ["week_start", "feature_key", "n_obs"]
    rows = out.collect()
    assert rows and all(r.week_start.weekday() == 3 for r in rows)  # Thursdays
    # One micro-batch: nothing is late, so every emitted week holds its exact count.
    _, exact = duckdb_rows(
        f"""SELECT DATE '2020-12-24' + (7 * ((d - DATE '2020-12-24') // 7))::INTEGER AS week_start,
                   feature_key, count(*) FROM ({VALID_OBS}) GROUP BY 1, 2""",
        small,
    )
    exact = {(w, k): n for w, k, n in exact}
    assert {(r.week_start, r.feature_key): r.n_obs for r in rows}.items() <= exact.items()


def test_feature_lateness(spark, small):
    got = {r.feature: r for r in quality.feature_lateness(spark, small).collect()}
    _, exact = duckdb_rows(
        f"""SELECT s.feature, count(o.feature_key),
                   avg(CASE WHEN epoch(o.ingested_at) - epoch(o.obs_ts) > 7 * 86400 THEN 1.0 ELSE 0.0 END),
                   max((epoch(o.ingested_at) - epoch(o.obs_ts)) / 3600.0),
                   list((epoch(o.ingested_at) - epoch(o.obs_ts)) / 3600.0 ORDER BY o.obs_ts)
            FROM feature_specs s LEFT JOIN ({VALID_OBS}) o ON o.feature_key = s.feature GROUP BY 1""",
        small,
    )
    assert set(got) == {e[0] for e in exact}
    for feature, n, share, mx, lags in exact:
        g = got[feature]
        assert g.n_obs == n
        if n == 0:
            continue
        assert abs(g.share_late_7d - share) < 1e-9 and abs(g.lag_max_h - mx) < 1e-6
        lags = sorted(x for x in lags if x is not None)
        rank = sum(1 for x in lags if x <= g.lag_p50_h)
        assert abs(rank - 0.5 * n) <= max(2, 0.01 * n)


def test_summary_audit_equals_direct_join(spark, odd):
    summary = coverage.audit_workflow(spark, odd).collect()
    direct = coverage.direct_audit(spark, odd).collect()
    assert [tuple(r) for r in summary] == [tuple(r) for r in direct]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_plan_prunes_and_pushes_down(spark, small):
    plan = _plan(coverage.coverage_audit_job(spark, small))
    assert "ReadSchema: struct<id:bigint,feat_1:double>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan
    assert "IsNotNull(id)" in plan
    assert "Expand" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_calendar_jobs_do_not_shuffle_the_expansion(spark, small):
    plan = _plan(panels.calendar_expand(spark, small))
    assert "Generate inline" in plan
    assert "Window" not in plan and "Join" not in plan
    grid = _plan(coverage.calendar_coverage_audit(spark, small))
    assert "Generate" not in grid  # the member x week grid is never built


def test_no_python_udfs_anywhere(spark, small):
    for name in ("weekly_feature_panel", "entity_row_number", "feature_values_ingest", "spec_driven_features"):
        plan = _plan(JOBS[name](spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.fixture(scope="module")
def empty_tables(spark, small):
    """The small tables with members, both panels and feature_values emptied."""
    import os
    import shutil
    import tempfile

    folder = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for name in os.listdir(small):
        shutil.copy(os.path.join(small, name), os.path.join(folder, name))
    for t in ("members", "activity_panel", "score_panel", "feature_values"):
        staged = tempfile.mkdtemp(prefix="empty-part-", dir="/tmp") + "/t"
        spark.read.parquet(os.path.join(small, f"{t}.parquet")).limit(0).coalesce(1).write.parquet(staged)
        part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
        os.remove(os.path.join(folder, f"{t}.parquet"))
        shutil.copy(os.path.join(staged, part), os.path.join(folder, f"{t}.parquet"))
    return folder
