"""The audit workflow: audit, store the report, read it back and query it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from featurepanel.operators.coverage import REPORT_COLUMNS, coverage_audit
from featurepanel.sources.datasets import read_dataset, write_dataset
from featurepanel.sources.tables import register_view


def audit_and_store(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    feature: str,
    root: str,
    name: str,
    entity: str | None = None,
    view: str = "coverage_report",
    preview_rows: int = 5,
) -> DataFrame:
    """Run ``coverage_audit``, store the one-row report as a single Parquet
    file at ``<root>/data/<name>.parquet`` (overwriting), reload it, register
    it as ``view`` (replacing an earlier view) and select up to
    ``preview_rows`` rows of it in SQL.

    The stored report is what later steps read: the audit's plan runs once,
    for the write, and is not recomputed for the query.
    """
    report = coverage_audit(left, right, on, feature, entity=entity).select(*REPORT_COLUMNS)
    write_dataset(report, root, name, mode="overwrite", single_file=True)
    stored = read_dataset(left.sparkSession, root, name)
    register_view(stored, view)
    cols = ", ".join(REPORT_COLUMNS)
    return left.sparkSession.sql(f"SELECT {cols} FROM {view} LIMIT {int(preview_rows)}")
