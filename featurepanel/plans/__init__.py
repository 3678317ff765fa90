"""Ready-made jobs over a folder of tables.

Each job takes ``(spark, folder)``, where ``folder`` holds ``members``,
``activity_panel``, ``score_panel``, ``feature_values``, ``feature_specs``
and ``calendars`` as ``<name>.parquet``, and returns a DataFrame.  Jobs that
store results write under a fresh folder in the cluster's shared folder
(``spark.checkpoint.dir``).

Where a job's result can be stated in plain SQL, ``reference_sql(name)``
returns that SQL (DuckDB dialect, tables registered as views by name); the
tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """Reference SQL for job ``name``, or None when there is none."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
