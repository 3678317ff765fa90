"""Validation of raw long-form feature observations.

Rows land as senders wrote them: missing members, feature names in odd
case or with blanks, junk timestamps, re-deliveries and corrections.  The
ingest step checks each row on its own, quarantines bad rows with the first
reason that applies, and reduces good rows to the latest version of each
observation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.functions.keys import feature_key
from featurepanel.operators.calendar import Calendar
from featurepanel.operators.joins import maybe_broadcast

# Quarantine reasons, in the order they are checked.
REASONS = ("no_member", "unknown_feature", "out_of_span")

CLEAN_COLUMNS = ("obs_id", "member_id", "feature_key", "obs_ts", "value", "source", "ingested_at")


def _epoch_micros(d: _dt.date) -> int:
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp()) * 1_000_000


def calendar_span(cal: Calendar) -> tuple[_dt.date, _dt.date]:
    """The half-open UTC span ``[first date, last date + step)`` that a
    calendar's periods cover."""
    return cal.start, cal.last_date + _dt.timedelta(days=cal.step_days)


def rejection_reason(
    registered: Column,
    span: tuple[_dt.date, _dt.date],
    member_col: str = "member_id",
    ts_col: str = "obs_ts",
) -> Column:
    """First reason a row is bad, or NULL for a good row.

    ``no_member``: member id is NULL; ``unknown_feature``: ``registered`` is
    NULL for its feature name; ``out_of_span``: the instant is
    outside the half-open UTC span (compared on epoch microseconds, so the
    session time zone plays no part).
    """
    lo, hi = (_epoch_micros(d) for d in span)
    micros = F.unix_micros(F.col(ts_col))
    return (
        F.when(F.col(member_col).isNull(), F.lit("no_member"))
        .when(registered.isNull(), F.lit("unknown_feature"))
        .when(micros.isNull() | (micros < F.lit(lo)) | (micros >= F.lit(hi)), F.lit("out_of_span"))
    )


def check_observations(
    obs: DataFrame,
    specs: DataFrame,
    span: tuple[_dt.date, _dt.date],
) -> DataFrame:
    """Add ``feature_key`` (trimmed, lower-cased name) and ``reason``.

    ``specs`` is the feature registry, of any size; names in its ``feature``
    column count as known, retired ones included.
    """
    names = maybe_broadcast(specs.select(F.col("feature").alias("_registered")).distinct())
    keyed = obs.withColumn("feature_key", feature_key("feature"))
    checked = keyed.join(names, F.col("feature_key") == F.col("_registered"), "left")
    return checked.withColumn("reason", rejection_reason(F.col("_registered"), span)).drop("_registered")


def latest_versions(
    df: DataFrame,
    key: str = "obs_id",
    version: str = "ingested_at",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: its row with the greatest ``version``.

    Rows equal in key and version must be copies, so the choice is exact.
    Rows are dealt by key first: aggregating text columns sorts its input, and
    this way it does so once.
    """
    cols = list(columns or df.columns)
    rest = [c for c in cols if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    out = df.repartition(key).groupBy(key).agg(F.max_by(row, F.col(version)).alias("_row"))
    return out.select(F.col(key), *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def clean_observations(checked: DataFrame) -> DataFrame:
    """The clean table from checked rows: good rows only, latest version per
    observation, in the clean column layout (``note`` dropped)."""
    good = checked.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    return latest_versions(good, "obs_id", "ingested_at")


def quarantined(checked: DataFrame) -> DataFrame:
    """Bad rows as they arrived, with their ``reason``."""
    return checked.where(F.col("reason").isNotNull())
