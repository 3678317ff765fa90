"""Calendars: parsing typed definitions, validating them, and expanding
entity tables over their dates.

A calendar is ``start``, ``end`` and a step in days; its dates are start,
start + step, ... up to end, with end included only if a step lands on it.
The definitions are typed by people, so they are parsed tolerantly (blanks
around dates, bare years meaning 1 January) and checked before use.

Expansion repeats every input row once per calendar date.  The dates, ISO keys
and in-calendar index are computed once by Spark, as a subquery that returns the
whole calendar as one array, and each row explodes that array.  That is a narrow,
code-generated step: no shuffle, no join and no window over the (large)
expanded table, however long the calendar is.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurepanel.functions.dates import (
    calendar_problem,
    iso_week,
    iso_year,
    parse_date_text,
    valid_date_sequence,
)

@dataclass(frozen=True)
class Calendar:
    """A validated calendar definition."""

    name: str
    start: _dt.date
    end: _dt.date
    step_days: int

    def __post_init__(self):
        if self.step_days is None or self.step_days < 1:
            raise ValueError(f"calendar {self.name!r}: step must be >= 1 day, got {self.step_days!r}")
        if self.end < self.start:
            raise ValueError(f"calendar {self.name!r}: end {self.end} is before start {self.start}")

    @property
    def n_dates(self) -> int:
        return (self.end - self.start).days // self.step_days + 1

    @property
    def last_date(self) -> _dt.date:
        return self.start + _dt.timedelta(days=self.step_days * (self.n_dates - 1))


def parse_calendars(
    calendars: DataFrame,
    start_col: str = "start_text",
    end_col: str = "end_text",
    step_col: str = "step_days",
) -> DataFrame:
    """Add ``start_date``, ``end_date``, ``reason``, ``valid``, ``dates``,
    ``n_dates`` and ``last_date`` to a table of calendar definitions.

    ``reason`` is the first problem (bad_start, bad_end, bad_step, reversed)
    or ``ok``; ``dates`` and its summaries are NULL for invalid rows.
    """
    s = parse_date_text(F.col(start_col))
    e = parse_date_text(F.col(end_col))
    parsed = calendars.withColumns({"start_date": s, "end_date": e})
    reason = calendar_problem(F.col("start_date"), F.col("end_date"), F.col(step_col))
    dates = valid_date_sequence(F.col("start_date"), F.col("end_date"), F.col(step_col))
    return (
        parsed.withColumns({"reason": reason, "dates": dates})
        .withColumn("valid", F.col("reason") == F.lit("ok"))
        .withColumn("n_dates", F.size("dates").cast("int"))
        .withColumn("n_dates", F.when(F.col("dates").isNotNull(), F.col("n_dates")))
        .withColumn("last_date", F.element_at("dates", -1))
    )


def load_calendar(calendars: DataFrame, name: str, name_col: str = "cal_name") -> Calendar:
    """Fetch one named calendar definition and validate it.

    Raises ``ValueError`` when the name is missing or repeated, or when the
    bounds do not parse, are reversed, or the step is not a positive number
    of days -- before anything is expanded.
    """
    rows = (
        parse_calendars(calendars.where(F.col(name_col) == F.lit(name)))
        .select("start_date", "end_date", "step_days", "reason")
        .limit(2)
        .collect()
    )
    if len(rows) != 1:
        raise ValueError(f"expected exactly one calendar named {name!r}, found {len(rows)}")
    r = rows[0]
    if r["reason"] != "ok":
        raise ValueError(f"calendar {name!r} is invalid: {r['reason']}")
    return Calendar(name, r["start_date"], r["end_date"], int(r["step_days"]))


def calendar_frame(spark: SparkSession, cal: Calendar) -> DataFrame:
    """The calendar's dates as a small table: ``date_from``, ``year`` (ISO
    week-year), ``weekofyear`` (ISO week) and ``idx``, the date's position
    when the calendar is ordered by ``(weekofyear, date_from)``."""
    d = F.date_add(F.lit(cal.start), (F.col("id") * cal.step_days).cast("int"))
    frame = spark.range(0, cal.n_dates, 1, 1).select(d.alias("date_from"))
    frame = frame.withColumns({"year": iso_year("date_from"), "weekofyear": iso_week("date_from")})
    order = Window.partitionBy(F.lit(0)).orderBy("weekofyear", "date_from")
    return frame.withColumn("idx", F.row_number().over(order).cast("int"))


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df``, dealt to all cores if it has fewer partitions than there are.

    Steps that multiply rows are as parallel as their input, and a small table
    of entities often is a single partition."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    # The size of a micro-batch is unknown before it runs.
    return df.repartition(cores) if df.isStreaming or df.rdd.getNumPartitions() < cores else df


def expand_calendar(
    df: DataFrame,
    cal: Calendar,
    date_col: str = "date_from",
    year_col: str | None = None,
    week_col: str | None = "weekofyear",
    index_col: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Repeat every row of ``df`` once per calendar date.

    Adds ``date_col`` and, when named, the ISO week-year, the ISO week and
    the row's index among its entity's rows ordered by (ISO week, date).
    ``spread`` first deals the input to all cores (see ``spread_over_cores``);
    pass False when the input is already generated with the right parallelism.
    """
    if spread:
        df = spread_over_cores(df)
    wanted = [("date_from", date_col), ("year", year_col), ("weekofyear", week_col), ("idx", index_col)]
    row = F.struct(*[F.col(src).alias(dst) for src, dst in wanted if dst])
    dates = calendar_frame(df.sparkSession, cal).agg(F.sort_array(F.collect_list(row)))
    return df.select("*", F.inline(dates.scalar()))


def with_panel_key(
    df: DataFrame,
    id_col: str = "id",
    date_col: str = "date_from",
    gid_col: str = "gid",
    year_col: str = "year",
    week_col: str = "weekofyear",
) -> DataFrame:
    """Derive the panel key ``(gid, year, weekofyear)``: the decimal text of
    the id, the ISO week-year and the ISO week of the date.

    The ISO week-year, not the calendar year, makes the key unique on weekly
    calendars: 2021-01-01 is (2020, 53), never (2021, 53).
    """
    return df.withColumns(
        {
            gid_col: F.col(id_col).cast("string"),
            year_col: iso_year(date_col),
            week_col: iso_week(date_col),
        }
    )
