"""Date expressions: tolerant parsing of typed dates, ISO 8601 weeks, UTC
dates of instants and validated date sequences.

All of them are null-safe and never raise on bad input, also with ANSI
mode on, so a bad row cannot fail a job over billions of good ones.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurepanel.functions._util import as_col
from featurepanel.functions.keys import trim_blanks

MICROS_PER_DAY = 86_400_000_000

# Reasons a calendar definition is rejected, in the order they are checked.
CALENDAR_REASONS = ("bad_start", "bad_end", "bad_step", "reversed")


def parse_date_text(col) -> Column:
    """Parse typed date text to a date.

    Blanks and tabs around the text are ignored.  ``yyyy-MM-dd`` gives that
    date and a bare four-digit year gives 1 January of that year.  Anything
    else -- impossible dates such as 2021-02-30 included -- gives NULL.
    """
    t = trim_blanks(col)
    return (
        F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"^[0-9]{4}$"), F.try_to_date(t, "yyyy"))
    )


def iso_week(col) -> Column:
    """ISO 8601 week number (1..53) of a date; weeks start on Monday."""
    return F.weekofyear(as_col(col)).cast("int")


def iso_year(col) -> Column:
    """ISO 8601 week-based year of a date (2021-01-01 is in 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), as_col(col)).cast("int")


def utc_date(col) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works on epoch microseconds with floor division, so instants before
    1970 land on the right day too.
    """
    micros = F.unix_micros(as_col(col))
    day = F.lit(MICROS_PER_DAY)
    days = F.call_function("div", micros - F.pmod(micros, day), day)
    return F.date_from_unix_date(days.cast("int"))


def calendar_problem(start_date, end_date, step_days) -> Column:
    """First problem of a calendar definition, or ``'ok'``.

    Checked in order: ``bad_start`` (start is NULL), ``bad_end`` (end is
    NULL), ``bad_step`` (step NULL or below 1), ``reversed`` (end before
    start).  Equal bounds are valid.
    """
    s, e, st = as_col(start_date), as_col(end_date), as_col(step_days)
    return (
        F.when(s.isNull(), F.lit("bad_start"))
        .when(e.isNull(), F.lit("bad_end"))
        .when(st.isNull() | (st < 1), F.lit("bad_step"))
        .when(e < s, F.lit("reversed"))
        .otherwise(F.lit("ok"))
    )


def valid_date_sequence(start_date, end_date, step_days) -> Column:
    """Array of dates start, start+step, ... up to end, or NULL when the
    definition is invalid.  ``end`` is included only if a step lands on it.

    The problem check runs first, so ``sequence`` never sees reversed bounds
    or a zero step (which would raise).
    """
    s, e, st = as_col(start_date), as_col(end_date), as_col(step_days)
    ok = calendar_problem(s, e, st) == F.lit("ok")
    step = F.make_dt_interval(days=F.when(ok, st).otherwise(F.lit(1)))
    return F.when(ok, F.sequence(s, e, step))
