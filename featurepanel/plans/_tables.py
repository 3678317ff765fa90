"""Loading the panel tables and the named calendar from a folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from featurepanel.operators.calendar import Calendar, load_calendar
from featurepanel.sources.datasets import read_table

# Calendar definitions the jobs use, by name in the calendars table.
PANEL_CALENDAR = "weekly_as_meant"
LEGACY_CALENDAR = "weekly_as_computed"

# The weeks of generated panels.
SYNTHETIC_CALENDAR = Calendar("synthetic", date(1984, 1, 1), date(1987, 1, 1), 7)

# Features of the weekly panel, in column order.
PANEL_FEATURES = ("feat_0", "feat_1", "feat_2", "feat_3", "feat_4")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def calendar(spark: SparkSession, folder: str, name: str = PANEL_CALENDAR) -> Calendar:
    return load_calendar(read_table(spark, folder, "calendars"), name)
