"""Column expressions used across the library; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from featurepanel.functions.dates import (
    calendar_problem,
    iso_week,
    iso_year,
    parse_date_text,
    utc_date,
    valid_date_sequence,
)
from featurepanel.functions.hashing import seeded_uniform
from featurepanel.functions.keys import feature_key, trim_blanks

__all__ = [
    "calendar_problem",
    "feature_key",
    "iso_week",
    "iso_year",
    "parse_date_text",
    "seeded_uniform",
    "trim_blanks",
    "utc_date",
    "valid_date_sequence",
]
