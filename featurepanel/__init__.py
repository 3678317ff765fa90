"""featurepanel: build, audit and maintain weekly feature panels on Spark.

The library is a set of plain functions over ``DataFrame`` and ``Column``
that chain with ``DataFrame.transform``.  Nothing here creates or
reconfigures a ``SparkSession``; every function takes the caller's session
or DataFrames.

Subpackages:

* ``functions`` -- column expressions: date parsing, ISO weeks, hashed
  uniforms, key normalisation.
* ``sources``   -- named Parquet datasets, SQL text, driver-side lookups,
  bounded collection to pandas.
* ``operators`` -- calendar expansion, synthetic features, coverage audits,
  data-quality checks, ingestion, upserts and weekly panels.
* ``streaming`` -- restartable Structured Streaming jobs over arriving files.
* ``plans``     -- ready-made jobs that bind the operators to a folder of
  tables (``members``, ``activity_panel``, ``score_panel``,
  ``feature_values``, ``feature_specs``, ``calendars``).
"""

__version__ = "0.1.0"
