"""Tables defined from SQL text, driver-side lookups and literals, and the
two ways back to the driver: a preview and a bounded pandas collection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped view, replacing any view of that name."""
    df.createOrReplaceTempView(name)
    return df


def query(spark: SparkSession, sql: str, views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Define a table from SQL text, after registering ``views`` by name."""
    for name, df in (views or {}).items():
        register_view(df, name)
    return spark.sql(sql)


def literal_select(spark: SparkSession, **values) -> DataFrame:
    """One row of literal values, like ``SELECT 'spark' AS hello``."""
    if not values:
        raise ValueError("literal_select needs at least one column")
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()])


def local_table(
    spark: SparkSession,
    rows: pd.DataFrame | Sequence,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Turn a small driver-side table (pandas frame or list of tuples) into a
    Spark table.  Meant for lookups: the rows travel in the plan, so keep
    them small and join them with ``broadcast``."""
    return spark.createDataFrame(rows, schema=schema)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Zero rows with a declared schema; every field stays nullable."""
    return spark.createDataFrame([], schema=schema)


def entity_range(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """Dense ids ``0 .. n-1`` and their decimal text ``gid``.

    The ids are generated on the executors by ``spark.range``; nothing is
    built on the driver.
    """
    if n < 0:
        raise ValueError(f"n must be >= 0, got {n}")
    ids = spark.range(0, n, 1, num_partitions) if num_partitions else spark.range(0, n)
    return ids.select(F.col("id"), F.col("id").cast("string").alias("gid"))


def preview(df: DataFrame, n: int = 5, order: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order`` they are the first ``n`` in that order
    (a top-k, planned as ``TakeOrderedAndProject`` without a full sort)."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


class ResultTooLarge(RuntimeError):
    """Raised when a result to collect exceeds its row limit."""


def to_pandas(df: DataFrame, max_rows: int) -> pd.DataFrame:
    """Collect ``df`` to the driver as pandas, refusing results above ``max_rows``.

    Only ``max_rows + 1`` rows are ever fetched, so an unexpectedly large
    result cannot exhaust driver memory; it raises instead of truncating.
    """
    if max_rows < 0:
        raise ValueError("max_rows must be >= 0")
    pdf = df.limit(max_rows + 1).toPandas()
    if len(pdf) > max_rows:
        raise ResultTooLarge(f"result has more than {max_rows} rows; refusing to collect it")
    return pdf
