"""Named Parquet datasets.

A dataset ``name`` lives at ``<root>/data/<name>.<suffix>``.  ``root`` is a
workspace folder or a bucket-style URI (``gs://bucket``, ``s3a://bucket``,
``file:///path``); the layout is the same for all of them, so one reader and
one writer cover local folders and object stores.  The suffix only names
the folder -- the format is always Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# What happens when the dataset already exists (Spark's DataFrameWriter modes).
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def dataset_path(root: str, name: str, suffix: str = "parquet") -> str:
    """``<root>/data/<name>.<suffix>``; a trailing slash on root is ignored."""
    if not name or "/" in name:
        raise ValueError(f"dataset name must be a non-empty single path element, got {name!r}")
    return f"{root.rstrip('/')}/data/{name}.{suffix}"


def read_dataset(
    spark: SparkSession,
    root: str,
    name: str,
    suffix: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a named dataset; the schema comes from the Parquet footers unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(dataset_path(root, name, suffix))


def write_dataset(
    df: DataFrame,
    root: str,
    name: str,
    suffix: str = "parquet",
    mode: str = "overwrite",
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> str:
    """Write a named dataset and return its path.

    ``single_file=True`` shuffles the rows into one partition first
    (``repartition(1)``, not ``coalesce(1)``, so the upstream stages keep
    their parallelism and only the final write is serial).  Use it only for
    small outputs such as reports.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    path = dataset_path(root, name, suffix)
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table stored as ``<folder>/<name>.parquet`` (one file or folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
