"""Reproducible synthetic features.

Feature ``feat_i`` is ``U(seed + i, keys) * scale * (i + 1)``, where ``U`` is
the hashed uniform of ``featurepanel.functions.seeded_uniform``.  Values
depend only on the seed and the row's key, so any partitioning, any order
and any rerun give the same numbers -- which ``rand(seed)`` cannot promise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurepanel.functions.hashing import seeded_uniform


def _needs_escape(df: DataFrame, keys: Sequence[str]) -> bool:
    types = dict(df.dtypes)
    return any(types.get(k) == "string" for k in keys)


def with_features(
    df: DataFrame,
    n: int,
    keys: Sequence[str] = (),
    seed: int = 1,
    prefix: str = "feat_",
    scale: float = 100.0,
    method: str = "hash",
) -> DataFrame:
    """Add ``prefix0 .. prefix{n-1}``; feature ``i`` lies in
    ``[0, scale * (i + 1))`` and uses seed ``seed + i``.

    ``method='hash'`` (the default) hashes the row's ``keys``, so values
    are reproducible under any partitioning.  ``method='rand'`` uses
    ``rand(seed + i)`` for tables without a key; its values depend on the
    partitioning.  Columns of the same name are replaced; ``n <= 0`` returns
    ``df`` as is.  All features are added in one projection.
    """
    if n <= 0:
        return df
    if method not in ("hash", "rand"):
        raise ValueError(f"unknown method {method!r}; expected 'hash' or 'rand'")
    if method == "hash" and not keys:
        raise ValueError("hashed features need key columns; use method='rand' for keyless tables")
    escape = method == "hash" and _needs_escape(df, keys)

    def draw(i: int):
        if method == "rand":
            return F.rand(seed + i)
        return seeded_uniform(seed + i, *keys, escape=escape)

    return df.withColumns({f"{prefix}{i}": draw(i) * F.lit(scale * (i + 1)) for i in range(n)})


def spec_features(
    df: DataFrame,
    specs: DataFrame,
    key: str,
    feature_col: str = "feature",
    salt_col: str = "salt",
    scale_col: str = "scale",
    retired_col: str | None = "retired",
) -> DataFrame:
    """Long-form synthetic values: one row per input row and active spec,
    with ``feature`` and ``value = U(salt, key) * scale``.

    A subquery returns the registry as one array, which every row explodes, so
    the expansion is a narrow step rather than a join against every input row.
    """
    active = specs
    if retired_col:
        active = active.where(~F.coalesce(F.col(retired_col), F.lit(False)))
    spec = F.struct(
        F.col(feature_col).cast("string").alias("_feature"),
        F.col(salt_col).cast("int").alias("_salt"),
        F.col(scale_col).cast("double").alias("_scale"),
    )
    exploded = df.select(F.col(key), F.inline(active.agg(F.collect_list(spec)).scalar()))
    return exploded.select(
        F.col(key),
        F.col("_feature").alias("feature"),
        (seeded_uniform(F.col("_salt"), F.col(key), escape=_needs_escape(df, [key])) * F.col("_scale")).alias("value"),
    )
