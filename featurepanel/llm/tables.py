"""Intermediate tables of corpus operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurepanel.sources.workspace import new_workspace


def stored(df: DataFrame, label: str = "step") -> DataFrame:
    """Write a table to the shared folder and read it back.  Unlike after a
    checkpoint, Spark then knows its size and can choose joins by it."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, key: str, log_bits: int = 26) -> Callable[[Column], Column]:
    """A test whether a hash may be in column ``key`` (long, not null): true for
    all hashes that are, and for few others.

    It lets large rows that will not find a partner stay out of a join's shuffle.
    A bit stands for each remainder of the hashes, so the filter has a fixed size;
    with very many keys it lets more rows through, but never loses one.
    """
    places = keys.select(F.col(key).bitwiseAND(F.lit((1 << log_bits) - 1)).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toPandas()
    bits = np.zeros(1 << (log_bits - 6), dtype=np.int64)
    bits[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf(returnType="boolean")
    def may_hold(hashes: pa.Array) -> pa.Array:
        place = hashes.fill_null(0).to_numpy(zero_copy_only=False) & ((1 << log_bits) - 1)
        return pa.array((shared.value[place >> 6] >> (place & 63)) & 1 == 1, mask=~hashes.is_valid().to_numpy(zero_copy_only=False))

    return lambda hashes: F.coalesce(may_hold(hashes), F.lit(False))
