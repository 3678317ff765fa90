"""Reproducible pseudo-random numbers from a seed and row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurepanel.functions._util import as_col

# 13 hex digits = 52 bits, exactly representable in a double.
HEX_DIGITS = 13
TWO_POW_52 = float(2**52)


def key_text(col) -> Column:
    """Text form of one key part: dates as yyyy-MM-dd, integers in decimal."""
    return as_col(col).cast("string")


def escaped_text(col) -> Column:
    """Text of a string key part with ``\\`` and ``|`` escaped, so that keys
    joined by ``|`` cannot collide (``'a|b', 'c'`` vs ``'a', 'b|c'``).
    Integer and date text never contains either character, so escaping
    changes nothing for them."""
    text = as_col(col).cast("string")
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def seeded_uniform(seed, *keys, escape: bool = False) -> Column:
    """U(seed, keys): a uniform number in [0, 1) from the seed and keys only.

    The text ``'seed|k1|k2...'`` is hashed with MD5; its first 13 hex digits,
    read as an integer, are divided by 2^52.  The value is independent of
    partitioning, order and run, unlike ``rand(seed)``.  A NULL key part
    gives NULL rather than silently hashing a shorter text.

    ``seed`` may be an int or a Column (e.g. a per-feature salt).  Set
    ``escape`` when a key part is free text that may contain ``|``.
    """
    if not keys:
        raise ValueError("seeded_uniform needs at least one key column")
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else as_col(seed).cast("string")
    parts = [seed_col]
    for k in keys:
        parts.extend([F.lit("|"), escaped_text(k) if escape else key_text(k)])
    digest = F.md5(F.concat(*parts))
    as_int = F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")
    return as_int.cast("double") / F.lit(TWO_POW_52)
