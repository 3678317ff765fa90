"""Joins with a size-checked broadcast.

A broadcast copies one side to every executor, so it is only safe for a side
known to be small.  ``attach`` takes the planner's own estimate of its size,
which needs no job, and broadcasts only below the limit.  Above it the join is
left to the planner (sort-merge, with adaptive execution free to re-plan it and
to split skewed partitions at runtime).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default ceiling for broadcasting a side, in estimated bytes.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimised plan's estimate of the size of ``df``.  Unknown sizes are
    estimated as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def maybe_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it passes the size check, else ``df`` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def attach(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast: bool | None = True,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Equi-join ``right`` onto ``left`` on same-named key columns.

    One copy of each key column comes out.  NULL keys never match, and
    repeated keys multiply: a left row pairs with every right row of equal
    key, and with ``how='left'`` an unmatched left row appears once with
    NULLs on the right.

    ``broadcast=True`` broadcasts ``right`` if it passes the size check;
    ``False`` never broadcasts; ``None`` leaves the choice to the planner.
    """
    keys = _keys(on)
    if broadcast is True:
        right = maybe_broadcast(right, max_broadcast_bytes)
    return left.join(right, keys, how)
