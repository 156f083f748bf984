"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows above which a lookup is joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 200_000

# Row-count checks already made, per DataFrame object and bound, so a lookup
# joined several times in one plan is counted once.
_CHECKED: "WeakKeyDictionary[DataFrame, dict[int, bool]]" = WeakKeyDictionary()


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a large
    input. Beyond the bound the join is left to the planner (sort-merge join,
    with adaptive skew handling), so a lookup that grows with the data never
    gets copied to every executor.
    """
    known = _CHECKED.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if known[max_rows] else df
