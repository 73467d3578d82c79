"""Size checks before broadcasting.

A side is broadcast only after its row count has been measured against a bound;
beyond the bound the join stays a shuffle join (and AQE may still convert it at run
time from real shuffle sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on rows of a broadcast side (a few tens of MB of narrow rows).
MAX_BROADCAST_ROWS = 2_000_000


_MEASURED: dict[tuple, bool] = {}


def at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads no more than needed).

    The answer is remembered for the same plan over the same input files, so a
    dimension checked by several joins of one job is counted once.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _MEASURED:
        _MEASURED[key] = df.limit(max_rows + 1).count() <= max_rows
    return _MEASURED[key]


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its measured size is within ``max_rows``, else ``df`` unchanged."""
    return F.broadcast(df) if at_most(df, max_rows) else df
