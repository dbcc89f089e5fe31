"""Join helpers: size-checked broadcasts.

A dimension is broadcast only after a bounded row count proves it small; past
the bound the join is left to Spark, which picks a sort-merge join and, with
adaptive execution, may still switch to a broadcast at run time from measured
shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension table is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each partition sends only its count."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small, else return it as is."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
