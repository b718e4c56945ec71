"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that the jobs broadcast to every task.
DEFAULT_BROADCAST_ROWS = 100_000

def is_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it provably holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a
    shuffle join (or adaptive execution converts it at run time if the side
    turns out small).
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df
