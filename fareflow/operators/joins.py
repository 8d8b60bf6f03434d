"""Join helpers for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check is one count over the (small, column-pruned) dimension. Beyond the
    bound the frame is returned unmarked and Spark plans a shuffle join, with
    adaptive execution splitting skewed keys.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
