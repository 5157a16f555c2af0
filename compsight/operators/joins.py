"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven to be small.

    The small side is counted first (and cached for the join); above
    ``max_rows`` the join is left to the planner as a shuffle join.
    """
    small = small.cache()
    n = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if n <= max_rows else small
    return big.join(side, on, how)
