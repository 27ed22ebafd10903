"""Size-checked broadcasting: broadcast a side only when its measured row count is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionaries (distinct values with codes) up to this many rows are broadcast.
DICTIONARY_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DICTIONARY_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and mark it for broadcast only when it has at most ``max_rows`` rows.

    Larger inputs are returned unmarked, so the planner falls back to a shuffle
    join (with adaptive skew splitting for hot keys). Callers pass inputs that
    are cheap to read twice: checkpointed dictionaries or cached batches.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, failing loudly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows, refusing to collect")
    return rows
