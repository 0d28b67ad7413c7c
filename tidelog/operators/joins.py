"""Joining records to small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import new_work_dir
from ..sources.tables import write_and_read

# Largest lookup side (rows) that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a lookup side for broadcast after checking its size.

    Lookups such as topic settings or a group's topics join on keys with
    few values (the topic), so a shuffle join would send every record of a
    topic to one task. The row count is checked first (a cheap job on a
    small table); above the limit the join is left to adaptive execution,
    which splits skewed partitions.
    """
    if lookup.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(lookup)
    return lookup


def computed_once(lookup: DataFrame) -> DataFrame:
    """A lookup that is itself a result over large tables: written first, so
    that neither counting nor joining it computes it again."""
    return broadcast_if_small(write_and_read(lookup, new_work_dir(lookup.sparkSession, "lookup")))
