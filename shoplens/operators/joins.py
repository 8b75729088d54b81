"""Dimension joins with a checked broadcast.

A dimension (product catalog, per-partition offsets, a handful of totals) is
broadcast only after counting that it holds at most ``max_rows`` rows; the
count stops reading once the bound is passed. Larger inputs fall back to a
shuffled join, which adaptive execution can still re-plan or split for skew.

A dimension computed from a large table is saved before it is counted, so it is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import reliable_checkpoint, versions

# Largest dimension broadcast to every task. The product catalog stops at
# 20,000 rows per the source, so a bound of 1M rows leaves ample margin while
# keeping the broadcast well under executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000

# A dimension read from more files than this is taken to be computed from a large table.
STORED_FILES = 100

# Rows of a large table that one task joins, sorts and groups at a time: a few hundred MB of memory.
ROWS_PER_TASK = 500_000

# Row counts, by (plan, input files): a table is counted once until its files change.
_COUNTS: dict[tuple, int] = {}

# Proven bounds, by (plan, input files): a dimension is counted once until its files change.
_BOUNDS: dict[tuple, bool] = {}


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows; reads no more than needed."""
    key = (df.semanticHash(), versions(df.sparkSession, df.inputFiles()), max_rows)
    if key not in _BOUNDS:
        _BOUNDS[key] = df.limit(max_rows + 1).count() <= max_rows
    return _BOUNDS[key]


def row_count(df: DataFrame) -> int:
    """Rows of ``df``; for a stored table they are read from its file footers."""
    key = (df.semanticHash(), versions(df.sparkSession, df.inputFiles()))
    if key not in _COUNTS:
        _COUNTS[key] = df.count()
    return _COUNTS[key]


def join_large(left: DataFrame, right: DataFrame, on: str, how: str = "inner", *, rows: int) -> DataFrame:
    """Join two large tables, of which the larger has about ``rows`` rows, on one key.

    Beyond what one round of tasks can hold, there are more partitions instead of
    larger ones, so the memory of a task does not grow with the tables. Steps
    after the join that group by the key keep its partitions.
    """
    parts = -(-rows // ROWS_PER_TASK)
    if parts > left.sparkSession.sparkContext.defaultParallelism:
        left, right = left.repartition(parts, on), right.repartition(parts, on)
    return left.join(right, on, how)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when its size is proven small."""
    if len(dim.inputFiles()) > STORED_FILES:
        dim = reliable_checkpoint(dim)
    if has_at_most(dim, max_rows):
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)
