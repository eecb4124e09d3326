"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import config
from salesmart.plans.storage import checkpoint_dir


def bounded_broadcast(df: DataFrame, max_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast only if it holds at most `max_rows` rows.

    The check reads at most max_rows + 1 rows. Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join, with adaptive execution
    free to split skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def checked_broadcast_of_derived(df: DataFrame, max_rows: int = config.MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a small table derived from large inputs, behind the same row check.

    The table is written once to the shared checkpoint folder, so the size
    check and the join read the stored rows instead of deriving them twice.
    """
    return bounded_broadcast(stored_once(df), max_rows)


def stored_once(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder, for a frame that is read more than once."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def same_key(left: str, right: str, columns: Sequence[str]) -> Column:
    """Join condition between two aliased frames whose keys may be NULL; NULLs are equal."""
    return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))
