"""Deduplicate to one row per key by arrival order.

These operators use partial aggregation before the shuffle, so a hot key costs only one shuffled row per task.
Every column of the selected row is carried through, so prune unneeded columns first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "arrival"
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key."""
    return _select_per_key(df, keys, "min_by", order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "arrival"
) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key."""
    return _select_per_key(df, keys, "max_by", order_by)


def _select_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    non_key_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = F.expr(
        f"{agg_func}(struct({non_key_columns}), {order_by}) AS picked"
    )
    return df.groupBy(*keys).agg(selected_row).selectExpr(*keys, "picked.*")
