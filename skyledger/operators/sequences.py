"""Window functions over sequences that are too large for a single task.

``Window.partitionBy(key)`` sends all rows for a key to one task. This module instead splits each sequence into
consecutive *blocks* and runs the per-key window over one summary row per block. The result gives each block a seed
row that carries the state of the preceding blocks, so the row-level windows can be partitioned by block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import to_select_exprs
from skyledger.session import materialize

_TOP_N_THRESHOLD = 10_000
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def with_blockwise_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    block_expr: str,
    *,
    previous: Mapping[str, str] | None = None,
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and ordered by ``order_cols``, which must have no ties.

    ``block_expr`` must be non-decreasing in that order and bounds the size of each window partition, e.g. the date
    of a minute-level series. Each mapping is keyed by output column name:

    * ``previous``: the expression's value in the previous row (lag), null in the first row for a key;
    * ``running``: the expression's cumulative sum, including the current row;
    * ``totals``: ``("sum" | "min" | "max", expression)`` aggregated over all rows for the key.
    """
    previous, running, totals = previous or {}, running or {}, totals or {}
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_cols)
    input_df = df.selectExpr(
        "*",
        *to_select_exprs(
            {
                "scan_block": block_expr,
                **previous,
                **running,
                **{name: expr for name, (_, expr) in totals.items()},
            }
        ),
    )

    block_summary_df = input_df.groupBy(*keys, "scan_block").agg(
        *(
            F.expr(f"max_by({name}, {_sort_key(order_cols)}) AS {name}")
            for name in previous
        ),
        *(F.expr(f"sum({name}) AS {name}") for name in running),
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in totals.items()
        ),
    )
    key_window = f"PARTITION BY {keys_sql} ORDER BY scan_block"
    seed_rows_df = block_summary_df.selectExpr(
        *keys,
        "scan_block",
        "true AS is_seed",
        *(f"lag({name}) OVER ({key_window}) AS {name}" for name in previous),
        *(
            f"sum({name}) OVER ({key_window} {_PRECEDING_ROWS_FRAME}) AS {name}"
            for name in running
        ),
        *(
            f"{agg_func}({name}) OVER (PARTITION BY {keys_sql}) AS {name}"
            for name, (agg_func, _) in totals.items()
        ),
    )

    seeded_df = (
        input_df.drop(*totals)
        .selectExpr("*", "false AS is_seed")
        .unionByName(seed_rows_df, allowMissingColumns=True)
    )
    block_window = (
        f"PARTITION BY {keys_sql}, scan_block ORDER BY is_seed DESC, {order_sql}"
    )
    windowed_df = seeded_df.selectExpr(
        *df.columns,
        "is_seed",
        *(f"lag({name}) OVER ({block_window}) AS {name}" for name in previous),
        *(
            f"sum({name}) OVER ({block_window} {_CUMULATIVE_FRAME}) AS {name}"
            for name in running
        ),
        *(
            f"first({name}) OVER ({block_window} {_CUMULATIVE_FRAME}) AS {name}"
            for name in totals
        ),
    )
    return windowed_df.filter("NOT is_seed").drop("is_seed")


def with_balanced_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``block`` by range partitioning into similarly sized blocks, for orderings with no natural block key.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    partitioned_df = df.repartitionByRange(*order_cols)
    return materialize(
        partitioned_df.withColumn("block", F.spark_partition_id()), "blocks"
    )


def slice_in_order(
    df: DataFrame,
    order_col: str,
    start: int,
    size: int,
    top_rows: int = _TOP_N_THRESHOLD,
) -> DataFrame:
    """Return ``size`` rows from offset ``start``, sorted by the unique ``order_col``, with a zero-based ``ordinal``.

    Slices within the first ``top_rows`` rows use a per-partition top-N. Larger offsets would buffer too many rows
    per task, so all rows are numbered and then filtered instead.
    """
    if start + size <= top_rows:
        slice_df = df.orderBy(order_col).offset(start).limit(size)
        array_df = slice_df.selectExpr(
            f"sort_array(collect_list(struct({order_col}, * EXCEPT ({order_col})))) AS chosen"
        )
        return array_df.selectExpr("posexplode(chosen)").selectExpr(
            f"{start}L + pos AS ordinal", "col.*"
        )
    blocks_df = with_balanced_blocks(df, [order_col]).selectExpr("*", "0 AS sequence")
    numbered_df = with_blockwise_windows(
        blocks_df, ["sequence"], [order_col], "block", running={"place": "1L"}
    )
    slice_df = numbered_df.filter(f"place > {start} AND place <= {start + size}")
    return slice_df.selectExpr("place - 1 AS ordinal", *df.columns).orderBy("ordinal")


def _sort_key(order_cols: Sequence[str]) -> str:
    """Build a sort key expression. A single column is not wrapped in a struct, so Spark can use hash aggregation."""
    return order_cols[0] if len(order_cols) == 1 else f"struct({', '.join(order_cols)})"
