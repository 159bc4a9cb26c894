"""Assign numeric surrogate ids to new rows without colliding with a table's existing ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

# New rows are numbered within this many hash buckets with interleaved ids, which avoids a single-partition window.
_BUCKETS = 4096
_MAX_ID = 2**63 - 1
_MIN_ID_HEADROOM = 2**48


def assign_new_ids(
    new_df: DataFrame, key: str, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``id_column`` with values that are unique per ``key`` and unused in ``existing_df``.

    The ids depend only on the keys and the existing id range, so they are deterministic across task retries. They
    ascend from the maximum existing id, with gaps, unless it is near the 64-bit limit and there is more headroom
    below the minimum.
    """
    min_id, max_id = existing_df.selectExpr(
        f"coalesce(min({id_column}), 0)", f"coalesce(max({id_column}), 0)"
    ).first()
    is_ascending = _MAX_ID - max_id >= min(_MIN_ID_HEADROOM, _MAX_ID + min_id)
    base_expr = f"{max_id}L +" if is_ascending else f"{min_id}L -"
    rank_expr = (
        f"CAST(row_number() OVER (PARTITION BY id_bucket ORDER BY {key}) - 1 AS BIGINT)"
    )
    bucketed_df = new_df.selectExpr(
        "*", f"pmod(xxhash64({key}), {_BUCKETS}) AS id_bucket"
    )
    return bucketed_df.selectExpr(
        "* EXCEPT (id_bucket)",
        f"{base_expr} ({rank_expr} * {_BUCKETS} + id_bucket + 1) AS {id_column}",
    )
