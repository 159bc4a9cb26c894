"""Compute exact global ranks using parallel sorting by regular sampling (PSRS).

1. Each task sorts its partition into a *run*.
2. Each run is sampled at a fixed stride, and evenly spaced values from the sorted samples become the *splitters*.
3. The splitters range-partition every run into *segments*. Matching segments are shuffled to one task and merged.
4. A row's rank is its position in the merged segment plus the row count of all preceding segments.

Keys are made unique first, so no segment is much more than twice the average size, regardless of ties.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.llm.rows import pack_row, unpack
from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.session import materialize

SEGMENT_ROWS = 2**22
# The query plan embeds one splitter and one prefix count per segment. Beyond this limit, segments get larger instead.
MAX_SEGMENTS = 2**18

# The low 33 bits of monotonically_increasing_id() hold the row's offset within its partition.
_OFFSET_IN_RUN = f"(key.place & {2**33 - 1})"


@dataclass(frozen=True)
class Splitters:
    """A constant, ascending array of boundary ``values`` that partition a key range into ``segments``."""

    values: Column
    segments: int

    def segment_of(self, key: Column, past_equal: bool = False) -> Column:
        """Count the splitters less than ``key`` using binary search, including equal ones if ``past_equal`` is set."""

        def advance(position: Column, step: Column) -> Column:
            splitter = F.get(self.values, position + step - 1)
            return F.when(
                splitter <= key if past_equal else splitter < key, position + step
            ).otherwise(position)

        steps = [2**power for power in reversed(range(self.segments.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)


def with_ranks(
    df: DataFrame,
    key: str,
    top: int | None = None,
    segment_rows: int = SEGMENT_ROWS,
    min_segments: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` ordered by the SQL expression ``key``, replacing any existing column of that name.

    Ties are broken by read order. Ranks greater than ``top`` are null, and segments entirely beyond ``top`` are not
    shuffled. There is one segment per ``segment_rows`` rows, with a minimum of ``min_segments`` (by default, the
    shuffle partition count); neither setting affects the ranks.
    """
    runs = _build_sorted_runs(df, key)
    n_segments = max(
        min_segments or get_shuffle_partition_count(df),
        math.ceil(runs.count() / segment_rows),
    )
    splitters = _sample_regular_splitters(runs, n_segments, segment_rows)
    segmented = runs.withColumn("segment", splitters.segment_of(F.col("key")))

    sizes = dict(segmented.groupBy("segment").count().collect())
    *offsets, n_rows = accumulate(
        (sizes.get(segment, 0) for segment in range(splitters.segments)), initial=0
    )
    top = n_rows if top is None else top
    n_top_segments = max(sum(offset < top for offset in offsets), 1)

    shuffled = segmented.filter(F.col("segment") < n_top_segments).repartitionById(
        n_top_segments, "segment"
    )
    prefix_count = F.from_json(F.lit(json.dumps(offsets)), "ARRAY<BIGINT>")[
        F.col("segment")
    ]
    rank = prefix_count + F.row_number().over(
        Window.partitionBy("segment").orderBy("key")
    )
    ranked = shuffled.withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= top, F.col("rank"))
    )
    return unpack(
        ranked.unionByName(
            segmented.filter(F.col("segment") >= n_top_segments),
            allowMissingColumns=True,
        ),
        "rank",
    )


def choose_splitters(df: DataFrame, key: str, n_segments: int) -> Splitters:
    """Choose values of the SQL expression ``key`` that split ``df`` into up to ``n_segments`` similar-sized ranges."""
    splitters = _sample_regular_splitters(
        _build_sorted_runs(df.selectExpr(f"{key} AS value"), "value"),
        n_segments,
        SEGMENT_ROWS,
    )
    return Splitters(splitters.values["value"], splitters.segments)


def _build_sorted_runs(df: DataFrame, key: str) -> DataFrame:
    """Sort within partitions and give each ``row`` a unique ``key``.

    The result is materialized because generated row IDs can change on task retry.
    """
    sorted_df = pack_row(df, "rank", value=key).sortWithinPartitions("value")
    keyed = sorted_df.selectExpr(
        "row", "struct(value, monotonically_increasing_id() AS place) AS key"
    )
    return materialize(keyed, "sorted-runs")


def _sample_regular_splitters(
    runs: DataFrame, n_segments: int, segment_rows: int
) -> Splitters:
    """Select splitters from evenly spaced samples of the sorted runs.

    There is one sample per run per segment, which can be too many for one task, so the samples are ranked recursively.
    """
    n_segments = min(n_segments, MAX_SEGMENTS)
    splitter_keys = []
    if n_segments > 1:
        n_rows, n_runs = runs.selectExpr(
            "count(*)", f"count_if({_OFFSET_IN_RUN} = 0)"
        ).first()
        stride = max(n_rows // (n_segments * max(n_runs, 1)), 2)
        samples = runs.filter(f"{_OFFSET_IN_RUN} % {stride} = {stride // 2}").select(
            "key"
        )
        n_samples = max(samples.count(), 1)
        ranked = with_ranks(samples, "key", segment_rows=segment_rows, min_segments=1)
        is_boundary = f"rank * {n_segments} DIV {n_samples} > (rank - 1) * {n_segments} DIV {n_samples}"
        splitters = ranked.filter(f"{is_boundary} AND rank < {n_samples}").select(
            "rank", F.to_json("key")
        )
        splitter_keys = [key for _, key in sorted(splitters.collect())]
    values = F.from_json(
        F.lit(f"[{','.join(splitter_keys)}]"), ArrayType(runs.schema["key"].dataType)
    )
    return Splitters(values, len(splitter_keys) + 1)
