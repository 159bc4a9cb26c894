"""Mix sources to target weights by Poisson resampling.

A source of size ``S`` with target share ``w`` of an output of size ``B`` has the sampling rate ``w * B / S``. The
number of copies of each of its documents is Poisson-distributed with that mean. Draws are derived from a hash of the
document, so tasks need no coordination and a retried task emits the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import stable_fraction
from skyledger.llm.rows import pack_row, unpack
from skyledger.operators.joins import join_lookup, split_by_bloom_filter
from skyledger.operators.sequences import with_blockwise_windows
from skyledger.session import materialize

TEXT_BYTES = "octet_length(text)"

# Maximum number of duplicates of a row numbered in a single window partition.
_REPEAT_BATCH_SIZE = 4096


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = TEXT_BYTES,
    seed: int = 42,
) -> DataFrame:
    """Upsample or downsample each ``source`` to its target share, and shuffle the result globally.

    Target shares come from :func:`compute_sampling_rates`. The output has the input columns plus a zero-based ``copy``
    and the ``shuffle_key`` it is sorted by; these two overwrite input columns of the same names.

    A null source is treated as a separate source. Null or empty text has size 0 but is sampled at its source's rate.
    Rows with the same ID and text, including nulls, are numbered in read order, then sampled and shuffled as distinct
    documents. Texts are copied in full, regardless of length. Row order is unspecified when 64-bit keys collide. Empty
    input returns an empty DataFrame.
    """
    rates = compute_sampling_rates(
        documents, weights, temperature=temperature, epochs=epochs, size=size
    )
    rate_lookup = rates.filter("rate > 0").selectExpr(
        "struct(source) AS source", "rate"
    )
    packed = pack_row(
        documents,
        "copy",
        "shuffle_key",
        source="struct(source)",
        identity="xxhash64(doc_id, text)",
    )
    sources = documents.selectExpr("struct(source) AS source")
    sampled = (
        join_lookup(
            _assign_duplicate_ids(packed),
            rate_lookup,
            ["source"],
            "identity",
            "inner",
            key_source=sources,
        )
        .selectExpr(
            "row",
            "identity",
            f"{poisson_quantile('rate', stable_fraction('identity', seed))} AS copies",
        )
        .selectExpr(
            "row",
            "identity",
            "explode(IF(copies > 0, sequence(0, copies - 1), array())) AS copy",
        )
        .withColumn("shuffle_key", F.xxhash64("identity", "copy", F.lit(seed)))
    )
    return unpack(sampled, "copy", "shuffle_key").orderBy("shuffle_key")


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: str = TEXT_BYTES,
) -> DataFrame:
    """Return the total ``size``, target output ``share`` and sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights`` if given, with unlisted sources weighted 0, and otherwise to
    ``size ** (1 / temperature)``. A source of size 0 gets share 0. ``size`` is a SQL expression, such as a token count,
    or ``1`` to mix by document count. The expected output size is ``epochs`` times the input size.
    """
    if min(temperature, epochs) <= 0 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "temperature and epochs must be positive, and weights finite and not negative"
        )
    sizes = documents.groupBy("source").agg(F.expr(f"coalesce(sum({size}), 0) AS size"))
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        map_args = [
            F.lit(arg)
            for name, value in weights.items()
            if name is not None
            for arg in (name, float(value))
        ]
        source_weight = F.create_map(*map_args).cast("map<string, double>")[
            F.col("source")
        ]
        weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        ).otherwise(source_weight)
    weighted = materialize(
        sizes.withColumn("weight", F.zeroifnull(F.when(F.col("size") > 0, weight))),
        "source-sizes",
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = F.zeroifnull(F.try_divide(share * epochs * float(total_size or 0), "size"))
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def poisson_quantile(mean: str, probability: str) -> str:
    """Build SQL for the smallest count at which the Poisson CDF exceeds ``probability``. ``mean`` must be positive.

    ``exp(-mean)`` underflows for large means, so probability masses are computed relative to the first count in a
    truncated range and compared with their total. The probability outside that range is below double precision.
    """
    min_count = f"CAST(greatest({mean} - 9 * sqrt({mean}), 0) AS INT)"
    counts = f"sequence({min_count} + 1, CAST({mean} + 9 * sqrt({mean}) + 20 AS INT))"
    total_mass = (
        f"aggregate({counts}, named_struct('mass', 1D, 'total', 0D),"
        f" (s, k) -> named_struct('mass', s.mass * {mean} / k, 'total', s.total + s.mass)).total"
    )
    return (
        f"aggregate({counts}, named_struct('mass', 1D, 'rest', {probability} * {total_mass}, 'count', {min_count}),"
        f" (s, k) -> IF(s.mass > s.rest, s,"
        f" named_struct('mass', s.mass * {mean} / k, 'rest', s.rest - s.mass, 'count', k))).count"
    )


def _assign_duplicate_ids(df: DataFrame) -> DataFrame:
    """Give each duplicate row a distinct ``identity`` so duplicates don't share one random draw and one shuffle task.

    The initial check for possible duplicates reads only the document IDs.
    """
    keyed = df.withColumn("id_hash", F.xxhash64("row.doc_id"))
    duplicate_ids = materialize(
        keyed.groupBy("id_hash").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return df
    candidates, unique_rows = split_by_bloom_filter(keyed, duplicate_ids, ["id_hash"])
    # Generated row IDs can change on task retry, so materialize them before use.
    indexed = materialize(
        candidates.withColumn("place", F.monotonically_increasing_id()), "repeated-rows"
    )
    numbered = with_blockwise_windows(
        indexed,
        ["identity"],
        ["place"],
        f"place DIV {_REPEAT_BATCH_SIZE}",
        running={"nth": "1L"},
    )
    rekeyed = numbered.withColumn(
        "identity", F.expr("IF(nth = 1, identity, xxhash64(identity, nth))")
    )
    return unique_rows.select(df.columns).union(rekeyed.select(df.columns))
