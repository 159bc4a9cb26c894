"""Join strategies for skewed keys and large history tables: broadcasting, salting and Bloom filtering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import estimate_size_bytes, get_shuffle_partition_count
from skyledger.session import materialize

# Only this many of the most frequent keys are salted. Any other key holds at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 1000
# Target number of rows in each salt bucket of a hot key.
ROWS_PER_SALT_BUCKET = 50_000
# An id is hot if it appears at least _HOT_SAMPLES times in a 1-in-SAMPLE_EVERY sample of the fact table.
_HOT_SAMPLES, SAMPLE_EVERY = 50, 1000
# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size regardless of batch size.
BLOOM_FILTER_WORDS = 2**21


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``frame`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_expr: str,
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key, broadcasting a small lookup and salting a large one.

    ``row_id_expr`` distinguishes rows that share a key. ``how`` is ``left``, ``inner`` or ``left_anti``.
    ``key_source`` is an optional, cheaper DataFrame with the same keys as ``df``, used to count key frequencies.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    salt_buckets_df = compute_salt_buckets(
        df if key_source is None else key_source, join_keys
    )
    return salted_join(df, lookup_df, join_keys, row_id_expr, how, salt_buckets_df)


def join_dimensions(
    fact_df: DataFrame,
    fact_id: str,
    dimensions: Mapping[str, DataFrame],
    sample_every: int = SAMPLE_EVERY,
) -> DataFrame:
    """Left-join ``fact_df`` to ``dimensions``, given as ``{foreign key: DataFrame}``. All ids must share one type.

    Small dimensions are broadcast. For large ones, only the rows for hot ids are broadcast; these ids come from a
    single sample of the facts. Facts with a hot or null foreign key are then shuffled by ``fact_id``, which avoids
    skew and preserves any bucketing of the dimension.
    """
    large_dim_keys = [
        foreign_key
        for foreign_key, dim_df in dimensions.items()
        if not fits_broadcast(dim_df)
    ]
    all_hot_ids_df = (
        materialize(
            _sample_hot_ids(fact_df, fact_id, large_dim_keys, sample_every), "hot-ids"
        )
        if large_dim_keys
        else None
    )
    for foreign_key in large_dim_keys:
        attributes_df = dimensions[foreign_key].selectExpr(
            foreign_key, f"struct(* EXCEPT ({foreign_key})) AS cold"
        )
        hot_ids_df = all_hot_ids_df.filter(f"link = '{foreign_key}'").selectExpr(
            f"id AS {foreign_key}"
        )
        hot_attributes_df = attributes_df.join(
            F.broadcast(hot_ids_df), foreign_key, "left_semi"
        )
        fact_df = (
            fact_df.join(
                F.broadcast(hot_attributes_df.withColumnRenamed("cold", "hot")),
                foreign_key,
                "left",
            )
            .selectExpr(
                "*",
                f"IF({foreign_key} IS NULL OR hot IS NOT NULL, {fact_id}, {foreign_key}) AS route",
            )
            .join(
                attributes_df.withColumnRenamed(foreign_key, "route"), "route", "left"
            )
            .selectExpr(
                "* EXCEPT (route, hot, cold)",
                f"IF(route = {foreign_key}, cold, hot) AS found",
            )
            .selectExpr("* EXCEPT (found)", "found.*")
        )
    for foreign_key, dim_df in dimensions.items():
        if foreign_key not in large_dim_keys:
            fact_df = fact_df.join(F.broadcast(dim_df), foreign_key, "left")
    return fact_df


def compute_salt_buckets(
    df: DataFrame, join_keys: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the hash and salt bucket count of each hot key, including null keys."""
    key_counts_df = (
        df.groupBy(F.expr(f"{_key_hash(join_keys)} AS key_hash"))
        .count()
        .filter(f"count > {rows_per_slice}")
    )
    hot_keys_df = key_counts_df.orderBy(F.desc("count"), "key_hash").limit(MAX_HOT_KEYS)
    # Several buckets per shuffle partition spread a key evenly; more would only replicate lookup rows further.
    bucket_count_expr = f"least(ceil(count / {rows_per_slice}), {8 * get_shuffle_partition_count(df)}) AS slices"
    return hot_keys_df.selectExpr("key_hash", bucket_count_expr)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    row_id_expr: str,
    how: str,
    salt_buckets_df: DataFrame,
) -> DataFrame:
    """Shuffle-join with each hot key's rows spread across salt buckets and its lookup row replicated to all of them."""

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        hashed_df = input_df.selectExpr("*", f"{_key_hash(join_keys)} AS key_hash")
        with_buckets_df = hashed_df.join(
            F.broadcast(salt_buckets_df), "key_hash", "left"
        )
        return with_buckets_df.selectExpr(
            "* EXCEPT (key_hash, slices)", f"{salt_expr} AS salt"
        )

    left_df = add_salt(df, f"pmod(xxhash64({row_id_expr}), coalesce(slices, 1))")
    right_df = add_salt(lookup_df, "explode(sequence(0L, coalesce(slices, 1) - 1))")
    return left_df.join(right_df, [*join_keys, "salt"], how).drop("salt")


def prefilter_history(
    history_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter a large ``history_df`` by the keys of ``batch_df``, so their join does not shuffle all history."""
    return (
        history_df
        if fits_broadcast(history_df)
        else apply_bloom_filter(history_df, batch_df, join_keys)
    )


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter ``df`` without shuffling it, using a fixed-size Bloom filter of ``keys_df``. False positives may remain."""
    return _split_by_key_filter(df, keys_df, join_keys, num_words)[0]


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches for the stored table ``keys_df`` and rows that can skip the join.

    Neither output is shuffled, but each scans ``df``. With more keys than bits, the filter would prune too few rows to
    justify the extra scan, so all rows are returned as candidates. Key types must match on both sides.
    """
    if keys_df.count() > 64 * num_words:
        return df, df.limit(0)
    return _split_by_key_filter(df, keys_df, join_keys, num_words)


def _split_by_key_filter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], num_words: int
) -> tuple[DataFrame, DataFrame]:
    word_index_expr = (
        f"pmod(shiftright({_key_hash(join_keys)}, 6), {num_words}) AS filter_word"
    )
    bitmask_expr = f"shiftleft(1L, CAST({_key_hash(join_keys)} & 63 AS INT))"
    bloom_filter_df = keys_df.groupBy(F.expr(word_index_expr)).agg(
        F.expr(f"bit_or({bitmask_expr}) AS filter_bits")
    )
    probed_df = df.selectExpr("*", word_index_expr).join(
        F.broadcast(bloom_filter_df), "filter_word", "left"
    )
    is_bit_set = F.expr(
        f"filter_bits IS NOT NULL AND (filter_bits & {bitmask_expr}) != 0"
    )
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop("filter_word", "filter_bits")
        for condition in (is_bit_set, ~is_bit_set)
    )
    return candidates_df, unmatched_df


def _sample_hot_ids(
    fact_df: DataFrame, fact_id: str, foreign_keys: Sequence[str], sample_every: int
) -> DataFrame:
    """Return the most frequent (``link``, ``id``) pairs in a sample. Sampling affects the join plan, not its result."""
    stack_args = ", ".join(
        f"'{foreign_key}', {foreign_key}" for foreign_key in foreign_keys
    )
    sample_df = fact_df.filter(f"pmod(xxhash64({fact_id}), {sample_every}) = 0")
    id_counts_df = (
        sample_df.selectExpr(f"stack({len(foreign_keys)}, {stack_args}) AS (link, id)")
        .dropna()
        .groupBy("link", "id")
        .count()
    )
    return (
        id_counts_df.filter(f"count >= {_HOT_SAMPLES}")
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )


def _key_hash(join_keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(join_keys)})"
