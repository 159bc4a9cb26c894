"""Measure how document filters overlap and what each removes at every step of every filter ordering.

Each document is reduced to a *bitmask* of the filters it fails. The results for any ordering can be derived from the
document count per mask, so the filters are evaluated once rather than once per ordering.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.quality import WORDS
from skyledger.llm.text_tries import TRIE_BYTES, flag_duplicates

# Failure conditions: the document is too short, is repetitive, has too much uppercase, or contains symbols.
FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 10L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
}
DUPLICATE_FILTER = "E"

# Each group produces one row per step of every ordering, which is 35,280 rows at this limit.
_MAX_FILTERS = 7


def audit_filters(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, str] = FILTERS,
    copy_filter: str = DUPLICATE_FILTER,
    part: str = "lang",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Return document counts grouped by ``part``, ``filter_order`` and 1-based ``step``.

    Filters have single-letter names. ``filters`` maps each to a SQL failure condition over ``text`` and its ``words``.
    A document fails ``copy_filter`` if any row in the table has the same text and a smaller ``doc_id``.

    * ``kept`` counts documents remaining after the step, and ``removed`` those it drops. Of the latter, ``good_lost``
      have ``quality`` 1 in ``labels`` and ``toxic_lost`` have ``toxic`` 1.
    * ``redundant`` counts already removed documents that fail this filter; ``unique_fails`` those that fail only it.
    * ``shapley`` is the number of documents the step's filter removes, summed over all orderings.

    A null text or part is treated as empty, null ids sort last, and a null condition counts as a pass. Very long texts
    are evaluated in full and must fit in a single task's memory. Identical rows are all counted and are not flagged as
    duplicates of each other. A label applies if any of the document's rows in ``labels`` sets it. Other columns are
    ignored, and empty input returns no rows.
    """
    names = [*filters, copy_filter]
    if (
        len(set(names)) < len(names)
        or {*map(len, names)} != {1}
        or len(names) > _MAX_FILTERS
    ):
        raise ValueError(
            f"there may be up to {_MAX_FILTERS} filters, each with a letter of its own"
        )
    mask_counts = _count_masks(
        _compute_failure_masks(documents, [*filters.values()], part, trie_bytes), labels
    )
    fails_current = "mask & own != 0"
    fails_earlier = "mask & earlier != 0"
    is_removed = f"{fails_current} AND NOT {fails_earlier}"
    metrics = {
        "kept": ("n_rows", f"NOT {fails_current} AND NOT {fails_earlier}"),
        "removed": ("n_rows", is_removed),
        "redundant": ("n_rows", f"{fails_current} AND {fails_earlier}"),
        "unique_fails": ("n_rows", "mask = own"),
        "good_lost": ("n_good", is_removed),
        "toxic_lost": ("n_toxic", is_removed),
        # Among the filters a document fails, each comes first in the same number of orderings.
        "shapley": (
            f"n_rows * ({math.factorial(len(names))} DIV bit_count(mask))",
            fails_current,
        ),
    }
    return (
        mask_counts.select("*", F.inline(_build_filter_steps(names)))
        .groupBy("part", "filter_order", "step")
        .agg(
            *(
                F.expr(f"sum(IF({condition}, {count}, 0)) AS {alias}")
                for alias, (count, condition) in metrics.items()
            )
        )
    )


def _compute_failure_masks(
    documents: DataFrame, conditions: list[str], part: str, trie_bytes: int
) -> DataFrame:
    """Count ``n_rows`` by ``doc_id``, ``part`` and ``mask``. The bit after the condition bits flags duplicates."""
    texts = documents.selectExpr(
        "doc_id", f"coalesce(string({part}), '') AS part", "coalesce(text, '') AS text"
    )
    tokenized = texts.withColumn("words", F.expr(WORDS))
    mask = " + ".join(
        [
            "0",
            *(
                f"IF({condition}, {1 << bit}, 0)"
                for bit, condition in enumerate(conditions)
            ),
        ]
    )
    flagged = flag_duplicates(
        tokenized.selectExpr("doc_id", "text", f"struct(part, {mask} AS mask) AS tag"),
        trie_bytes,
    )
    full_mask = F.expr(f"tag.mask + IF(is_copy, {1 << len(conditions)}, 0) AS mask")
    return flagged.groupBy("doc_id", "tag.part", full_mask).agg(
        F.sum("n_rows").alias("n_rows")
    )


def _count_masks(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count total, good and toxic rows per part and mask. Both sides are pre-aggregated by id to avoid join skew."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic")
    )
    counts = (
        "sum(n_rows) AS n_rows",
        "sum(IF(good, n_rows, 0)) AS n_good",
        "sum(IF(toxic, n_rows, 0)) AS n_toxic",
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(*map(F.expr, counts))
    )


def _build_filter_steps(names: list[str]) -> Column:
    """Build an array of all steps of all orderings, with bitmasks for each step's ``own`` and ``earlier`` filters."""
    bits = {name: 1 << index for index, name in enumerate(names)}
    steps = [
        {
            "filter_order": order,
            "step": index + 1,
            "own": bits[name],
            "earlier": sum(map(bits.get, order[:index])),
        }
        for order in map("".join, permutations(names))
        for index, name in enumerate(order)
    ]
    return F.from_json(
        F.lit(json.dumps(steps)),
        "ARRAY<STRUCT<filter_order STRING, step INT, own INT, earlier INT>>",
    )
