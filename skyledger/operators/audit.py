"""Report uniqueness and foreign-key violations, since Parquet enforces no constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.session import materialize


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Return ``first_id``, ``last_id`` and ``copies`` for each duplicated key, treating nulls as equal."""
    key_stats_df = df.groupBy(*keys).agg(
        F.expr(f"min({id_column}) AS first_id"),
        F.expr(f"max({id_column}) AS last_id"),
        F.expr("count(*) AS copies"),
    )
    return key_stats_df.filter("copies > 1").select("first_id", "last_id", "copies")


def missing_ids(facts: DataFrame, dimension: DataFrame, link: str) -> DataFrame:
    """Return the non-null ``link`` foreign keys missing from ``dimension``, each with a ``facts_affected`` count."""
    key_counts_df = (
        facts.filter(f"{link} IS NOT NULL")
        .groupBy(link)
        .agg(F.expr("count(*) AS facts_affected"))
    )
    return key_counts_df.join(dimension.select(link), link, "left_anti")


def orphans(
    facts: DataFrame, fact_id: str, dimension: DataFrame, link: str
) -> DataFrame:
    """Return one row per fact whose foreign key ``link`` has no match. ``facts`` must be unique on ``fact_id``."""
    missing_ids_df = materialize(missing_ids(facts, dimension, link), "missing-ids")
    orphans_df = join_lookup(
        facts.select(fact_id, link), missing_ids_df, [link], fact_id, "inner"
    )
    return orphans_df.selectExpr(
        fact_id, f"'{link}' AS link", f"{link} AS missing_id", "facts_affected"
    )
