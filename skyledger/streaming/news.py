"""Streaming jobs for ``news_items``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import repartition_if_small
from skyledger.operators.joins import prefilter_history
from skyledger.operators.sentiment import SentimentScorer
from skyledger.plans.news.entries import scored_entries
from skyledger.session import cached
from skyledger.sources.stored import InsertOnlyTable, MergeTable
from skyledger.streaming.runner import process_available_batches

_WINDOW = {"window_start": "TIMESTAMP", "category": "STRING"}


def sentiment_windows(
    items: DataFrame, scorer: SentimentScorer, folder: str
) -> DataFrame:
    """Aggregate sentiment by category over 24-hour windows that slide every 12 hours.

    Entries can arrive years late and more than once, which rules out a watermark. Instead, each entry is stored once
    per window, and each micro-batch recomputes only the affected windows. Entry counts only increase, so the aggregate
    with the highest count is the latest.
    """
    spark = items.sparkSession
    entries_table = InsertOnlyTable(
        spark,
        f"{folder}/window_entries",
        columns={
            "entry_id": "BIGINT",
            **_WINDOW,
            "sentiment": "DOUBLE",
            "window_quarter": "DATE",
        },
        key=["entry_id", "window_start"],
        partition="window_quarter",
    )
    measures = {"entries": "BIGINT", "negative": "BIGINT", "mean_sentiment": "DOUBLE"}
    merge_rules = {name: f"max_by({name}, entries)" for name in measures}
    windows_table = MergeTable(
        spark, f"{folder}/windows", {**_WINDOW, **measures}, list(_WINDOW), merge_rules
    )

    def upsert_batch(batch: DataFrame) -> None:
        windowed = scored_entries(repartition_if_small(batch), scorer).selectExpr(
            "*", "window(published_ts, '24 hours', '12 hours')"
        )
        window_entries = windowed.selectExpr(
            "*",
            "window.start AS window_start",
            "trunc(window.start, 'QUARTER') AS window_quarter",
        )
        with cached(window_entries) as entries:
            entries_table.upsert(entries)
            stored_entries = prefilter_history(
                entries_table.read_periods_of(entries), entries, list(_WINDOW)
            )
            aggregates = stored_entries.groupBy(*_WINDOW).agg(
                F.expr("count(*) AS entries"),
                F.expr("count_if(sentiment < 0) AS negative"),
                F.expr("avg(sentiment) AS mean_sentiment"),
            )
            windows_table.upsert(
                aggregates.join(
                    entries.select(*_WINDOW).distinct(), list(_WINDOW), "left_semi"
                )
            )

    process_available_batches(items, f"{folder}/checkpoint", upsert_batch)
    return windows_table.read()
