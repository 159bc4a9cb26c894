"""Read shuffle metrics from executed query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame


def get_text_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the row count of each shuffle that includes a text column. ``df`` must already have been collected."""
    row_counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        ):
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += (
            node.children().apply(index) for index in range(node.children().size())
        )
    return row_counts
