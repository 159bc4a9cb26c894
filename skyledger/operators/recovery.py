"""Repair and reload a star schema's quarantined records without re-fetching or re-reading the source data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.star import Star
from skyledger.session import materialize

_PAYLOAD_PARSE_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


def reprocess_quarantined(
    star: Star,
    reasons: Sequence[str],
    payload_schema: str,
    repair_and_validate: Callable[[DataFrame], DataFrame],
    load: Callable[[DataFrame], object],
) -> DataFrame:
    """Reprocess unresolved records that were rejected for one of ``reasons``, and return the outcome of each.

    ``repair_and_validate`` repairs the payload columns, preserves all others, and adds a ``reason`` that is null for
    accepted rows. Only those are passed to ``load``, with their original ``arrival``, so they never overwrite newer
    data. The quarantine table is not modified. Rows are added to ``star.recovered`` only after their facts are
    written, so an interrupted run can be retried.

    The result contains the ``arrival`` fields, the original ``reason``, and ``remaining_reason`` (null if recovered).
    """
    parsed_payload = F.from_json("payload", payload_schema, _PAYLOAD_PARSE_OPTIONS)
    rejected_df = star.open_rejects().filter(F.col("reason").isin(*reasons))
    parsed_df = rejected_df.select(
        "reject_id",
        "arrival",
        F.col("reason").alias("refused_for"),
        F.inline(F.array(parsed_payload)),
    )
    validated_df = materialize(repair_and_validate(parsed_df), "mended-rejects")
    accepted_df = validated_df.filter("reason IS NULL").select(*parsed_df.columns)
    if not accepted_df.isEmpty():
        load(accepted_df.drop("reject_id", "refused_for"))
        star.recovered.upsert(accepted_df)
    return validated_df.selectExpr(
        "arrival.*", "refused_for AS reason", "reason AS remaining_reason"
    )
