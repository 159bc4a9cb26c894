"""Parse and hash formatted conversations to verify that formatting neither lost nor leaked any text."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm import chat_template
from skyledger.llm.rows import map_groups

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_PARSED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "turns": pa.binary(),
        "loss": pa.binary(),
    }
    | dict.fromkeys(_COUNT_COLUMNS, pa.int64())
)
DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Return one digest row per conversation rendered by ``format_conversations`` with the default template.

    ``turns_sha256`` hashes the role and text parsed from each span, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. Parts are parsed before the shuffle, so a ``whole``
    conversation shuffles its digests instead of its text. SHA-256 is sequential, so the parts of a longer conversation
    stream through a single task.
    """
    parsed_df = map_groups(
        formatted_df,
        ["conv_id", "part", "whole"],
        _parse_formatted_parts,
        _PARSED_SCHEMA,
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_groups(sorted_df, ["conv_id"], _compute_digest, DIGEST_SCHEMA)


def _parse_formatted_parts(key: dict, parts: Iterator[dict]) -> Iterator[dict]:
    for part in parts:
        text, spans = part["formatted"], [turn["span"] for turn in part["turns"]]
        turns = [
            turn
            for span in spans
            for turn in chat_template.parse(text[span["start"] : span["stop"]])
        ]
        loss_text = "".join(
            chat_template.unescape(text[span["start"] : span["stop"]])
            for span in part["loss_spans"]
        )
        payloads = {
            "turns": "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode(),
            "loss": loss_text.encode(),
        }
        if key["whole"]:
            payloads = {
                name: hashlib.sha256(payload).digest()
                for name, payload in payloads.items()
            }
        yield {
            **key,
            **payloads,
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(text),
        }


def _compute_digest(key: dict, parts: Iterator[dict]) -> Iterator[dict]:
    hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
    digests = {}
    totals = Counter()
    for part in parts:
        totals.update({name: part[name] for name in _COUNT_COLUMNS})
        for name, hasher in hashers.items():
            hasher.update(part[name])
            digests[f"{name}_sha256"] = (
                part[name].hex() if part["whole"] else hasher.hexdigest()
            )
    yield {**key, **totals, **digests}
