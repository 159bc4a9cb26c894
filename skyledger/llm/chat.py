"""Format conversations and compute turn spans and the loss mask, treating the chat template as a black box.

A template is any function from turns to text. It is called on each prefix of a conversation, and a turn's span is the
text appended to the previous output. The turn's content is located within that span by substituting probe strings and
comparing the outputs. If an output does not start with the previous one, the template has rewritten history.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import chat_template
from skyledger.llm.chat_template import Turn
from skyledger.llm.rows import map_groups
from skyledger.operators.joins import join_lookup
from skyledger.operators.sequences import with_blockwise_windows, with_balanced_blocks
from skyledger.session import materialize

Template = Callable[[Sequence[Turn]], str]

_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
FORMATTED_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("part", pa.int64()),
        ("whole", pa.bool_()),
        ("formatted", pa.string()),
        (
            "turns",
            pa.list_(
                pa.struct(
                    [("role", pa.string()), ("span", _SPAN), ("text_span", _SPAN)]
                )
            ),
        ),
        ("loss_spans", pa.list_(_SPAN)),
        ("rewritten_at", pa.int64()),
    ]
)

# Two strings that no template is expected to alter and that differ in both their first and last characters.
_PROBE_TEXTS = ("a", "b")
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
    task_parts: int = 256,
    look_back: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per conversation and ``part``.

    ``turns`` holds each turn's ``span`` and ``text_span`` as code point offsets into ``formatted``. ``loss_spans``
    holds the text spans for ``loss_roles``. ``rewritten_at`` is the index of the first turn that changed earlier
    output, or null. When it is set, ``formatted`` is the final rendering, text spans are located in that rendering,
    and ``span`` is null.

    Setting ``look_back`` declares that the template is append-only and that a turn's output depends on at most that
    many preceding turns. It is set automatically for the default template. Without it, each conversation is returned
    in one row marked ``whole`` and is rendered from its full prefixes, in time quadratic in the number of turns.

    With a look-back, conversations are rendered in parts of ``max(part_turns, look_back)`` turns, each using the
    previous part as history; a conversation shorter than one part is marked ``whole``. This takes bounded memory and
    linear time, and the parts concatenate to the full rendering. Rewriting history is then an error, regardless of the
    number of turns. A conversation with more than ``task_parts`` parts is split across tasks, with the same result.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null id form one conversation. Other columns are ignored.
    Empty input produces empty output.
    """
    if min(part_turns, task_parts) < 1:
        raise ValueError("part_turns and task_parts must be at least 1")
    if look_back is None and template is chat_template.render:
        look_back = chat_template.LOOK_BACK
    split_into_parts, part_turns = look_back is not None, max(
        part_turns, look_back or 0
    )

    def render_parts(key: dict, rows: Iterable[dict]) -> Iterator[dict]:
        sorted_turns = (Turn(row["role"], row["text"]) for row in rows)
        batches = (
            batched(sorted_turns, part_turns)
            if split_into_parts
            else iter([tuple(sorted_turns)])
        )
        history = ()
        if key["first_part"]:
            history = next(batches)
        for part, turns in enumerate(batches, start=key["first_part"]):
            rendered = locate_turns(template, turns, history)
            loss_spans = [
                turn["text_span"]
                for turn in rendered["turns"]
                if turn["role"] in loss_roles
            ]
            is_whole = not split_into_parts or (part == 0 and len(turns) < part_turns)
            if split_into_parts and rendered["rewritten_at"] is not None:
                raise ValueError(
                    "the template rewrites history, so it cannot be given a look_back"
                )
            yield {
                **key,
                **rendered,
                "part": part,
                "whole": is_whole,
                "loss_spans": list(filter(None, loss_spans)),
            }
            history = turns

    turns_df = conversations.selectExpr(
        "CAST(conv_id AS BIGINT)", "turn IS NULL AS unnumbered", "turn", "role", "text"
    )
    turns_df = turns_df.fillna("", ["role", "text"])
    segments_df = (
        _assign_segments(turns_df, part_turns, task_parts)
        if split_into_parts
        else turns_df.withColumn("first_part", F.lit(0))
    )
    keys = ["conv_id", "first_part"]
    return map_groups(
        segments_df.repartition(*keys).sortWithinPartitions(*keys, *_TURN_SORT_COLUMNS),
        keys,
        render_parts,
        FORMATTED_SCHEMA,
    )


def locate_turns(
    template: Template, turns: Sequence[Turn], history: Sequence[Turn] = ()
) -> dict:
    """Return ``formatted``, ``turns`` and ``rewritten_at`` for the text that ``turns`` append after ``history``.

    If the template rewrites earlier output, all three fields cover the history and the turns combined.
    """
    prefix, turn_spans = list(history), []
    previous = template(prefix) if prefix else ""
    base_offset = len(previous)
    for index, turn in enumerate(turns):
        prefix.append(turn)
        current = template(prefix)
        if not current.startswith(previous):
            return {
                **_locate_in_final_text(template, [*history, *turns]),
                "rewritten_at": len(history) + index,
            }
        span = {
            "start": len(previous) - base_offset,
            "stop": len(current) - base_offset,
        }
        text_span = _find_text_span(
            template, prefix, len(prefix) - 1, current, base_offset
        )
        turn_spans.append({"role": turn.role, "span": span, "text_span": text_span})
        previous = current
    return {
        "formatted": previous[base_offset:],
        "turns": turn_spans,
        "rewritten_at": None,
    }


def _assign_segments(
    turns_df: DataFrame, part_turns: int, task_parts: int
) -> DataFrame:
    """Add the ``first_part`` of each turn's segment. Later segments also get the preceding part as history."""
    turn_counts_df = turns_df.groupBy(F.struct("conv_id").alias("conversation")).count()
    skewed_keys_df = materialize(
        turn_counts_df.filter(F.col("count") > part_turns * task_parts).drop("count"),
        "long-conversations",
    )
    if skewed_keys_df.isEmpty():
        return turns_df.withColumn("first_part", F.lit(0))
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    regular_df = join_lookup(
        keyed_df, skewed_keys_df, ["conversation"], "turn, text", "left_anti"
    )
    skewed_df = join_lookup(
        keyed_df, skewed_keys_df, ["conversation"], "turn, text", "inner"
    )
    blocked_df = with_balanced_blocks(skewed_df, ["conv_id", *_TURN_SORT_COLUMNS])
    numbered_df = with_blockwise_windows(
        blocked_df, ["conv_id"], _TURN_SORT_COLUMNS, "block", running={"place": "1L"}
    )
    segment, next_part_segment = (
        f"((place - 1) DIV {part_turns} + {offset}) DIV {task_parts} * {task_parts}"
        for offset in (0, 1)
    )
    segments_df = numbered_df.selectExpr(
        *turns_df.columns,
        f"explode(array_distinct(array({segment}, {next_part_segment}))) AS first_part",
    )
    return regular_df.selectExpr(*turns_df.columns, "0L AS first_part").union(
        segments_df
    )


def _locate_in_final_text(template: Template, turns: list[Turn]) -> dict:
    final_text = template(turns)
    turn_spans = [
        {
            "role": turn.role,
            "span": None,
            "text_span": _find_text_span(template, turns, index, final_text, 0),
        }
        for index, turn in enumerate(turns)
    ]
    return {"formatted": final_text, "turns": turn_spans}


def _find_text_span(
    template: Template, turns: list[Turn], index: int, rendered: str, base_offset: int
) -> dict | None:
    """Return a turn's text span in ``rendered``, relative to ``base_offset``, or None if it cannot be isolated."""
    probe_a, probe_b = (
        template([*turns[:index], turns[index]._replace(text=p), *turns[index + 1 :]])
        for p in _PROBE_TEXTS
    )
    if probe_a == probe_b:
        return None
    suffix_len = _find_match_length(
        len(probe_a), lambda size: probe_b.endswith(probe_a[len(probe_a) - size :])
    )
    prefix_len = len(probe_a) - suffix_len - 1
    if not probe_b.startswith(probe_a[:prefix_len]):
        prefix_len = _find_match_length(
            prefix_len, lambda size: probe_b.startswith(probe_a[:size])
        )
    stop = len(rendered) - suffix_len
    if (
        prefix_len <= stop
        and rendered.startswith(probe_a[:prefix_len])
        and probe_a.endswith(rendered[stop:])
    ):
        return {"start": prefix_len - base_offset, "stop": stop - base_offset}
    return None


def _find_match_length(limit: int, is_match: Callable[[int], bool]) -> int:
    """Return the largest size up to ``limit`` that satisfies ``is_match``, using exponential search."""
    bound = 1
    while bound < limit and is_match(bound):
        bound *= 2
    return bisect_left(
        range(1, min(bound, limit) + 1), True, key=lambda size: not is_match(size)
    )
