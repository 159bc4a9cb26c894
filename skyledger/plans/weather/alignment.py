"""Align the four feeds of each snapshot by minute or by position.

Snapshots are independent and usually one input row each, so both alignments work within the row and avoid a shuffle.
Snapshots too large for one row arrive in parts, marked by a ``first_pos`` column, and are aligned with joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.keys import arrival
from skyledger.functions.times import tag_minute
from skyledger.operators.frames import to_select_exprs, named_struct
from skyledger.plans.weather.feeds import (
    FEEDS,
    FULL_PRECISION_RULES,
    ROUNDED_RULES,
    SNAPSHOT_COLUMNS,
    Feed,
    ReadingRules,
    explode_feed_entries,
)


def align_on_minute(
    snapshots: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    rules: ReadingRules = ROUNDED_RULES,
) -> DataFrame:
    """Return the full outer join of each snapshot's feeds on the minute, in time order for unsplit snapshots.

    Each minute yields one row per combination of its entries, so it repeats for each proton band. A feed with no
    entry for that minute contributes nulls.
    """
    aligned = align_with_rejects(snapshots, feeds, rules).filter("reason IS NULL")
    return aligned.drop("fetched_at", "arrival", "reason", "payload")


def align_with_rejects(
    snapshots: DataFrame, feeds: Sequence[Feed], rules: ReadingRules
) -> DataFrame:
    """Return the rows of :func:`align_on_minute` plus a rejected row per entry without a valid time tag, in one pass.

    Only rejected rows have a ``reason``, along with their ``arrival`` and the entry as JSON in ``payload``.
    """
    align = (
        _join_snapshot_parts if "first_pos" in snapshots.columns else _align_within_rows
    )
    return align(snapshots, feeds, rules)


def align_by_position(snapshots: DataFrame) -> DataFrame:
    """Zip the feeds by position, truncating to the shortest feed, and flag whether the entries' minutes match.

    This shows what a loader would store if it ignored time tags and headers: a matrix entry's first cell is read as its
    time tag and the next three as its first three fields.
    """

    def field_expr(feed: Feed, name: str) -> str:
        cell_index = ("time_tag", *feed.fields).index(name)
        return (
            f"get(paired.{feed.name}, {cell_index})"
            if feed.is_matrix
            else f"paired.{feed.name}.{name}"
        )

    feed_arrays = snapshots.selectExpr(
        "snapshot_id", *to_select_exprs({feed.name: feed.entries() for feed in FEEDS})
    )
    min_length = f"least({', '.join(f'array_size({feed.name})' for feed in FEEDS)})"
    zipped_entries = (
        f"slice(arrays_zip({', '.join(feed.name for feed in FEEDS)}), 1, {min_length})"
    )
    reference_minute, *other_minutes = (
        tag_minute(field_expr(feed, "time_tag")) for feed in FEEDS
    )
    readings = {
        name: FULL_PRECISION_RULES.value(name, field_expr(feed, name))
        for feed in FEEDS
        for name in (feed.fields[:3] if feed.is_matrix else feed.fields)
    }
    return feed_arrays.selectExpr(
        "snapshot_id", f"posexplode({zipped_entries}) AS (pos, paired)"
    ).selectExpr(
        "snapshot_id",
        "pos",
        f"{reference_minute} AS time_tag",
        f"({' AND '.join(f'time_tag = {minute}' for minute in other_minutes)}) IS TRUE AS same_minute",
        *to_select_exprs(readings),
    )


def _align_within_rows(
    snapshots: DataFrame, feeds: Sequence[Feed], rules: ReadingRules
) -> DataFrame:
    """Align feeds within each row by sorting all entries by minute and splitting the array at minute boundaries."""
    with_headers = snapshots.selectExpr(
        "*", *(column for feed in feeds for column in feed.header_columns())
    )
    tagged = f"concat({', '.join(_tagged_entries_expr(feed, feeds, rules) for feed in feeds)})"
    valid = "sort_array(filter(tagged, entry -> entry.time_tag IS NOT NULL))"
    rejected = f"transform(filter(tagged, entry -> entry.time_tag IS NULL), entry -> {_quarantine_row_expr(feeds)})"
    split_expr = f"inline(transform(array({tagged}), tagged -> struct({valid} AS timeline, {rejected} AS refused)))"
    minute_boundaries = """
        filter(sequence(0, array_size(timeline)),
               index -> get(timeline, index).time_tag IS DISTINCT FROM get(timeline, index - 1).time_tag)
    """
    minute_group = "named_struct('entries', slice(timeline, cuts[index] + 1, stop - cuts[index]), 'refusal', NULL)"
    minutes_and_rejects = f"""
        concat(transform(slice(cuts, 2, array_size(cuts)), (stop, index) -> {minute_group}),
               transform(refused, refusal -> named_struct('entries', NULL, 'refusal', refusal)))
    """
    aligned = (
        with_headers.selectExpr(*SNAPSHOT_COLUMNS, split_expr)
        .selectExpr("*", f"{minute_boundaries} AS cuts")
        .selectExpr(*SNAPSHOT_COLUMNS, f"inline({minutes_and_rejects})")
        .selectExpr(
            "* EXCEPT (entries)",
            "entries[0].time_tag AS time_tag",
            *(f"array_compact(entries.{feed.name}) AS {feed.name}" for feed in feeds),
        )
    )
    for feed in feeds:
        aligned = aligned.selectExpr(
            f"* EXCEPT ({feed.name})", f"explode_outer({feed.name}) AS {feed.name}"
        )
    readings = (f"{feed.name}.{name}" for feed in feeds for name in feed.fields)
    return aligned.selectExpr(*SNAPSHOT_COLUMNS, "time_tag", *readings, "refusal.*")


def _join_snapshot_parts(
    parts: DataFrame, feeds: Sequence[Feed], rules: ReadingRules
) -> DataFrame:
    """Align the feeds of split snapshots with full outer joins.

    The join key is a struct so that null station ids match. It includes the minute, which distributes a snapshot
    across all tasks.
    """
    valid_dfs, rejected_dfs = [], []
    for feed in feeds:
        entries = explode_feed_entries(parts, feed, (*SNAPSHOT_COLUMNS, "first_pos"))
        readings = to_select_exprs(
            {name: rules.value(name, name) for name in feed.fields}
        )
        join_key = f"struct({', '.join(SNAPSHOT_COLUMNS)}, time_tag) AS minute"
        valid_dfs.append(
            entries.filter("time_tag IS NOT NULL").selectExpr(join_key, *readings)
        )
        reject_exprs = to_select_exprs(
            _rejected_entry_columns(feed, "entry", "first_pos + pos")
        )
        rejected_dfs.append(
            entries.filter("time_tag IS NULL").selectExpr(
                *SNAPSHOT_COLUMNS, *reject_exprs
            )
        )
    aligned = reduce(lambda left, right: left.join(right, "minute", "full"), valid_dfs)
    rejected = reduce(DataFrame.union, rejected_dfs)
    return aligned.selectExpr("minute.*", "* EXCEPT (minute)").unionByName(
        rejected, allowMissingColumns=True
    )


def _tagged_entries_expr(feed: Feed, feeds: Sequence[Feed], rules: ReadingRules) -> str:
    """Build SQL that maps each entry to a struct of its minute and one field per feed, null for all other feeds."""
    values = {name: rules.value(name, feed.text("entry", name)) for name in feed.fields}
    readings = named_struct({"pos": "pos", **values})
    feed_fields = {other.name: readings if other is feed else "NULL" for other in feeds}
    tagged = named_struct(
        {"time_tag": tag_minute(feed.text("entry", "time_tag")), **feed_fields}
    )
    return f"transform({feed.entries()}, (entry, pos) -> {tagged})"


def _quarantine_row_expr(feeds: Sequence[Feed]) -> str:
    """Build SQL for the quarantine row of a tagged ``entry``, looking up the raw entry in its feed by position."""

    def build_when_clause(feed: Feed) -> str:
        pos = f"entry.{feed.name}.pos"
        columns = _rejected_entry_columns(
            feed, f"{feed.name}[{pos} + {int(feed.is_matrix)}]", pos
        )
        return f"WHEN {pos} IS NOT NULL THEN {named_struct(columns)}"

    return f"CASE {' '.join(map(build_when_clause, feeds))} END"


def _rejected_entry_columns(feed: Feed, entry: str, pos: str) -> dict[str, str]:
    payload_struct = f"struct(station_id, '{feed.name}' AS feed, {entry} AS entry)"
    return {
        "arrival": arrival("snapshot_id", pos),
        "reason": "'time_tag'",
        "payload": f"to_json({payload_struct})",
    }
