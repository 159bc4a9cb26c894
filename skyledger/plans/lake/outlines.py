"""Validate raw documents and split the readable ones into sections.

A document is readable if it is valid JSON with the top-level type its dataset expects: an array of asteroid records
(``neo``), an object mapping categories to items (``news``), or an object of four feeds (``weather``). Its *outline* has

* a ``reason``, either null or one of ``FILE_REJECT_REASONS``, plus a ``payload`` to quarantine if it is rejected;
* ``sections``, each with a ``name`` and its JSON ``text``. The text need not be an array, and is null for a missing feed.

Large files are outlined in parts across multiple tasks. Only parts have a ``first_pos``, the position of their first entry.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import (
    extract_elements,
    is_json_array,
    is_object,
    let,
    extract_member_map,
    validate_json,
    extract_members,
)
from skyledger.operators.frames import (
    with_columns_no_pushdown,
    named_struct,
    repartition_if_small,
    repartition_for_parsing,
)
from skyledger.plans.weather.feeds import FEED_NAMES, FEEDS
from skyledger.session import materialize
from skyledger.sources.json_dumps import BLOCK_BYTES, TEXT_COMPRESSION, read_dump_chunks
from skyledger.sources.raw_files import DOCUMENT_COLUMNS, read_listed_files

# "too_large" applies only to files read in chunks, when a span of over 1 GiB contains no record boundary.
FILE_REJECT_REASONS = ("empty", "malformed", "too_large", "wrong_shape")
# Files larger than this many blocks are read in chunks.
WHOLE_FILE_BLOCKS = 16

_MATRIX_FEED_NAMES = ", ".join(f"'{feed.name}'" for feed in FEEDS if feed.is_matrix)
_ASTEROID_SECTIONS = "array(named_struct('name', 'asteroids', 'text', text))"
_PART_KEY = ["file_id", "piece", "place"]


def with_reject_reason(files: DataFrame, **derived: str) -> DataFrame:
    """Add a reject ``reason`` (null if readable) and the ``derived`` columns to rows of ``lake_files``.

    Derived expressions may reference ``reason`` and the validated JSON ``text``. The text is not added as a column, so
    that no row holds two copies of a document.
    """
    reason = f"""CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN text IS NULL THEN 'malformed'
        WHEN dataset = 'neo' AND {is_json_array("text")} OR dataset IN ('news', 'weather') AND {is_object("text")} THEN NULL
        ELSE 'wrong_shape'
    END"""
    columns = let(
        named_struct({"reason": "reason", **derived}),
        text=validate_json("body"),
        reason=reason,
    )
    return files.selectExpr("*", f"inline(array({columns}))")


def outline_documents(files: DataFrame) -> DataFrame:
    """Replace the ``body`` of each ``lake_files`` row with its outline. Duplicate JSON keys keep their last value."""
    feeds = f"transform(array({FEED_NAMES}), feed -> named_struct('name', feed, 'text', texts[feed]))"
    categories = "transform(map_entries(texts), member -> named_struct('name', member.key, 'text', member.value))"
    sections = f"""CASE
        WHEN reason IS NOT NULL THEN array()
        WHEN dataset = 'neo' THEN {_ASTEROID_SECTIONS}
        ELSE {let(f"IF(dataset = 'weather', {feeds}, {categories})", texts=extract_member_map("text"))}
    END"""
    payload = "IF(reason IS NULL, NULL, make_valid_utf8(body))"
    return with_reject_reason(files, payload=payload, sections=sections).drop("body")


def outline_files(
    batch: DataFrame, block_bytes: int = BLOCK_BYTES
) -> Iterator[DataFrame]:
    """Yield the outlines of a batch of listed raw files: one DataFrame for small files and one for chunked large files."""
    is_small = F.col("length") <= WHOLE_FILE_BLOCKS * block_bytes
    n_small, n_large = batch.agg(F.count_if(is_small), F.count_if(~is_small)).first()
    if n_small:
        yield outline_documents(
            repartition_for_parsing(read_listed_files(batch.filter(is_small)), n_small)
        )
    if n_large:
        yield outline_pieces(read_dump_chunks(batch.filter(~is_small), block_bytes))


def outline_pieces(chunks: DataFrame) -> DataFrame:
    """Outline files from their chunks, producing the same entries, positions and errors as a whole-file read.

    Each file gets one row with its ``reason``, its path as ``payload`` if rejected, and its missing feeds. A readable
    file also gets one row per section part. Every part of a matrix feed starts with the header row.
    """
    parts = materialize(_section_parts(chunks), "section-parts", TEXT_COMPRESSION)
    metadata = materialize(
        _propagate_part_metadata(parts.drop("text")), "section-places"
    )

    missing_feeds = f"array_except(IF(dataset = 'weather' AND reason IS NULL, array({FEED_NAMES}), array()), feeds)"
    sections = f"transform({missing_feeds}, feed -> named_struct('name', feed, 'text', string(NULL)))"
    file_rows = (
        metadata.groupBy(
            *DOCUMENT_COLUMNS,
            "reason",
            F.expr("IF(reason IS NULL, NULL, path) AS payload"),
        )
        .agg(
            F.expr(f"collect_set(name) FILTER (WHERE name IN ({FEED_NAMES})) AS feeds")
        )
        .selectExpr("* EXCEPT (feeds)", "0L AS first_pos", f"{sections} AS sections")
    )
    retained_parts = metadata.filter("counts").select(
        *DOCUMENT_COLUMNS, "piece", "place", "name", "header", "first_pos"
    )
    text = "IF(header IS NULL, text, concat('[', header, ',', substr(text, 2)))"
    part_rows = repartition_if_small(parts.select(*_PART_KEY, "text")).join(
        retained_parts, _PART_KEY
    )
    part_rows = part_rows.selectExpr(
        *DOCUMENT_COLUMNS,
        "first_pos",
        f"array(struct(name, {text} AS text)) AS sections",
    )
    return file_rows.unionByName(part_rows, allowMissingColumns=True)


def header_row_count(section_name: str) -> str:
    """Return a SQL expression for the number of header rows in a section: 1 for a weather matrix, otherwise 0."""
    return f"IF(dataset = 'weather' AND {section_name} IN ({_MATRIX_FEED_NAMES}), 1, 0)"


def _section_parts(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per JSON member, with its array ``size``. A chunk without members keeps one row."""
    members = f"CASE WHEN reason IS NULL THEN IF(dataset = 'neo', {_ASTEROID_SECTIONS}, {extract_members('text')}) END"
    parts = with_reject_reason(chunks, members=members).selectExpr(
        *DOCUMENT_COLUMNS,
        "path",
        "piece",
        "IF(fits, reason, 'too_large') AS reason",
        "posexplode_outer(members) AS (place, member)",
    )
    elements = f"IF({is_json_array('member.text')}, {extract_elements('member.text')}, array())"
    return with_columns_no_pushdown(parts, elements=elements).selectExpr(
        "* EXCEPT (member, elements)",
        "member.*",
        "size(elements) AS size",
        f"IF({header_row_count('member.name')} = 1, get(elements, 0), NULL) AS header",
    )


def _propagate_part_metadata(parts: DataFrame) -> DataFrame:
    """Propagate each file's reject reason and each member's name and header across chunks, without the section text.

    ``counts`` flags the parts in a section's last occurrence. ``turn`` orders sections by their first occurrence.
    """
    is_continuation = "piece > 0 AND place = 0"
    occurrence = f"count_if(NOT ({is_continuation})) OVER (PARTITION BY file_id ORDER BY piece, place) AS occurrence"
    occurrence_window = "OVER (PARTITION BY file_id, occurrence ORDER BY piece)"
    name_window = "OVER (PARTITION BY file_id, name)"
    is_section = f"reason IS NULL AND (dataset != 'weather' OR name IN ({FEED_NAMES}))"
    # News items are numbered consecutively across categories; weather entries are numbered per feed.
    preceding_window = """OVER (
        PARTITION BY file_id, IF(dataset = 'weather', name, NULL) ORDER BY turn, piece, place
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return (
        parts.selectExpr("*", occurrence)
        .selectExpr(
            "* EXCEPT (reason, name, header)",
            "min(reason) OVER (PARTITION BY file_id) AS reason",
            f"first(name) {occurrence_window} AS name",
            f"IF({is_continuation}, first(header) {occurrence_window}, NULL) AS header",
        )
        .selectExpr(
            "*",
            f"min(occurrence) {name_window} AS turn",
            f"{is_section} AND occurrence = max(occurrence) {name_window} AS counts",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(IF(counts, size, 0)) {preceding_window}, 0) - int(header IS NOT NULL) AS first_pos",
        )
    )
