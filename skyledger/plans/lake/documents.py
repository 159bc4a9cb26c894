"""Parse raw documents into input rows for the loaders, and into error records for anything that cannot be loaded.

A single parse produces both, so every file, section and entry either reaches a loader or is in ``document_faults``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.documents import (
    decode_variants,
    field_names,
    field_types,
    to_variant_schema,
    variant_to_string,
)
from skyledger.functions.json_text import (
    is_json_array,
    let,
    parse_elements,
    quote_long_numbers,
)
from skyledger.functions.keys import arrival
from skyledger.functions.numbers import decimal_midpoint, to_decimal
from skyledger.operators.frames import (
    to_select_exprs,
    with_columns_no_pushdown,
    named_struct,
)
from skyledger.plans.lake.outlines import header_row_count, outline_documents
from skyledger.plans.neo.records import DIAMETER_BOUNDS, MIDPOINT_COLUMNS
from skyledger.schemas import (
    NEO_RECORD_SCHEMA,
    NEWS_ITEM_SCHEMA,
    WEATHER_FEEDS_SCHEMA,
    WEATHER_FEEDS_JSON_SCHEMA,
)

SECTION_REJECT_REASONS = ("absent_section", "not_a_list")


def parse_documents(files: DataFrame, dataset: str) -> DataFrame:
    """Apply :func:`parse_outlines` to the ``lake_files`` rows that belong to ``dataset``."""
    return parse_outlines(
        outline_documents(files.filter(f"dataset = '{dataset}'")), dataset
    )


def parse_outlines(outlines: DataFrame, dataset: str) -> DataFrame:
    """Replace each outline's sections with the parsed ``document``, its ``entries`` count and a ``faults`` array.

    Each error has a ``pos``, ``reason`` and ``payload``, and marks a missing or non-array section, or a record or item
    too large to parse. An oversized weather entry becomes null instead, and is later rejected for its missing time tag.
    """
    parsers = {
        "neo": _neo_document_expr,
        "news": _news_document_expr,
        "weather": _weather_document_expr,
    }
    text = quote_long_numbers("section.text") if dataset == "neo" else "section.text"
    parsed_list = (
        f"named_struct('name', section.name, 'elements', {parse_elements(text)})"
    )
    lists = f"transform(filter(sections, section -> {is_json_array('section.text')}), section -> {parsed_list})"
    list_entry_count = (
        f"greatest(size(list.elements) - {header_row_count('list.name')}, 0)"
    )
    entry_count = f"aggregate(lists, 0L, (total, list) -> total + {list_entry_count})"
    errors = _section_errors_expr()
    if dataset != "weather":
        errors = (
            f"concat({errors}, {_oversized_entry_errors_expr(_first_pos(outlines))})"
        )
    columns = let(
        named_struct(
            {"document": parsers[dataset](), "entries": entry_count, "faults": errors}
        ),
        lists=lists,
    )
    return outlines.selectExpr("* EXCEPT (sections)", f"inline(array({columns}))")


def file_faults(outlines: DataFrame) -> DataFrame:
    """Return quarantine rows for unreadable files."""
    return outlines.filter("reason IS NOT NULL").selectExpr(
        f"{arrival('file_id')} AS arrival", "reason", "payload"
    )


def document_faults(documents: DataFrame) -> DataFrame:
    """Return quarantine rows for unreadable files and for the ``faults`` in readable files."""
    errors = documents.selectExpr("file_id", "fetched_at", "inline(faults)")
    return file_faults(documents).union(
        errors.selectExpr(arrival("file_id", "coalesce(pos, 0)"), "reason", "payload")
    )


def document_rows(documents: DataFrame) -> DataFrame:
    """Return one row per asteroid record or news item, with its ``file_id``, ``pos`` in the file and ``arrival``."""
    error_positions = "array_compact(faults.pos) AS gaps"
    exploded = documents.selectExpr("*", error_positions).selectExpr(
        "*", "posexplode(document) AS (place, element)"
    )
    valid = exploded.selectExpr("*", f"{_first_pos(documents)} + place AS pos").filter(
        "NOT array_contains(gaps, pos)"
    )
    return valid.selectExpr(
        "file_id", "pos", f"{arrival('file_id', 'pos')} AS arrival", "element.*"
    )


def to_weather_snapshots(documents: DataFrame) -> DataFrame:
    """Convert weather documents, or their chunks, to ``weather_snapshots`` rows. The collector ID is the station ID."""
    columns = "file_id AS snapshot_id", "collector_id AS station_id", "fetched_at"
    return documents.filter("reason IS NULL").selectExpr(
        *columns, *{"first_pos"} & set(documents.columns), "document.*"
    )


def extract_exact_decimals(records: DataFrame) -> DataFrame:
    """Extract magnitude, eccentricity and diameter midpoints at full source precision. A missing bound counts as 0."""
    parse_bound = f"text -> IF(text IS NULL, 0, {to_decimal('text')})"
    bounds = {
        unit: f"transform(array({low}, {high}), {parse_bound})"
        for unit, (low, high) in DIAMETER_BOUNDS.items()
    }
    midpoints = {
        MIDPOINT_COLUMNS[unit]: decimal_midpoint(f"{unit}[0]", f"{unit}[1]")
        for unit in bounds
    }
    return with_columns_no_pushdown(records, **bounds).selectExpr(
        "file_id",
        "pos",
        "name",
        f"{to_decimal('absolute_magnitude_h')} AS magnitude",
        f"{to_decimal('orbital_data.eccentricity')} AS eccentricity",
        *to_select_exprs(midpoints),
    )


def _first_pos(documents: DataFrame) -> str:
    return "first_pos" if "first_pos" in documents.columns else "0"


def _section_errors_expr() -> str:
    reason = "IF(section.text IS NULL, 'absent_section', 'not_a_list')"
    error = named_struct(
        {"pos": "int(NULL)", "reason": reason, "payload": "to_json(section)"}
    )
    return f"transform(filter(sections, section -> NOT {is_json_array('section.text')}), section -> {error})"


def _oversized_entry_errors_expr(first_pos: str) -> str:
    error = named_struct(
        {
            "pos": f"{first_pos} + place",
            "reason": "'entry_too_large'",
            "payload": "string(NULL)",
        }
    )
    return f"array_compact(transform(flatten(lists.elements), (element, place) -> IF(element IS NULL, {error}, NULL)))"


def _neo_document_expr() -> str:
    return decode_variants(
        "flatten(lists.elements)", f"ARRAY<STRUCT<{NEO_RECORD_SCHEMA}>>"
    )


def _weather_document_expr() -> str:
    feeds = {
        name: decode_variants(f"feeds['{name}']", dtype)
        for name, dtype in field_types(WEATHER_FEEDS_JSON_SCHEMA).items()
    }
    return f"CAST({let(named_struct(feeds), feeds='map_from_entries(lists)')} AS STRUCT<{WEATHER_FEEDS_SCHEMA}>)"


def _news_document_expr() -> str:
    """Build SQL for all items and their categories in source order. Missing fields become empty; nulls stay null."""
    fields = {
        name: f"IF(item IS NOT NULL AND item.{name} IS NULL, '', {variant_to_string(f'item.{name}')})"
        for name in field_names(NEWS_ITEM_SCHEMA)
    }
    item = named_struct({"category": "list.name", **fields})
    items = f"transform(list.elements, element -> try_cast(element AS {to_variant_schema(NEWS_ITEM_SCHEMA)}))"
    return f"flatten(transform(lists, list -> transform({items}, item -> {item})))"
