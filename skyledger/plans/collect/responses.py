"""Deduplicate a log with failures and retries to one valid response per request, and filter each page's elements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.documents import decode, parse_with_schema
from skyledger.functions.keys import arrival
from skyledger.operators.arrival import first_per_key
from skyledger.operators.frames import to_select_exprs, with_columns_no_pushdown

RESPONSE_ORDER = "struct(fetched_at, response_id)"

# Number of consecutive pages per file in the snapshot of a paginated service.
PAGES_PER_FILE = 1000

FILTERED_ELEMENTS_TYPE = "ARRAY<STRUCT<pos INT, value VARIANT>>"


def with_validity_flag(responses: DataFrame, schema: str) -> DataFrame:
    """Add a ``good`` column that is true if the status is 200 and the body can be parsed with ``schema``."""
    return with_columns_no_pushdown(
        responses,
        good=f"http_status = 200 AND {parse_with_schema('body', schema)} IS NOT NULL",
    )


def get_first_valid_responses(
    responses: DataFrame, request_key: Sequence[str], schema: str, **projections: str
) -> DataFrame:
    """Return the first response per ``request_key`` with status 200 and a body that can be parsed with ``schema``.

    The ``projections`` can reference the parsed body as ``reply``. They replace the body before the shuffle.
    """
    parsed = with_columns_no_pushdown(
        responses.filter("http_status = 200"), reply=parse_with_schema("body", schema)
    )
    valid = parsed.filter("reply IS NOT NULL").selectExpr(
        "* EXCEPT (http_status, body, reply)", *to_select_exprs(projections)
    )
    return first_per_key(valid, request_key, RESPONSE_ORDER)


def filter_elements(elements: str, predicate: str) -> str:
    """Build SQL that filters ``elements`` by a ``predicate`` on ``kept.value``, keeping ``pos`` and full ``value``."""
    indexed = f"transform(coalesce({elements}, array()), (value, pos) -> named_struct('pos', pos, 'value', value))"
    return f"filter({indexed}, kept -> {predicate})"


def explode_filtered_elements(lines: DataFrame, column: str, schema: str) -> DataFrame:
    """Explode ``column`` into rows with the line's other columns, ``pos``, ``arrival`` and the fields of ``schema``."""
    elements = lines.selectExpr(f"* EXCEPT ({column})", f"inline({column})")
    fields = f"inline(array({decode('value', schema)}))"
    return elements.selectExpr(
        "* EXCEPT (value)", f"{arrival('response_id', 'pos')} AS arrival", fields
    )
