"""Tests for strict, lossless JSON parsing. The malformed documents are synthetic."""

import json
from decimal import Decimal

import pytest

from skyledger.functions.documents import decode, decode_variants, parse_with_schema
from skyledger.functions.json_text import (
    MAX_DEPTH,
    is_object,
    extract_member_map,
    parse_elements,
    validate_json,
    quote_long_numbers,
)
from skyledger.plans.lake.documents import parse_documents
from skyledger.plans.lake.inventory import with_sections
from tests.functions.test_scalars import evaluate


def exact_list_expr():
    return decode_variants(
        parse_elements(validate_json(quote_long_numbers("text"))), "ARRAY<STRING>"
    )


def test_parsing_requires_single_complete_value_of_expected_top_level_type(spark):
    valid = ["[]", ' \n["a"]\n ', '[{"a": 1, "a": 2}]']
    malformed = [
        "",
        "[",
        '["a"',
        "[1,]",
        "[NaN]",
        "[01]",
        "['a']",
        "[] x",
        "[] []",
        "[],[]",
        "[]]",
    ]
    invalid = [*malformed, None, "{}", '"[]"']
    flags = evaluate(
        spark,
        f"{parse_with_schema('text', 'ARRAY<STRING>')} IS NOT NULL",
        [*valid, *invalid],
    )
    assert flags == {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}


def test_unquoted_numbers_preserve_precision(spark):
    literals = [
        "0.12345678901234567891",
        "-1.2345678901234567891E+3",
        "1." + "0123456789" * 5,
        "12",
        "1e-7",
    ]
    text_with_numbers = 'said ": 1.2345678901234567891e3, [1.2345678901234567891e3] \\'
    body = f"[{json.dumps(text_with_numbers)}, {' , '.join(literals)}]"
    text, *parsed = evaluate(spark, exact_list_expr(), [body])[body]
    assert text == text_with_numbers
    assert list(map(Decimal, parsed)) == list(map(Decimal, literals))


def test_preserves_precision_at_end_of_large_document(spark):
    body = "[" + '"a\\"b", 1.5, ' * 50_000 + "1.2345678901234567891e0]"
    last_element_expr = f"element_at({exact_list_expr()}, -1)"
    assert evaluate(spark, last_element_expr, [body]) == {
        body: "1.2345678901234567891e0"
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    schema = "name STRING, flag BOOLEAN, part STRUCT<size STRING>, list ARRAY<STRUCT<size STRING>>"
    expected_by_body = {
        '{"name": {"a": 1}, "flag": "true", "part": [], "list": {}}': [
            None,
            None,
            None,
            None,
        ],
        '{"name": true, "flag": 1, "part": {"size": [1]}, "list": [3, {"size": 4}]}': [
            None,
            None,
            {"size": None},
            [None, {"size": "4"}],
        ],
        '{"name": "{true}", "flag": false, "Part": {"size": 1}, "unknown": 1}': [
            "{true}",
            False,
            None,
            None,
        ],
    }
    parsed = evaluate(spark, decode("parse_json(text)", schema), list(expected_by_body))
    assert {
        body: list(value.values()) for body, value in parsed.items()
    } == expected_by_body


def test_is_object_requires_single_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": "}"}], "a": 2} ']
    invalid = [
        None,
        "",
        "null",
        "[]",
        "1",
        '"{}"',
        "{",
        '{"a": [1,]}',
        '{"a": NaN}',
        '{"a": "\\x"}',
        "{},{}",
        "{}}",
    ]
    flags = evaluate(spark, is_object(validate_json("text")), [*valid, *invalid])
    assert flags == {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}


def test_sections_preserve_order_and_only_non_array_members_are_null(spark):
    expected_by_body = {
        '{"z": [1, 2], "a": [], "z": ["[x"]}': [["z", ["[x"]], ["a", []]],
        '{"s": "[1]", "o": {"a": [1]}, "k": ["[x", 7]}': [
            ["s", None],
            ["o", None],
            ["k", ["[x", "7"]],
        ],
        '{"e": "", "n": null, "k": [1]}': [["e", None], ["n", None], ["k", ["1"]]],
        "{}": [],
    }
    sections_expr = f"transform_values({extract_member_map('text')}, (key, member) -> {parse_elements('member')})"
    entries_expr = f"map_entries(CAST({sections_expr} AS MAP<STRING, ARRAY<STRING>>))"
    parsed = evaluate(spark, entries_expr, list(expected_by_body))
    assert {
        body: [list(section.values()) for section in sections]
        for body, sections in parsed.items()
    } == expected_by_body


def test_values_nested_beyond_max_depth_are_preserved_as_strings(spark):
    nested_json = '{"k": ' + "[" * 100_000 + '"]"' + "]" * 100_000 + "}"
    body = "[" * MAX_DEPTH + f"{nested_json}, 1, []" + "]" * MAX_DEPTH
    validated = evaluate(
        spark, validate_json("text"), [body, body.replace('"]"', '"]",')]
    )
    assert list(validated.values()) == [
        "[" * MAX_DEPTH + f'{json.dumps(nested_json)}, 1, "[]"' + "]" * MAX_DEPTH,
        None,
    ]


def test_large_page_parses_completely_or_returns_null(spark):
    page_expr = """concat('{"results": 1, "results": [{"summary": "', repeat('x', size), '"}, {}]}')"""
    sizes_df = spark.range(1).selectExpr("explode(array(21000000, 135000000)) AS size")
    parsed_df = sizes_df.selectExpr(
        f"{parse_with_schema(page_expr, 'STRUCT<results ARRAY<STRUCT<>>>')} AS reply"
    )
    assert [reply and len(reply.results) for (reply,) in parsed_df.collect()] == [
        2,
        None,
    ]


@pytest.mark.parametrize(
    ("dataset", "start", "end"),
    [
        ("neo", "[", "]"),
        ("news", '{"blogs": [', "]}"),
        ("weather", '{"protons": [', "]}"),
    ],
)
def test_document_exceeding_variant_size_limit_returns_all_records(
    spark, dataset, start, end
):
    padded_record_expr = """concat('{"padding": "', repeat('x', 100000), '"},')"""
    files_df = spark.range(1400, 1401, numPartitions=1).selectExpr(
        f"'{dataset}' AS dataset",
        f"concat('{start}', repeat({padded_record_expr}, int(id)), '{{}}{end}') AS body",
    )
    records_col = "document.protons" if dataset == "weather" else "document"
    assert parse_documents(files_df, dataset).selectExpr(
        f"array_size({records_col})"
    ).first() == (1401,)
    assert with_sections(files_df).selectExpr("sections[0].records").first() == (1401,)
