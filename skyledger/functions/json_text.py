"""Validate and split JSON text of any length or nesting depth using only Spark built-in functions.

Spark's parser returns null for both missing values and parse failures, so input is first checked by
:func:`validate_json`. Valid input is then split into the raw JSON of its members or elements, whose first character
identifies their type. Only individual elements are ever parsed.
"""

from __future__ import annotations

from functools import reduce

# VARIANT values are built recursively, so arrays and objects nested deeper than this are kept as raw JSON strings.
MAX_DEPTH = 64

_NO_LIMIT = 2**31 - 1
_STRING_CONTENT = r'(?:[^"\\]+|\\.)*+'
_STRING = f'"{_STRING_CONTENT}"'
_VALID_STRING = r'"(?:[^"\\\x00-\x1F]+|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NON_BRACKET_TOKEN = rf'[^"\[\]{{}}]+|{_STRING}'
_BRACKETED = reduce(
    lambda inner, _: rf"[\[{{](?:{_NON_BRACKET_TOKEN}|{inner})*+[\]}}]",
    range(MAX_DEPTH),
    "(?!)",
)
_NEXT_CHILD = rf"\G(?:^.)?+[\s,:]*+({_STRING}|{_BRACKETED}|[\w.+-]++)"

# VARIANT stores unquoted numbers of up to 38 digits exactly but converts longer ones, and those with an exponent, to
# doubles (15 significant digits). The last pattern skips strings and short numbers, then captures one such number.
_LONG_NUMBER_PREFIX = r"[0-9.]{16,38}+[0-9.eE]"
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_LONG_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++|(?!-?{_LONG_NUMBER_PREFIX}){_NUMBER})*+)({_NUMBER})(?=\s*+[,\]}}])'

# The parser rejects keys over 50,000 UTF-16 code units (not configurable). This pattern captures all other strings.
_STRING_UNLESS_LONG_KEY = rf'"(?:((?:[^"\\]|\\.){{0,25000}}+)"|{_STRING_CONTENT}"(?=\s*+:)|({_STRING_CONTENT})")'


def let(expression: str, **bindings: str) -> str:
    """Bind each of ``bindings`` to a SQL lambda variable in ``expression`` so that it is evaluated only once.

    A binding may reference earlier ones.
    """
    for name, value in reversed(bindings.items()):
        expression = f"transform(array({value}), {name} -> {expression})[0]"
    return expression


def validate_json(body: str) -> str:
    """Normalize ``body`` for this module's functions; return null unless it is a single JSON value in valid UTF-8."""
    without_strings = f"""regexp_replace(text, r'{_VALID_STRING}', '""')"""
    validated = f"""CASE
        WHEN {_is_single_json_value("text", MAX_DEPTH + 2)} THEN text
        WHEN {_is_single_json_value(without_strings, _NO_LIMIT)} THEN {_stringify_deep_values("text")}
    END"""
    trimmed = r"IF(valid < '!', TRIM(LEADING ' \t\r\n' FROM valid), valid)"
    return let(validated, valid=f"try_validate_utf8({body})", text=trimmed)


def is_json_array(text: str) -> str:
    """Check whether the validated ``text`` is a JSON array; return false for null."""
    return f"(startswith({text}, '[') IS TRUE)"


def is_object(text: str) -> str:
    """Check whether the validated ``text`` is a JSON object; return false for null."""
    return f"(startswith({text}, '{{') IS TRUE)"


def extract_elements(text: str) -> str:
    """Extract the raw JSON of a validated array's elements, or of an object's alternating keys and values."""
    return f"regexp_extract_all({text}, r'{_NEXT_CHILD}', 1)"


def extract_members(text: str) -> str:
    """Extract the decoded ``name`` and raw ``text`` of each member of a validated object, including duplicate keys."""
    keys, values = (
        f"filter(children, (child, place) -> place % 2 = {parity})" for parity in (0, 1)
    )
    names = _from_json(f"concat('[', array_join({keys}, ','), ']')", "ARRAY<STRING>")
    members = f"zip_with({names}, {values}, (name, value) -> named_struct('name', name, 'text', value))"
    return let(members, children=extract_elements(text))


def extract_member_map(text: str) -> str:
    """Map each key of a validated object to its raw JSON. A duplicate key keeps its first position and last value."""
    return f"map_from_entries({extract_members(text)})"


def parse_elements(text: str) -> str:
    """Parse each element of the validated ``text`` as a VARIANT; return null if ``text`` is not an array.

    An element is SQL null only if it exceeds the 128 MiB VARIANT limit, since a JSON null is itself a VARIANT. If the
    parser rejects an element because of an oversized number or key, it is retried with long numbers quoted as strings
    and keys over 25,000 characters replaced by empty strings.
    """
    sanitized = f"""regexp_replace({quote_long_numbers("alone")}, r'{_STRING_UNLESS_LONG_KEY}', '"$1$2"')"""
    parsed = f"coalesce({_from_json('alone', 'ARRAY<VARIANT>')}, {_from_json(sanitized, 'ARRAY<VARIANT>')})[0]"
    per_element_expr = f"""transform({extract_elements("list")}, one -> {let(parsed, alone="concat('[', one, ']')")})"""
    whole_array_expr = _from_json("list", "ARRAY<VARIANT>")
    return let(
        f"IF({is_json_array('list')}, coalesce({whole_array_expr}, {per_element_expr}), NULL)",
        list=text,
    )


def quote_long_numbers(body: str) -> str:
    """Quote the numeric literals in ``body`` that would otherwise lose precision when parsed."""
    return f"""IF({body} RLIKE r'{_LONG_NUMBER_PREFIX}', regexp_replace({body}, r'{_NEXT_LONG_NUMBER}', '$1"$2"'), {body})"""


def _from_json(text: str, schema: str, **limits: int) -> str:
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "maxStringLen": _NO_LIMIT,
        **limits,
    }
    options_sql = ", ".join(f"'{name}', '{value}'" for name, value in options.items())
    return f"from_json({text}, '{schema}', map({options_sql}))"


def _is_single_json_value(text: str, max_depth: int) -> str:
    """Check whether ``text`` is exactly one JSON value.

    Only a single value is valid as both an object member and an array element. The parser skips it without recursing.
    """
    limits = {"maxNumLen": _NO_LIMIT, "maxNestingDepth": max_depth}
    as_member, as_element = (
        _from_json(
            f"""concat('{{"skipped":', {value}, ',"done":true}}')""",
            "STRUCT<done BOOLEAN>",
            **limits,
        )
        for value in ("value", "'[', value, ']'")
    )
    return let(f"{as_member}.done AND {as_element}.done", value=text)


def _stringify_deep_values(text: str) -> str:
    """Stringify deep values by splitting tokens where the depth crosses ``MAX_DEPTH`` and quoting alternate segments."""
    depth_deltas = "transform(tokens, token -> int(token IN ('[', '{')) - int(token IN (']', '}')))"
    crosses_max_depth = f"2 * walk.depth + step = {2 * MAX_DEPTH + 1}"
    split_offsets = f"""aggregate(
        {depth_deltas},
        named_struct('seen', 0, 'depth', 0, 'cuts', array(0)),
        (walk, step) -> named_struct(
            'seen', walk.seen + 1,
            'depth', walk.depth + step,
            'cuts', IF({crosses_max_depth}, array_append(walk.cuts, walk.seen + int(step < 0)), walk.cuts)),
        walk -> array_append(walk.cuts, walk.seen))"""
    segment = "array_join(slice(tokens, cuts[place - 1] + 1, cuts[place] - cuts[place - 1]), '')"
    quoted = f"btrim(to_json(array({segment})), '[]')"
    segments = f"transform(sequence(1, size(cuts) - 1), place -> IF(place % 2 = 0, {quoted}, {segment}))"
    return let(
        f"array_join({segments}, '')",
        tokens=f"regexp_extract_all({text}, r'(?:{_NON_BRACKET_TOKEN})++|.', 0)",
        cuts=split_offsets,
    )
