"""Strict, exact JSON parsing against declared schemas.

With a plain schema, ``from_json`` converts unquoted numbers via a double, partially parses truncated documents, and
cannot distinguish a missing field from a null one. Instead, ``json_text`` splits the document and parses each array
element as a separate VARIANT, so the VARIANT size limit applies per record rather than per document. Elements are then
cast to a *variant schema*: a Spark type whose leaves are still VARIANT. In that cast, an array or object of the wrong
type becomes null and unknown fields are ignored.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from skyledger.functions.json_text import (
    is_object,
    let,
    extract_member_map,
    parse_elements,
    validate_json,
)


def parse_with_schema(body: str, variant_schema: str) -> str:
    """Parse ``body`` into ``variant_schema``, which must be an ARRAY or a STRUCT.

    The result is null unless ``body`` is a single complete array or object and every requested value could be parsed.
    """
    data_type = _parse_schema(variant_schema)
    if isinstance(data_type, ArrayType):
        return let(
            f"IF({_has_null_element('list')}, NULL, {_cast_variant('list', data_type)})",
            list=parse_elements(validate_json(body)),
        )
    parsed_fields = []
    cast_fields = []
    null_checks = ["false"]
    for field in data_type:
        text = f"texts['{field.name}']"
        parsed = f"lists.{field.name}"
        null_checks.append(_has_null_element(parsed))
        if not isinstance(field.dataType, ArrayType):
            text = f"concat('[', {text}, ']')"
            parsed = f"{parsed}[0]"
        parsed_fields.append(f"'{field.name}', {parse_elements(text)}")
        cast_fields.append(f"'{field.name}', {_cast_variant(parsed, field.dataType)}")
    struct_expr = (
        f"IF({' OR '.join(null_checks)}, NULL, named_struct({', '.join(cast_fields)}))"
    )
    bound_expr = let(
        struct_expr,
        texts=extract_member_map("text"),
        lists=f"named_struct({', '.join(parsed_fields)})",
    )
    return let(f"IF({is_object('text')}, {bound_expr}, NULL)", text=validate_json(body))


def decode_variants(variants: str, schema: str) -> str:
    """Convert an array of VARIANT values to the array type ``schema``."""
    return _bind_and_apply_schema(
        _cast_variant(variants, _parse_schema(schema)), schema
    )


def decode(variant: str, schema: str) -> str:
    """Convert a VARIANT to ``schema``. Fields that are missing, null or of the wrong type become null."""
    return _bind_and_apply_schema(
        f"try_cast({variant} AS {to_variant_schema(schema)})", schema
    )


def variant_to_string(variant: str) -> str:
    """Cast a JSON string or number to STRING; return null for any other JSON value."""
    is_unsupported_type = (
        f"left(schema_of_variant({variant}), 5) IN ('OBJEC', 'ARRAY', 'BOOLE')"
    )
    return f"IF({is_unsupported_type}, NULL, CAST({variant} AS STRING))"


def list_length(array_expr: str) -> str:
    """Return the length of an array, or 0 if it is null."""
    return f"coalesce(array_size({array_expr}), 0)"


def to_variant_schema(schema: str) -> str:
    """Replace every leaf type in ``schema`` with VARIANT."""
    return _to_variant_type(_parse_schema(schema))


def field_names(schema: str) -> list[str]:
    """Return the top-level field names of a struct schema."""
    return _parse_schema(schema).fieldNames()


def field_types(schema: str) -> dict[str, str]:
    """Map each top-level field name of a struct schema to its type."""
    return {
        field.name: field.dataType.simpleString() for field in _parse_schema(schema)
    }


@cache
def _parse_schema(schema: str) -> DataType:
    return DataType.fromDDL(schema)


def _has_null_element(elements: str) -> str:
    return f"exists({elements}, element -> element IS NULL)"


def _cast_variant(value: str, data_type: DataType) -> str:
    """Cast a VARIANT to the variant schema of ``data_type``. For an ARRAY type, cast each VARIANT in the array."""
    if isinstance(data_type, ArrayType):
        return f"transform({value}, element -> try_cast(element AS {_to_variant_type(data_type.elementType)}))"
    return f"try_cast({value} AS {_to_variant_type(data_type)})"


def _to_variant_type(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return (
            "STRUCT<"
            + ", ".join(
                f"{field.name} {_to_variant_type(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_to_variant_type(data_type.elementType)}>"
    return "VARIANT"


def _bind_and_apply_schema(cast_expr: str, schema: str) -> str:
    return let(_apply_schema("shaped", _parse_schema(schema), 0), shaped=cast_expr)


def _apply_schema(value: str, data_type: DataType, depth: int) -> str:
    lambda_var = f"level{depth}"
    if isinstance(data_type, StructType):
        fields = (
            f"'{field.name}', {_apply_schema(f'{value}.{field.name}', field.dataType, depth)}"
            for field in data_type
        )
        return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, {lambda_var} -> {_apply_schema(lambda_var, data_type.elementType, depth + 1)})"
    if isinstance(data_type, BooleanType):
        return f"IF(schema_of_variant({value}) = 'BOOLEAN', CAST({value} AS BOOLEAN), NULL)"
    return variant_to_string(value)
