"""Parse and validate asteroid records for the warehouse. Any failed check rejects the entire record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.functions.documents import field_names
from skyledger.functions.keys import arrival
from skyledger.functions.numbers import decimal_midpoint, to_decimal, whole
from skyledger.functions.times import approach_time, determination_time
from skyledger.operators.frames import to_select_exprs, with_columns_no_pushdown
from skyledger.schemas import DIAMETER_UNITS, NEO_RECORD_SCHEMA, ORBITAL_NUMERIC_FIELDS

# The warehouse column for the diameter midpoint in each unit.
MIDPOINT_COLUMNS = dict(zip(DIAMETER_UNITS, ("kilometer", "meter", "miles", "feet")))

DIAMETER_BOUNDS = {
    unit: (
        f"estimated_diameter.{unit}.estimated_diameter_min",
        f"estimated_diameter.{unit}.estimated_diameter_max",
    )
    for unit in DIAMETER_UNITS
}

CLASS_FIELDS = {
    "class_range": "orbital_data.orbit_class.orbit_class_range",
    "type_name": "orbital_data.orbit_class.orbit_class_type",
    "description": "orbital_data.orbit_class.orbit_class_description",
}

# Reason codes for rejected records.
REJECT_REASONS = (
    "approach_time",
    "magnitude",
    "diameter",
    "arc",
    "orbital_number",
    "determination_time",
)

_MAGNITUDE = "absolute_magnitude_h"
_ARC = "orbital_data.data_arc_in_days"
_DETERMINATION_DATE = "orbital_data.orbit_determination_date"
_BOUNDS = [bound for pair in DIAMETER_BOUNDS.values() for bound in pair]
_ORBIT_FIELDS = {name: f"orbital_data.{name}" for name in ORBITAL_NUMERIC_FIELDS}

# All numeric fields are parsed by one lambda into the array ``numbers``, which keeps the generated code small.
_PARSED_NUMBER_EXPRS = {
    field: f"numbers[{index}]"
    for index, field in enumerate([_MAGNITUDE, _ARC, *_BOUNDS, *_ORBIT_FIELDS.values()])
}
_ARC_DAYS = whole(_PARSED_NUMBER_EXPRS[_ARC], "INT")


@dataclass(frozen=True)
class RecordRules:
    """Rules for handling missing values during a load. Malformed values always fail validation.

    With ``fill_missing``, missing numbers default to 0 and missing flags to false; otherwise they stay null, but all
    diameter bounds are required. With ``skip_undated_approaches``, approaches with a null or empty timestamp are
    dropped; otherwise they cause the record to be rejected.
    """

    fill_missing: bool
    skip_undated_approaches: bool


IMPORT_RULES = RecordRules(fill_missing=True, skip_undated_approaches=False)
SCHEDULED_RULES = RecordRules(fill_missing=False, skip_undated_approaches=True)


def with_record_arrival(records: DataFrame) -> DataFrame:
    """Add the ``arrival`` ordering key to ``neo_records`` rows, matching records read from documents."""
    return records.selectExpr("*", f"{arrival('record_id')} AS arrival")


def with_verdict(records: DataFrame, rules: RecordRules = IMPORT_RULES) -> DataFrame:
    """Add ``reason`` (the first failed check, or null if the record is valid) and the ``bad_approaches`` count."""
    return _parse_and_validate(records, rules).selectExpr(
        *records.columns, "reason", "bad_approaches"
    )


def stage_records(records: DataFrame, rules: RecordRules = IMPORT_RULES) -> DataFrame:
    """Return one staged row per record with its ``arrival``, warehouse values and ``approach_times``.

    Rejected rows also have a ``reason`` and the original record as JSON in ``payload``.
    """

    def with_default(expression: str, default: str = "0") -> str:
        return (
            f"coalesce({expression}, {default})" if rules.fill_missing else expression
        )

    has_class = f"coalesce({', '.join(CLASS_FIELDS.values())}) IS NOT NULL"
    column_exprs = {
        "payload": f"IF(reason IS NULL, NULL, to_json(struct({', '.join(field_names(NEO_RECORD_SCHEMA))})))",
        "asteroid_name": "name",
        **{
            name: f"IF({has_class}, coalesce({field}, ''), NULL)"
            for name, field in CLASS_FIELDS.items()
        },
        "magnitude": with_default(_PARSED_NUMBER_EXPRS[_MAGNITUDE]),
        **{
            MIDPOINT_COLUMNS[unit]: decimal_midpoint(
                with_default(_PARSED_NUMBER_EXPRS[low]),
                with_default(_PARSED_NUMBER_EXPRS[high]),
            )
            for unit, (low, high) in DIAMETER_BOUNDS.items()
        },
        "is_potentially_hazardous": with_default(
            "is_potentially_hazardous_asteroid", "false"
        ),
        "is_sentry_object": with_default("is_sentry_object", "false"),
        "arc_in_days": with_default(_ARC_DAYS),
        **{
            name: with_default(_PARSED_NUMBER_EXPRS[field])
            for name, field in _ORBIT_FIELDS.items()
        },
        "orbit_determination_date": "determined",
    }
    return _parse_and_validate(records, rules).selectExpr(
        "arrival", "approach_times", "reason", *to_select_exprs(column_exprs)
    )


def accepted_records(records: DataFrame) -> DataFrame:
    """Return the staged ``neo_records`` rows that pass validation under the import rules."""
    return (
        stage_records(with_record_arrival(records))
        .filter("reason IS NULL")
        .drop("reason", "payload")
    )


def _parse_and_validate(records: DataFrame, rules: RecordRules) -> DataFrame:
    dates_expr = "coalesce(close_approach_data.close_approach_date_full, array())"
    if rules.skip_undated_approaches:
        dates_expr = f"filter({dates_expr}, text -> text != '')"
    parsed = with_columns_no_pushdown(
        records,
        numbers=f"transform(array({', '.join(_PARSED_NUMBER_EXPRS)}), text -> {to_decimal('text')})",
        approach_times=f"transform({dates_expr}, text -> {approach_time('text')})",
        determined=determination_time(_DETERMINATION_DATE),
    )
    invalid_approach_count = (
        "array_size(filter(approach_times, moment -> moment IS NULL))"
    )
    has_null_bound = " OR ".join(
        f"{_PARSED_NUMBER_EXPRS[field]} IS NULL" for field in _BOUNDS
    )
    reason_expr = f"""
        CASE WHEN {invalid_approach_count} > 0 THEN 'approach_time'
             WHEN {_any_invalid_number(_MAGNITUDE)} THEN 'magnitude'
             WHEN {_any_invalid_number(*_BOUNDS) if rules.fill_missing else has_null_bound} THEN 'diameter'
             WHEN {_ARC} IS NOT NULL AND {_ARC_DAYS} IS NULL THEN 'arc'
             WHEN {_any_invalid_number(*_ORBIT_FIELDS.values())} THEN 'orbital_number'
             WHEN {_DETERMINATION_DATE} IS NOT NULL AND determined IS NULL THEN 'determination_time'
        END
    """
    return parsed.selectExpr(
        "*", f"{reason_expr} AS reason", f"{invalid_approach_count} AS bad_approaches"
    )


def _any_invalid_number(*fields: str) -> str:
    return " OR ".join(
        f"{field} IS NOT NULL AND {_PARSED_NUMBER_EXPRS[field]} IS NULL"
        for field in fields
    )
