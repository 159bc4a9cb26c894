"""Tests for number, timestamp, energy band and key expressions."""

import math
from decimal import Decimal

import numpy as np
import pytest

from skyledger.functions import energy, keys, numbers, times
from tests.builders import make_df
from tests.comparison import at, rows


def evaluate(spark, expression, texts):
    """Evaluate ``expression`` with ``texts`` as column ``text`` and return a mapping of input to result."""
    input_df = make_df(spark, "place INT, text STRING", list(enumerate(texts)))
    return {
        text: value
        for _, text, value in rows(
            input_df.selectExpr("place", "text", f"{expression} AS value")
        )
    }


CASTABLE_JUNK = ["NaN", "Infinity", "1d", "1f", "0x1p3", "1\n", "\t1", "1e15"]
JUNK = [*CASTABLE_JUNK, "", " ", "n/a", "1,25", ".", "-", "1e", "1 2", "١"]
NUMBERS = [
    "1",
    "-1.50",
    "+.5",
    "5.",
    " 1e2 ",
    "1E-2",
    "0e50",
    "999999999999999.99",
    "0000000000000000001",
]


def test_to_double_parses_only_valid_numbers(spark):
    parsed = evaluate(spark, numbers.to_double("text"), [*JUNK, *NUMBERS, None])
    assert parsed == {
        **dict.fromkeys([*JUNK, None]),
        **{text: float(text) for text in NUMBERS},
    }


def test_is_invalid_number_does_not_flag_null(spark):
    flags = evaluate(spark, numbers.is_invalid_number("text"), [*JUNK, *NUMBERS, None])
    assert {text for text, flag in flags.items() if flag} == set(JUNK)


def test_to_decimal_preserves_precision(spark):
    texts = [*NUMBERS, "123456.123456789012345678"]
    parsed = evaluate(spark, numbers.to_decimal("text"), [*texts, *JUNK, "1e-99999999"])
    assert parsed == {
        **{text: Decimal(text) for text in texts},
        **dict.fromkeys(JUNK),
        "1e-99999999": 0,
    }


def test_midpoint_preserves_18_decimal_places_for_largest_values(spark):
    left = "999999999999999.00000000000000001"
    right = "999999999999999"
    midpoint_expr = numbers.decimal_midpoint(
        numbers.to_decimal("text"), numbers.to_decimal(f"'{right}'")
    )
    assert evaluate(spark, midpoint_expr, [left]) == {
        left: Decimal("999999999999999.000000000000000005")
    }


def test_round_reading_matches_numpy(spark):
    texts = [f"{thousandths / 1000:.3f}" for thousandths in range(-2005, 2005, 5)]
    rounded = evaluate(
        spark, numbers.round_reading(numbers.to_double("text"), 2), texts
    )
    assert rounded == {text: np.round(float(text), 2) for text in texts}
    assert (rounded["1.015"], rounded["0.125"]) == (1.01, 0.12)
    assert math.copysign(1, rounded["-0.005"]) == 1


@pytest.mark.parametrize(
    ("parser", "valid", "invalid"),
    [
        (
            times.approach_time,
            {
                "2024-Mar-05 07:30": "2024-03-05 07:30",
                "1900-jAN-1 0:5": "1900-01-01 00:05",
            },
            [
                "1900-Feb-29 07:30",
                "2024-March-05 07:30",
                "2024-03-05 07:30",
                "2024-Mar-05",
                "2024-Mar-05 24:00",
            ],
        ),
        (
            times.determination_time,
            {"2024-03-05 07:30:09": "2024-03-05 07:30:09"},
            [
                "2024-03-05",
                "2024-03-05T07:30:09",
                "2024-3-5 07:30:09",
                "0000-03-05 07:30:09",
            ],
        ),
        (
            times.publication_time,
            {
                "2024-03-05T07:30:09Z": "2024-03-05 07:30:09",
                "2024-03-05T07:30:09.12Z": "2024-03-05 07:30:09.120",
            },
            [
                "2024-03-05T07:30:09+00:00",
                "2024-03-05T07:30:09",
                "2024-03-05T07:30:60Z",
                " 2024-03-05T07:30:09Z",
            ],
        ),
        (
            times.tag_minute,
            {
                "2024-03-05 07:30": "2024-03-05 07:30",
                "2024-03-05T07:30:59.999+02:00": "2024-03-05 07:30",
            },
            [
                "2024",
                "2024-13-05 07:30",
                "2024-03-05 25:61:00",
                "2024-03-05 07:30:61",
                "2024-03-05 07:30 ",
            ],
        ),
    ],
)
def test_timestamp_parsers_accept_only_their_own_format(spark, parser, valid, invalid):
    parsed = evaluate(spark, parser("text"), [*valid, *invalid, "", None])
    assert parsed == {
        **{text: at(expected) for text, expected in valid.items()},
        **dict.fromkeys([*invalid, "", None]),
    }


def test_calendar_fields_pair_iso_week_with_calendar_year(spark):
    fields_expr = (
        f"array({', '.join(times.calendar_fields('timestamp(text)').values())})"
    )
    assert evaluate(spark, fields_expr, ["2021-01-01 00:00", "2024-12-30 10:30"]) == {
        "2021-01-01 00:00": [2021, 1, 1, 53, 1, 0, 0],
        "2024-12-30 10:30": [2024, 4, 12, 1, 30, 10, 30],
    }


def test_run_labels_and_cutoffs(spark):
    run_at = "timestamp(text)"
    cutoff_expr = f"string({times.lookback_cutoff(run_at, 12)})"
    labels_expr = f"array({times.observation_day(run_at, 2)}, {times.hour_label(run_at)}, {cutoff_expr})"
    assert evaluate(spark, labels_expr, ["2024-03-01 07:30:59"]) == {
        "2024-03-01 07:30:59": ["2024-02-28", "2024-03-01T07", "2024-02-29 19:30:00"]
    }


def test_energy_digits_and_energy_code_parse_band_labels(spark):
    energy_expr = f"array({energy.energy_digits('text')}, {energy.energy_code('text')})"
    assert evaluate(
        spark, energy_expr, [">=10 MeV", ">=10MeV", ">=2 MeV", ">=0.5 MeV", "n/a"]
    ) == {
        ">=10 MeV": [10, 10],
        ">=10MeV": [10, None],
        ">=2 MeV": [2, None],
        ">=0.5 MeV": [0, None],
        "n/a": [None, None],
    }


def test_surrogate_keys_distinguish_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    ids = rows(
        make_df(spark, "one STRING, other STRING", pairs).selectExpr(
            keys.surrogate_key("one", "other")
        )
    )
    assert len(set(ids)) == len(pairs)
    assert {len(value) for (value,) in ids} == {16}


def test_stable_fractions_are_uniform_and_depend_on_the_seed(spark):
    names_df = spark.range(10_000).selectExpr("concat('asteroid ', id) AS name")
    fractions = np.array(
        rows(
            names_df.selectExpr(
                keys.stable_fraction("name", 1), keys.stable_fraction("name", 2)
            )
        )
    )
    assert np.histogram(fractions[:, 0], bins=5, range=(0, 1))[0] == pytest.approx(
        [2000] * 5, abs=200
    )
    assert abs(np.corrcoef(fractions.T)[0, 1]) < 0.05
