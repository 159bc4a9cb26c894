"""Validate and parse numeric strings.

A valid number has an optional sign, digits with an optional decimal point, an optional exponent, optional surrounding
spaces, and a magnitude below 10^15. Any other non-null string is invalid. A plain cast would also accept ``NaN``,
``1d`` and ``0x1p3``.
"""

DECIMAL = "DECIMAL(38,18)"

_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path: nearly all numbers match this pattern, and its digit limit makes the magnitude check unnecessary.
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]{0,15}+(?:\.[0-9]++)?+(?<=[0-9])\z"


def is_number(text: str) -> str:
    """Check whether ``text`` is a valid number; return null for null input."""
    return (
        f"({text} RLIKE r'{_PLAIN_NUMBER_PATTERN}' "
        f"OR {text} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({text} AS DOUBLE)) < 1E15)"
    )


def is_invalid_number(text: str) -> str:
    """Check whether ``text`` is non-null but not a valid number."""
    return f"({is_number(text)} IS FALSE)"


def to_double(text: str) -> str:
    """Parse ``text`` as a double, normalizing negative zero; return null for null or invalid input."""
    return f"IF({is_number(text)}, try_cast({text} AS DOUBLE) + 0D, NULL)"


def to_decimal(text: str) -> str:
    """Parse ``text`` as a decimal, exact to 18 decimal places; return null for null or invalid input."""
    # The decimal cast rejects 0e50 and would expand every decimal place of 1e-99999999.
    is_zero_with_exponent = f"(contains({text}, 'e') OR contains({text}, 'E')) AND try_cast({text} AS DOUBLE) = 0"
    return f"IF({is_number(text)}, try_cast(IF({is_zero_with_exponent}, '0', {text}) AS {DECIMAL}), NULL)"


def whole(number: str, integer_type: str) -> str:
    """Cast ``number`` to INT or BIGINT; return null if it has a fractional part or overflows."""
    return f"IF({number} % 1 = 0, try_cast({number} AS {integer_type}), NULL)"


def decimal_midpoint(low: str, high: str) -> str:
    """Average two decimals at scale 18. At maximum precision, Spark would reduce the scale to make room for a carry."""
    return f"CAST((CAST({low} AS DECIMAL(34,18)) + CAST({high} AS DECIMAL(34,18))) * 0.5 AS {DECIMAL})"


def round_reading(value: str, decimals: int | None) -> str:
    """Round the scaled floating-point value half to even, as NumPy does: 1.015 gives 1.01. ``None`` skips rounding."""
    if decimals is None:
        return value
    return f"(rint({value} * {10**decimals}D) / {10**decimals}D + 0D)"


def double_literal(number: float | None) -> str:
    """Format ``number`` as a full-precision SQL DOUBLE literal."""
    return "CAST(NULL AS DOUBLE)" if number is None else f"CAST('{number!r}' AS DOUBLE)"


def with_decimal_point(text: str) -> str:
    """Replace a decimal comma with a decimal point, so ``1,25`` becomes ``1.25``.

    Other strings are unchanged, including ``1,250``, where the comma may be a thousands separator.
    """
    return rf"regexp_replace({text}, r'^( *+[+-]?[0-9]++),(?![0-9]{{3}} *+\z)([0-9]++ *+)\z', '$1.$2')"


def without_placeholder(text: str) -> str:
    """Replace the feeds' missing-value placeholders with null, leaving other strings unchanged."""
    return f"IF(lower(trim({text})) IN ('', 'nan', 'n/a', '--', '?'), NULL, {text})"
