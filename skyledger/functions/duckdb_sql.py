"""DuckDB equivalents of the parsing rules, used in the reference SQL that the Spark jobs are tested against."""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def number(text: str, kind: str = "DOUBLE") -> str:
    """Parse ``text`` as the numeric SQL type ``kind``; return null for null or invalid input."""
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}') AND abs(try_cast(trim({text}) AS DOUBLE)) < 1e15"
    return f"(CASE WHEN {is_number} THEN try_cast(trim({text}) AS {kind}) END)"


def to_decimal(text: str) -> str:
    """Parse ``text`` as a decimal with scale 18."""
    return number(text, "DECIMAL(38,18)")


def junk(text: str) -> str:
    """Check whether ``text`` is non-null but not a valid number."""
    return f"({text} IS NOT NULL AND {number(text)} IS NULL)"


def reading(text: str) -> str:
    """Parse ``text`` as a number and round it half to even to two decimal places."""
    return f"(round_even({number(text)} * 100, 0) / 100 + 0)"


def to_utc(timestamp: str) -> str:
    """Convert a stored timestamp to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def approach_time(text: str) -> str:
    """Parse ``text`` as a close-approach timestamp; return null if invalid."""
    return _parse_if_matches(
        text,
        r"\d{4}-[A-Za-z]{3}-\d\d? \d\d?:\d\d?",
        f"try_strptime({text}, '%Y-%b-%d %H:%M')",
    )


def determination_time(text: str) -> str:
    """Parse ``text`` as an orbit determination timestamp; return null if invalid."""
    return _parse_if_matches(
        text,
        rf"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d",
        f"try_cast({text} AS TIMESTAMP)",
    )


def parse_publication_time(text: str) -> str:
    """Parse ``text`` as a publication timestamp; return null if invalid."""
    return _parse_if_matches(
        text,
        rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?Z",
        f"try_cast(rtrim({text}, 'Z') AS TIMESTAMP)",
    )


def parse_time_tag_minute(text: str) -> str:
    """Parse ``text`` as a time tag truncated to the minute; return null if invalid."""
    pattern = rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?"
    return _parse_if_matches(
        text, pattern, f"try_cast(left({text}, 16) || ':00' AS TIMESTAMP)"
    )


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%' THEN {parse_expr} END)"
