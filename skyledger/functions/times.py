"""SQL expressions for the feeds' four timestamp formats, calendar fields, and collector run cut-offs and labels.

Each parser returns null unless the text matches its format exactly and is a valid date and time.
"""

from datetime import datetime

# The Julian date of 1970-01-01 00:00 UTC.
_UNIX_EPOCH_JULIAN_DATE = 2440587.5

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATE_PATTERN = _YEAR_PATTERN + "-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "[0-9]{2}:[0-9]{2}"
_SECONDS_PATTERN = ":[0-5][0-9]"

_APPROACH_TIME_PATTERN = _YEAR_PATTERN + "-[A-Za-z]{3}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}"
_DETERMINATION_TIME_PATTERN = (
    f"{_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}"
)
_PUBLICATION_TIME_PATTERN = (
    rf"{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:\.[0-9]{{1,6}})?Z"
)
_TIME_TAG_PATTERN = rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN}(?:\.[0-9]++)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> str:
    return rf"IF({text} RLIKE r'^{pattern}\z', {parse_expr}, NULL)"


def approach_time(text: str) -> str:
    """Parse ``2024-Mar-05 07:30``. The month may have any case; day, hour and minute may have one digit."""
    return _parse_if_matches(
        text, _APPROACH_TIME_PATTERN, f"try_to_timestamp({text}, 'yyyy-MMM-d H:m')"
    )


def determination_time(text: str) -> str:
    """Parse ``2024-03-05 07:30:09``."""
    return _parse_if_matches(
        text, _DETERMINATION_TIME_PATTERN, f"try_cast({text} AS TIMESTAMP)"
    )


def publication_time(text: str) -> str:
    """Parse ``2024-03-05T07:30:09Z`` with up to six fraction digits. An offset in place of the Z is invalid."""
    return _parse_if_matches(
        text, _PUBLICATION_TIME_PATTERN, f"try_cast(replace({text}, 'Z') AS TIMESTAMP)"
    )


def tag_minute(text: str) -> str:
    """Parse a weather time tag, truncated to the minute. Any UTC offset is dropped, not applied."""
    return _parse_if_matches(
        text, _TIME_TAG_PATTERN, f"try_cast(left({text}, 16) AS TIMESTAMP)"
    )


def as_approach_time(text: str) -> str:
    """Rewrite ``2024-03-05 07:30`` as an approach time. Other text stays."""
    timestamp = _parse_if_matches(
        text,
        f"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}",
        f"try_cast({text} AS TIMESTAMP)",
    )
    return f"coalesce(date_format({timestamp}, 'yyyy-MMM-dd HH:mm'), {text})"


def as_publication_time(text: str) -> str:
    """Convert a timestamp with a UTC offset or no time zone to the publication time format.

    The offset is applied. Other text is returned unchanged.
    """
    pattern = rf"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:\.[0-9]{{1,6}})?(?:[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?"
    timestamp = _parse_if_matches(text, pattern, f"try_cast({text} AS TIMESTAMP)")
    return f"coalesce(concat(replace(string({timestamp}), ' ', 'T'), 'Z'), {text})"


def calendar_fields(timestamp: str) -> dict[str, str]:
    """Return calendar field expressions by name. ``week`` is the ISO week, but ``year`` is the calendar year."""
    return {
        "year": f"year({timestamp})",
        "quarter": f"quarter({timestamp})",
        "month": f"month({timestamp})",
        "week": f"weekofyear({timestamp})",
        "day": f"dayofmonth({timestamp})",
        "hour": f"hour({timestamp})",
        "minute": f"minute({timestamp})",
    }


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL literal. A naive datetime is interpreted as UTC."""
    return f"TIMESTAMP '{timestamp.isoformat()}'"


def julian_date(timestamp: str) -> str:
    """Convert a timestamp to a Julian date, without any time-scale correction."""
    return f"(unix_micros({timestamp}) / 86400E6 + {_UNIX_EPOCH_JULIAN_DATE}D)"


def decade(timestamp: str) -> str:
    """Return the year rounded down to a multiple of ten."""
    return f"CAST(year({timestamp}) DIV 10 * 10 AS INT)"


def minutes_between(start: str, end: str) -> str:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return f"((unix_seconds({end}) - unix_seconds({start})) DIV 60)"


def observation_day(run_at: str, lag_days: int) -> str:
    """Return the date ``lag_days`` before a run, in the asteroid catalogue's observation date format."""
    return f"date_format(date_sub(to_date({run_at}), {lag_days}), 'yyyy-MM-dd')"


def lookback_cutoff(run_at: str, hours: int) -> str:
    """Return the start of a run's look-back window, truncated to the minute."""
    return f"date_trunc('MINUTE', timestampadd(HOUR, {-hours}, {run_at}))"


def hour_label(run_at: str) -> str:
    """Format a run's date and hour, e.g. ``2024-03-05T07``."""
    return (
        f"concat(date_format({run_at}, 'yyyy-MM-dd'), 'T', date_format({run_at}, 'HH'))"
    )
