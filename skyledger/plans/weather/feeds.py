"""Parse the four weather feeds of a snapshot into typed rows.

``mag`` and ``plasma`` are matrices: arrays of string arrays whose first row is a header with the field names.
``magnetometers`` and ``protons`` are arrays of structs. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame

from skyledger.functions.documents import list_length
from skyledger.functions.energy import energy_code, energy_digits
from skyledger.functions.numbers import is_invalid_number, round_reading, to_double
from skyledger.functions.times import tag_minute
from skyledger.operators.frames import to_select_exprs, with_columns_no_pushdown
from skyledger.sources.folders import write_version

SNAPSHOT_COLUMNS = ("snapshot_id", "station_id", "fetched_at")


@dataclass(frozen=True)
class Feed:
    """A weather feed and the fields to read from it in addition to ``time_tag``."""

    name: str
    fields: tuple[str, ...]
    is_matrix: bool

    def only(self, *fields: str) -> Feed:
        """Return a copy of this feed restricted to ``fields``, ignoring any it does not have."""
        return replace(
            self, fields=tuple(name for name in self.fields if name in fields)
        )

    def entries(self, column: str | None = None) -> str:
        """Return a SQL expression for the array of entries, excluding the header. The array is never null."""
        array_expr = f"coalesce({column or self.name}, array())"
        return (
            f"slice({array_expr}, 2, array_size({array_expr}))"
            if self.is_matrix
            else array_expr
        )

    def entry_count(self, column: str | None = None) -> str:
        """Return a SQL expression for the number of entries, excluding the header."""
        length = list_length(column or self.name)
        return f"greatest({length} - 1, 0)" if self.is_matrix else length

    def header_columns(self) -> list[str]:
        """Return the extra projections :meth:`text` requires: each field's header index, or -1 if missing."""
        if not self.is_matrix:
            return []
        field_literals = ", ".join(f"'{name}'" for name in ("time_tag", *self.fields))
        index_expr = f"CAST(array_position(get({self.name}, 0), wanted) AS INT) - 1"
        return [
            f"transform(array({field_literals}), wanted -> {index_expr}) AS {self.name}_cells"
        ]

    def text(self, entry: str, name: str) -> str:
        """Return a SQL expression for raw field ``name`` of ``entry``; null if missing from the header or entry."""
        if not self.is_matrix:
            return f"{entry}.{name}"
        return (
            f"get({entry}, {self.name}_cells[{('time_tag', *self.fields).index(name)}])"
        )


# The four feeds of the weather service and their fields, in the order the service lists them.
MAG = Feed(
    "mag", ("bx_gsm", "by_gsm", "bz_gsm", "lon_gsm", "lat_gsm", "bt"), is_matrix=True
)
PLASMA = Feed("plasma", ("density", "speed", "temperature"), is_matrix=True)
MAGNETOMETERS = Feed("magnetometers", ("he", "hp", "hn", "total"), is_matrix=False)
PROTONS = Feed("protons", ("flux", "energy"), is_matrix=False)
FEEDS = (MAG, PLASMA, MAGNETOMETERS, PROTONS)
FEED_NAMES = ", ".join(f"'{feed.name}'" for feed in FEEDS)

# The 13 quantities sampled every minute. Protons are sampled every five minutes, in several energy bands.
SERIES = (*MAG.fields, *PLASMA.fields, *MAGNETOMETERS.fields)


@dataclass(frozen=True)
class ReadingRules:
    """Parsing rules for readings: decimal ``places`` (``None`` for no rounding) and an energy band label parser."""

    places: int | None
    energy: Callable[[str], str]

    def value(self, name: str, raw_expr: str) -> str:
        """Return a SQL expression that parses field ``name`` as a double; null for null or invalid input."""
        return (
            self.energy(raw_expr)
            if name == "energy"
            else round_reading(to_double(raw_expr), self.places)
        )


ROUNDED_RULES = ReadingRules(places=2, energy=energy_digits)
FULL_PRECISION_RULES = ReadingRules(places=None, energy=energy_code)


def get_feeds_for_series(series: Sequence[str]) -> list[Feed]:
    """Return the feeds that contain any of ``series``, restricted to those fields."""
    return [pruned_feed for feed in FEEDS if (pruned_feed := feed.only(*series)).fields]


def explode_feed_entries(
    snapshots: DataFrame, feed: Feed, id_columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Return one row per entry: ``pos``, the full ``entry``, ``tag_text``, the minute ``time_tag`` and raw fields."""
    feed_df = snapshots.selectExpr(*id_columns, feed.name, *feed.header_columns())
    exploded_df = feed_df.selectExpr(
        f"* EXCEPT ({feed.name})", f"posexplode({feed.entries()}) AS (pos, entry)"
    )
    field_exprs = {
        "tag_text": feed.text("entry", "time_tag"),
        **{name: feed.text("entry", name) for name in feed.fields},
    }
    entries_df = exploded_df.selectExpr(
        *id_columns,
        f"'{feed.name}' AS feed",
        "pos",
        "entry",
        *to_select_exprs(field_exprs),
    )
    return with_columns_no_pushdown(entries_df, time_tag=tag_minute("tag_text"))


def clean_readings(
    snapshots: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    rules: ReadingRules = ROUNDED_RULES,
) -> DataFrame:
    """Return one typed row per entry with a valid time tag. Invalid readings and other feeds' columns are null."""

    def parse_feed(feed: Feed) -> DataFrame:
        value_exprs = to_select_exprs(
            {name: rules.value(name, name) for name in feed.fields}
        )
        valid_df = explode_feed_entries(snapshots, feed).filter("time_tag IS NOT NULL")
        return valid_df.selectExpr(
            "snapshot_id",
            "feed",
            "pos",
            "station_id",
            "fetched_at",
            "time_tag",
            *value_exprs,
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(parse_feed, feeds)
    )


def entry_verdicts(snapshots: DataFrame) -> DataFrame:
    """Return one row per entry with its snapshot columns and rejection ``reason`` (null for valid entries)."""
    columns = *SNAPSHOT_COLUMNS, "IF(time_tag IS NULL, 'time_tag', NULL) AS reason"
    return reduce(
        DataFrame.union,
        (
            explode_feed_entries(snapshots, feed.only()).selectExpr(*columns)
            for feed in FEEDS
        ),
    )


def quarantine_invalid_readings(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write a quarantine table to ``output_dir`` and return it.

    The table has one row per entry dropped for an invalid time tag, with the full ``entry`` as JSON, and one row
    per invalid reading replaced with null.
    """

    def build_quarantine_rows(feed: Feed) -> DataFrame:
        numeric_fields = [name for name in feed.fields if name != "energy"]
        stack_args = ", ".join(
            ["'time_tag', tag_text", *(f"'{name}', {name}" for name in numeric_fields)]
        )
        return (
            explode_feed_entries(snapshots, feed)
            .selectExpr(
                "*",
                f"stack({len(numeric_fields) + 1}, {stack_args}) AS (field, raw_text)",
            )
            .filter(
                f"IF(field = 'time_tag', time_tag IS NULL, time_tag IS NOT NULL AND {is_invalid_number('raw_text')})"
            )
            .selectExpr(
                "snapshot_id",
                "feed",
                "pos",
                "field",
                "IF(time_tag IS NULL, 'dropped', 'blanked') AS action",
                "raw_text",
                "IF(time_tag IS NULL, to_json(entry), NULL) AS entry",
            )
        )

    return write_version(
        reduce(DataFrame.union, map(build_quarantine_rows, FEEDS)), output_dir
    )
