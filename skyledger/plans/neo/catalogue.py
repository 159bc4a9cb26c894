"""The asteroid catalogue and its history. Asteroids are keyed by exact name; the latest fetched record is current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_double
from skyledger.functions.times import approach_time
from skyledger.operators.arrival import last_per_key
from skyledger.operators.frames import to_select_exprs
from skyledger.operators.joins import prefilter_history
from skyledger.operators.sequences import (
    with_blockwise_windows,
    slice_in_order,
    with_balanced_blocks,
)
from skyledger.plans.neo.records import CLASS_FIELDS, DIAMETER_BOUNDS, accepted_records
from skyledger.plans.neo.star import DETAIL
from skyledger.sources.stored import InsertOnlyTable, MergeTable

HAZARDOUS = "coalesce(is_potentially_hazardous_asteroid, false)"


def current_records(records: DataFrame, **fields: str) -> DataFrame:
    """Return the latest record for each asteroid, with ``name``, ``record_id``, ``fetched_at`` and the given fields."""
    named_records = records.filter("name IS NOT NULL").selectExpr(
        "name", "record_id", "fetched_at", *to_select_exprs(fields)
    )
    return last_per_key(named_records, ["name"], "struct(fetched_at, record_id)")


def diameter_midpoint(unit: str) -> str:
    """Return a SQL expression for the mean of a record's diameter bounds as a double, null unless both are numeric."""
    low, high = map(to_double, DIAMETER_BOUNDS[unit])
    return f"({low} + {high}) / 2"


def current_approach_lists(records: DataFrame) -> DataFrame:
    """Return current records with ``approaches``: sorted, distinct valid times, each with its minimum ``miss_km``."""
    current = current_records(
        records,
        hazardous=HAZARDOUS,
        sentry="coalesce(is_sentry_object, false)",
        listed="close_approach_data",
    )
    # Null distances sort as infinity, so the first entry for each approach time has the smallest known distance.
    sort_expr = f"""
        sort_array(filter(
            transform(listed, entry -> named_struct(
                'approach_time', {approach_time("entry.close_approach_date_full")},
                'miss_km', coalesce({to_double("entry.miss_distance.kilometers")}, double('Infinity')))),
            entry -> entry.approach_time IS NOT NULL))
    """
    dedup_expr = """
        transform(
            filter(in_order,
                   (entry, index) -> entry.approach_time IS DISTINCT FROM get(in_order, index - 1).approach_time),
            entry -> named_struct(
                'approach_time', entry.approach_time,
                'miss_km', IF(entry.miss_km < double('Infinity'), entry.miss_km, NULL)))
    """
    sorted_lists = current.selectExpr("* EXCEPT (listed)", f"{sort_expr} AS in_order")
    return sorted_lists.selectExpr("* EXCEPT (in_order)", f"{dedup_expr} AS approaches")


def close_approaches(records: DataFrame) -> DataFrame:
    """Explode each asteroid's current record into one row per approach time, or one null-time row if it has none."""
    unnested = current_approach_lists(records).selectExpr(
        "name", "record_id", "hazardous", "inline_outer(approaches)"
    )
    return unnested.selectExpr(
        "name", "approach_time", "record_id", "miss_km", "hazardous"
    )


def catalogue_page(records: DataFrame, page: int, size: int) -> DataFrame:
    """Return the zero-based ``page`` of asteroids sorted by name, each with its ``ordinal`` in the full catalogue."""
    if page < 0 or size < 1:
        raise ValueError("page must be at least 0 and size at least 1")
    page_rows = slice_in_order(
        current_records(records, magnitude="absolute_magnitude_h"),
        "name",
        page * size,
        size,
    )
    return page_rows.selectExpr(
        "ordinal", "name", "record_id", f"{to_double('magnitude')} AS magnitude"
    )


def orbit_history(records: DataFrame) -> DataFrame:
    """Build each asteroid's SCD Type 2 history: one row per run of accepted records with unchanged flags and orbit."""
    order_by = ["fetched_at", "record_id"]
    details = (
        accepted_records(records)
        .filter("asteroid_name IS NOT NULL")
        .selectExpr(
            "asteroid_name AS name",
            "arrival.fetched_at",
            "arrival.origin_id AS record_id",
            f"{DETAIL.id_expression} AS detail",
            "is_potentially_hazardous AS hazardous",
            "CAST(eccentricity AS DOUBLE) AS eccentricity",
        )
        .distinct()
    )
    lagged = with_blockwise_windows(
        with_balanced_blocks(details, ["name", *order_by]),
        ["name"],
        order_by,
        "block",
        previous={"earlier_detail": "detail"},
        running={"place": "1L"},
        totals={"all_records": ("sum", "1L")},
    )
    # A version ends where the next one starts, so scan the version starts from newest to oldest.
    version_starts = lagged.filter("detail IS DISTINCT FROM earlier_detail")
    versions = with_blockwise_windows(
        version_starts.selectExpr("* EXCEPT (detail, earlier_detail)", "-place AS age"),
        ["name"],
        ["age"],
        "-block",
        previous={"valid_to": "fetched_at", "next_place": "place"},
        running={"from_newest": "1L"},
        totals={"all_versions": ("sum", "1L")},
    )
    return versions.selectExpr(
        "name",
        "CAST(all_versions - from_newest + 1 AS INT) AS version",
        "record_id",
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(next_place, all_records + 1) - place AS records",
        "hazardous",
        "eccentricity",
    )


class StoredCatalogue:
    """A table with one current row per asteroid. Batches of records can be upserted in any order.

    A separate ledger of record IDs keeps the record counts exact when batches overlap or are replayed.
    """

    _FROM_CURRENT_RECORD = {
        "record_id": "BIGINT",
        "hazardous": "BOOLEAN",
        "magnitude": "DOUBLE",
        "diameter_km": "DOUBLE",
        "class_type": "STRING",
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        columns = {
            "name": "STRING",
            "first_seen": "TIMESTAMP",
            "last_seen": "TIMESTAMP",
            "records": "BIGINT",
        }
        merge_rules = {
            "first_seen": "min(first_seen)",
            "last_seen": "max(last_seen)",
            "records": "max(records)",
            **{
                name: f"max_by({name}, struct(last_seen, record_id))"
                for name in self._FROM_CURRENT_RECORD
            },
        }
        self._table = MergeTable(
            spark,
            f"{folder}/catalogue",
            columns | self._FROM_CURRENT_RECORD,
            ["name"],
            merge_rules,
        )
        self._ledger = InsertOnlyTable(
            spark,
            f"{folder}/record_ids",
            {"record_id": "BIGINT", "name": "STRING"},
            ["record_id"],
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert one batch of ``neo_records`` into the catalogue."""
        named_records = records.filter("name IS NOT NULL")
        self._ledger.upsert(named_records)
        fields = f"""
            struct(record_id, {HAZARDOUS} AS hazardous, absolute_magnitude_h, {CLASS_FIELDS["type_name"]} AS class_type,
                   struct(estimated_diameter.kilometers) AS estimated_diameter)
        """
        batch = named_records.groupBy("name").agg(
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
            F.expr(f"max_by({fields}, struct(fetched_at, record_id)) AS newest"),
        )
        ledger_rows = prefilter_history(self._ledger.read(), named_records, ["name"])
        counts = ledger_rows.groupBy("name").agg(F.expr("count(*) AS records"))
        updates = batch.join(counts, "name").selectExpr("* EXCEPT (newest)", "newest.*")
        numeric_exprs = {
            "magnitude": to_double("absolute_magnitude_h"),
            "diameter_km": diameter_midpoint("kilometers"),
        }
        self._table.upsert(updates.selectExpr("*", *to_select_exprs(numeric_exprs)))

    def read(self) -> DataFrame:
        """Return the current row for each asteroid."""
        return self._table.read().selectExpr(
            "name", "record_id", "* EXCEPT (name, record_id)"
        )
