"""The asteroid star schema, with one fact row per asteroid version and close approach."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.numbers import DECIMAL
from skyledger.functions.times import decade
from skyledger.operators.star import TIME, Dimension, Period, Star, StarSchema
from skyledger.plans.neo.records import (
    IMPORT_RULES,
    MIDPOINT_COLUMNS,
    RecordRules,
    accepted_records,
    stage_records,
)
from skyledger.schemas import ORBITAL_NUMERIC_FIELDS
from skyledger.session import cached

MAGNITUDE = Dimension("dim_magnitude", "magnitude_id", {"magnitude": DECIMAL})
DIAMETER = Dimension(
    "dim_diameter",
    "diameter_id",
    dict.fromkeys(MIDPOINT_COLUMNS.values(), DECIMAL),
    large=True,
)
ORBIT_TYPE = Dimension(
    "dim_type",
    "type_id",
    {"class_range": "STRING"},
    optional=True,
    first_wins={"description": "STRING"},
    last_wins={"type_name": "STRING"},
)
DETAIL = Dimension(
    "dim_asteroid_detail",
    "asteroid_id",
    {
        "is_potentially_hazardous": "BOOLEAN",
        "is_sentry_object": "BOOLEAN",
        "arc_in_days": "INT",
        **dict.fromkeys(ORBITAL_NUMERIC_FIELDS, DECIMAL),
        "orbit_determination_date": "TIMESTAMP",
    },
    large=True,
)
NEO_STAR = StarSchema(
    name="neo",
    fact_table="fact_asteroid",
    dimensions=(TIME, MAGNITUDE, ORBIT_TYPE, DIAMETER, DETAIL),
    period=Period("approach_decade", "INT", decade("minute_ts")),
    # Daily batches contain recently refitted orbits, so their rows cluster by determination date.
    locality="coalesce(unix_seconds(orbit_determination_date) DIV 60, 0)",
    own_columns={"asteroid_name": "STRING"},
)


def load_records(
    records: DataFrame, warehouse: str, rules: RecordRules = IMPORT_RULES
) -> Star:
    """Load asteroid records into the star schema and quarantine rejects. The input needs an ``arrival`` column."""
    star = Star(records.sparkSession, warehouse, NEO_STAR)
    with cached(NEO_STAR.with_ids(stage_records(records, rules))) as staged:
        accepted = staged.filter("reason IS NULL")
        star.load(
            unnest_approaches(accepted),
            rejects=staged.filter("reason IS NOT NULL"),
            records=accepted,
        )
    return star


def unnest_approaches(accepted: DataFrame) -> DataFrame:
    """Explode ``approach_times`` into ``minute_ts``. A record without approaches keeps one row with a null time."""
    return accepted.selectExpr(
        "* EXCEPT (approach_times)", "explode_outer(approach_times) AS minute_ts"
    )


def asteroid_facts(star: Star) -> DataFrame:
    """Return the stored facts with their dimension values, excluding surrogate keys."""
    return star.view().selectExpr(
        "asteroid_name",
        "minute_ts AS approach_time",
        "class_range",
        "type_name",
        "magnitude",
        *DIAMETER.key,
        *DETAIL.key,
    )


def upsert_orbit_types(records: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of ``neo_records`` into the orbit class dimension at ``path`` and return the dimension."""
    return ORBIT_TYPE.upsert(accepted_records(records), path).selectExpr(
        "class_range",
        "hex(type_id) AS type_id",
        "type_name",
        "description",
        "first_arrival.origin_id AS first_record_id",
        "last_arrival.origin_id AS last_record_id",
    )
