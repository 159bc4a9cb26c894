"""Extract the five features used to predict an asteroid's hazard flag, and assign train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.keys import stable_fraction
from skyledger.functions.numbers import to_double
from skyledger.operators.frames import to_select_exprs
from skyledger.plans.neo.catalogue import HAZARDOUS, current_records

# Train/test split defaults and the label column (1 for a hazardous asteroid).
SEED = 42
TEST_FRACTION = 0.2
LABEL = "threat_level"


def _zero_if_missing(text: str) -> str:
    return f"IF({text} IS NULL, 0D, {to_double(text)})"


# ``velocity`` is a proxy in AU * degrees/day. The distance comes from the first listed close approach.
FEATURES = {
    "eccentricity": to_double("orbital_data.eccentricity"),
    "semi_major_axis": to_double("orbital_data.semi_major_axis"),
    "inclination": to_double("orbital_data.inclination"),
    "velocity": " * ".join(
        map(
            _zero_if_missing,
            ("orbital_data.perihelion_distance", "orbital_data.mean_motion"),
        )
    ),
    "distance_from_earth": _zero_if_missing(
        "get(close_approach_data.miss_distance.kilometers, 0)"
    ),
}

_IS_COMPLETE_EXPR = (
    " AND ".join(f"{name} IS NOT NULL" for name in FEATURES) + " AS complete"
)


def extract_record_features(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return each record's ``passthrough_columns``, features and a ``complete`` flag (no null features)."""
    return records.selectExpr(
        *passthrough_columns, *to_select_exprs(FEATURES)
    ).selectExpr("*", _IS_COMPLETE_EXPR)


def extract_asteroid_features(records: DataFrame) -> DataFrame:
    """Return one row per asteroid with the features and label from its current record."""
    current = current_records(
        records, **FEATURES, **{LABEL: f"CAST({HAZARDOUS} AS INT)"}
    )
    return current.selectExpr("name", *FEATURES, LABEL, _IS_COMPLETE_EXPR)


def assign_train_test_split(
    records: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign a ``split`` to asteroids with complete features. Hashing by name keeps it stable as the catalogue grows."""
    split_expr = f"IF({stable_fraction('name', seed)} < {test_fraction}D, 'test', 'train') AS split"
    return (
        extract_asteroid_features(records)
        .filter("complete")
        .selectExpr("* EXCEPT (complete)", split_expr)
    )


def assign_folds(records: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Assign a zero-based ``fold`` to asteroids with complete features, hashing by name like the train/test split."""
    fold_expr = f"CAST({stable_fraction('name', seed)} * {num_folds} AS INT) AS fold"
    return (
        extract_asteroid_features(records)
        .filter("complete")
        .selectExpr("* EXCEPT (complete)", fold_expr)
    )
