"""Train, evaluate and apply the threat classifier."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import double_literal
from skyledger.operators.classifier import Classifier, NetworkSettings, Scaling
from skyledger.operators.sequences import with_blockwise_windows, with_balanced_blocks
from skyledger.plans.threat.features import (
    FEATURES,
    LABEL,
    assign_folds,
    extract_record_features,
    assign_train_test_split,
)
from skyledger.session import materialize, run_concurrently
from skyledger.sources.folders import list_committed_versions, new_version

log = logging.getLogger(__name__)

DEFAULT_SETTINGS = NetworkSettings()

_IS_THREAT = "probability > 0.5D"
_IS_RIGHT = f"CAST(({_IS_THREAT}) = ({LABEL} = 1) AS INT)"


def standardize(records: DataFrame, folder: str) -> DataFrame:
    """Fit a scaler on the training set, save it to ``folder``, and return each feature value with its z-score."""
    spark = records.sparkSession
    examples = materialize(assign_train_test_split(records), "threat-examples")
    scaler = Scaling.fit(examples.filter("split = 'train'"), list(FEATURES))
    with new_version(spark, folder) as path:
        scaler.save(spark, path)
    stack_args = ", ".join(
        f"'{name}', {name}, split, {double_literal(mean)}, {double_literal(scale)}, {z}"
        for name, mean, scale, z in zip(
            scaler.features, scaler.means, scaler.scales, scaler.z_scores()
        )
    )
    columns = "feature, raw_value, split, train_mean, train_scale, z"
    return examples.selectExpr(
        "name", f"stack({len(FEATURES)}, {stack_args}) AS ({columns})"
    )


def train(
    records: DataFrame, model_folder: str, settings: NetworkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the classifier on the training set, save it, and log its test accuracy.

    Returns each asteroid that has complete features, with its ``split``, ``probability`` and ``predicted`` label.
    Raises ``ValueError`` rather than replacing a saved model when the training set is empty.
    """
    spark = records.sparkSession
    examples = materialize(assign_train_test_split(records), "threat-examples")
    train_df = examples.filter("split = 'train'")
    if list_committed_versions(spark, model_folder) and train_df.isEmpty():
        raise ValueError(
            f"there are no complete asteroids to train on; keeping the model in {model_folder}"
        )
    classifier = Classifier.fit(train_df, "name", list(FEATURES), LABEL, settings)
    classifier.save(spark, model_folder)
    predictions = classifier.with_probability(examples).selectExpr(
        "name", LABEL, "split", "probability", f"CAST({_IS_THREAT} AS INT) AS predicted"
    )
    test_count, accuracy = (
        predictions.filter("split = 'test'")
        .selectExpr("count(*)", f"avg({_IS_RIGHT})")
        .first()
    )
    log.info("accuracy on %d test asteroids: %s", test_count, accuracy)
    return predictions


def compute_metrics_by_split(predictions: DataFrame) -> DataFrame:
    """Compute accuracy, majority-class baseline accuracy and exact ROC AUC for each split.

    AUC is the probability that a positive example scores above a negative one, with ties counting as half. It is
    computed from cumulative counts over the distinct probabilities, which avoids a pairwise join.
    """
    counts_by_score = predictions.groupBy("split", "probability").agg(
        F.expr(f"count_if({LABEL} = 1) AS threats"),
        F.expr(f"count_if({LABEL} = 0) AS harmless"),
        F.expr(f"sum({_IS_RIGHT}) AS labelled_right"),
    )
    blocks = with_balanced_blocks(counts_by_score, ["split", "probability"])
    ranked = with_blockwise_windows(
        blocks,
        ["split"],
        ["probability"],
        "block",
        running={"harmless_so_far": "harmless"},
    )
    return ranked.groupBy("split").agg(
        F.expr("sum(threats + harmless) AS asteroids"),
        F.expr("sum(labelled_right) / sum(threats + harmless) AS accuracy"),
        F.expr(
            "greatest(sum(threats), sum(harmless)) / sum(threats + harmless) AS majority_accuracy"
        ),
        F.expr(
            "try_divide(sum(threats * (harmless_so_far - harmless / 2)), 1D * sum(threats) * sum(harmless)) AS auc"
        ),
    )


def evaluate_thresholds(
    predictions: DataFrame, threshold_pcts: Sequence[int] = range(10, 100, 10)
) -> DataFrame:
    """Compute the test set's confusion matrix and accuracy at each threshold in a single pass over ``predictions``."""

    def build_confusion_matrix_expr(threshold_pct: int) -> str:
        is_positive = f"probability > {threshold_pct / 100}D"
        cells = {
            "tp": (is_positive, 1),
            "fp": (is_positive, 0),
            "tn": (f"NOT {is_positive}", 0),
            "fn": (f"NOT {is_positive}", 1),
        }
        count_exprs = (
            f"count_if(split = 'test' AND {prediction} AND {LABEL} = {label}) AS {name}"
            for name, (prediction, label) in cells.items()
        )
        return f"struct({threshold_pct} AS threshold_pct, {', '.join(count_exprs)})"

    totals = predictions.selectExpr(
        "count(*) AS asteroids",
        f"count_if({LABEL} = 1) AS threats",
        f"array({', '.join(map(build_confusion_matrix_expr, threshold_pcts))}) AS thresholds",
    )
    accuracy_expr = "try_divide(tp + tn, tp + fp + tn + fn) AS accuracy"
    exploded = totals.selectExpr("*", "inline(thresholds)")
    return exploded.selectExpr(
        "threshold_pct", "asteroids", "threats", "tp", "fp", "tn", "fn", accuracy_expr
    )


def cross_validate(
    records: DataFrame, num_folds: int = 5, settings: NetworkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return out-of-fold predictions for asteroids with complete features, and log each fold's accuracy.

    ``disagrees`` is true where the prediction differs from the hazard flag.
    """
    examples = materialize(assign_folds(records, num_folds), "threat-examples")

    def score_fold(fold: int) -> DataFrame:
        classifier = Classifier.fit(
            examples.filter(f"fold != {fold}"), "name", list(FEATURES), LABEL, settings
        )
        return classifier.with_probability(examples.filter(f"fold = {fold}"))

    fold_predictions = run_concurrently(
        records.sparkSession, (partial(score_fold, fold) for fold in range(num_folds))
    )
    predictions = reduce(DataFrame.union, fold_predictions)
    for fold, accuracy in sorted(
        predictions.groupBy("fold").agg(F.expr(f"avg({_IS_RIGHT})")).collect()
    ):
        log.info("accuracy of fold %d: %.4f", fold, accuracy)
    return predictions.selectExpr(
        "name", LABEL, "fold", "probability", f"{_IS_RIGHT} = 0 AS disagrees"
    )


def with_threat_label(features: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace the feature columns with ``probability`` and ``label``; both are null for incomplete features."""
    label_expr = f"CASE WHEN {_IS_THREAT} THEN 'Threat' WHEN probability IS NOT NULL THEN 'Non-Threat' END AS label"
    return classifier.with_probability(features).selectExpr(
        f"* EXCEPT ({', '.join(FEATURES)})", label_expr
    )


def label_records(records: DataFrame, model_folder: str) -> DataFrame:
    """Label every distinct record, including historical versions, with the classifier saved in ``model_folder``."""
    features = extract_record_features(records, "record_id", "name").distinct()
    return with_threat_label(
        features, Classifier.load(records.sparkSession, model_folder)
    )
