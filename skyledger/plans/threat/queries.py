"""Threat classifier jobs over the asteroid records in a data folder. Models are saved to a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.threat import features, model
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_table


def threat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the five threat features and the label for every asteroid."""
    return features.extract_asteroid_features(
        read_table(spark, data_dir, "neo_records")
    )


def threat_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split to asteroids with complete features."""
    examples = features.assign_train_test_split(
        read_table(spark, data_dir, "neo_records")
    )
    return examples.selectExpr("name", features.LABEL, "split")


def threat_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the features using means and standard deviations from the training set only."""
    return model.standardize(
        read_table(spark, data_dir, "neo_records"),
        new_scratch_path(spark, "threat-scaling"),
    )


def threat_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the training and test sets."""
    return model.train(
        read_table(spark, data_dir, "neo_records"),
        new_scratch_path(spark, "threat-model"),
    )


def threat_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy and ROC AUC on the training and test sets to detect overfitting."""
    return model.compute_metrics_by_split(threat_model_train(spark, data_dir))


def threat_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on the test set at nine decision thresholds."""
    return model.evaluate_thresholds(threat_model_train(spark, data_dir))


def threat_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold threat probability for each asteroid with complete features."""
    return model.cross_validate(read_table(spark, data_dir, "neo_records"))


def threat_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then reload it and label every record as Threat or Non-Threat."""
    records = read_table(spark, data_dir, "neo_records")
    model_folder = new_scratch_path(spark, "threat-model")
    model.train(records, model_folder)
    return model.label_records(records, model_folder)
