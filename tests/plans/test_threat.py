"""The threat classifier is evaluated on held-out asteroids."""

import logging
import math
from pathlib import Path

import pytest

from skyledger.operators.classifier import Classifier, NetworkSettings, Scaling
from skyledger.plans.lake.documents import document_rows, parse_documents
from skyledger.plans.threat import features, model, queries
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.neo import score_documents
from tests.builders import (
    add_input_file,
    asteroid,
    make_df,
    make_lake_file,
    make_orbit,
    record,
    table,
)
from tests.comparison import assert_tables_equal, rows


def compute_roc_auc(scored_pdf):
    is_threat = scored_pdf.threat_level == 1
    rank_sum = scored_pdf.probability.rank()[is_threat].sum()
    return (
        (rank_sum - is_threat.sum() * (is_threat.sum() + 1) / 2)
        / is_threat.sum()
        / (~is_threat).sum()
    )


@pytest.fixture(scope="module")
def records(spark, sample_dir):
    return read_table(spark, sample_dir, "neo_records")


@pytest.fixture(scope="module")
def trained(records, tmp_path_factory):
    """Train and save a model. Return its directory and the predictions it made before being saved."""
    model_dir = str(tmp_path_factory.mktemp("threat-model"))
    return model_dir, model.train(records, model_dir)


def test_split_holds_out_20_percent_regardless_of_partitioning_and_duplicates(
    spark, sample_dir, records
):
    split_pdf = queries.threat_split(spark, sample_dir).toPandas()
    for group in (
        split_pdf,
        *(class_pdf for _, class_pdf in split_pdf.groupby("threat_level")),
    ):
        assert abs((group.split == "test").sum() - len(group) / 5) <= 2 * math.sqrt(
            len(group)
        )
    resplit_df = features.assign_train_test_split(
        records.union(records).repartition(3)
    ).select("name", "split")
    assert rows(resplit_df) == sorted(zip(split_pdf.name, split_pdf.split))


def test_scaling_is_fitted_on_training_rows_only(spark, data_dir):
    for _, feature_pdf in (
        queries.threat_standardize(spark, data_dir).toPandas().groupby("feature")
    ):
        train_values = feature_pdf[feature_pdf.split == "train"].raw_value
        assert list(feature_pdf.train_mean) == pytest.approx(
            [train_values.mean()] * len(feature_pdf)
        )
        assert list(feature_pdf.z) == pytest.approx(
            list(
                (feature_pdf.raw_value - train_values.mean()) / train_values.std(ddof=0)
            )
        )


def test_scaling_handles_constant_feature_and_empty_training_set(spark):
    features_df = make_df(
        spark,
        "constant DOUBLE, varied DOUBLE",
        [(0.1, 1.0), (0.1, 5.0), (0.1, 1.0), (0.1, 5.0)],
    )
    for train_df, expected in (
        (features_df, [(0, -1), (0, 1)]),
        (features_df.limit(0), [(None, None)]),
    ):
        assert (
            rows(
                features_df.selectExpr(
                    *Scaling.fit(train_df, features_df.columns).z_scores()
                ).distinct()
            )
            == expected
        )


def test_empty_training_set_gives_neutral_predictions_and_never_overwrites_saved_model(
    spark, tmp_path
):
    incomplete_df = table(spark, "neo_records", [record(1, orbital_data=None)])
    assert rows(model.train(incomplete_df, str(tmp_path))) == []
    labelled_df = model.label_records(
        table(spark, "neo_records", [record(2)]), str(tmp_path)
    )
    assert labelled_df.first().probability == pytest.approx(0.5, abs=1e-3)
    with pytest.raises(ValueError, match="no complete asteroids"):
        model.train(incomplete_df, str(tmp_path))


def test_accuracy_and_roc_auc_handle_ties_and_single_class(spark):
    predictions = [
        ("test", 1, 0.9),
        ("test", 1, 0.5),
        ("test", 0, 0.5),
        ("test", 0, 0.1),
        ("test", 0, 0.7),
        ("train", 0, 0.2),
    ]
    scored_df = make_df(
        spark, "split STRING, threat_level INT, probability DOUBLE", predictions
    )
    assert rows(model.compute_metrics_by_split(scored_df)) == [
        ("test", 5, 0.6, 0.6, 0.75),
        ("train", 1, 1, 1, None),
    ]


def test_model_meets_minimum_auc_on_held_out_asteroids(trained):
    scored_pdf = trained[1].toPandas()
    assert compute_roc_auc(scored_pdf[scored_pdf.split == "test"]) >= 0.75
    assert scored_pdf.probability.between(0, 1).all()
    assert (scored_pdf.predicted == (scored_pdf.probability > 0.5)).all()


def test_model_is_independent_of_test_labels_and_row_order(records, trained, tmp_path):
    label_col = "is_potentially_hazardous_asteroid"
    flipped_df = records.join(
        trained[1].select("name", "split"), "name", "left"
    ).selectExpr(
        f"* EXCEPT ({label_col}, split)",
        f"IF(split = 'test', {label_col} IS NOT TRUE, {label_col}) AS {label_col}",
    )
    rescored_df = model.train(flipped_df.repartition(5), str(tmp_path))
    assert rows(rescored_df.select("name", "threat_level")) != rows(
        trained[1].select("name", "threat_level")
    )
    assert_tables_equal(
        rescored_df.select("name", "probability"),
        trained[1].select("name", "probability"),
        tolerance=1e-6,
    )


def test_threshold_metrics_match_pandas_confusion_matrix(trained):
    scored_pdf = trained[1].toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    expected = []
    for threshold_pct in range(10, 100, 10):
        y_pred, y_true = (
            test_pdf.probability > threshold_pct / 100,
            test_pdf.threat_level == 1,
        )
        confusion_counts = [
            mask.sum()
            for mask in (
                y_pred & y_true,
                y_pred & ~y_true,
                ~y_pred & ~y_true,
                ~y_pred & y_true,
            )
        ]
        expected.append(
            (
                threshold_pct,
                len(scored_pdf),
                scored_pdf.threat_level.sum(),
                *confusion_counts,
                (y_pred == y_true).mean(),
            )
        )
    assert rows(model.evaluate_thresholds(trained[1])) == expected


def test_reloaded_model_reproduces_scores_without_hazard_flag(records, trained):
    model_dir, original_df = trained
    labelled_pdf = model.label_records(
        records.drop("is_potentially_hazardous_asteroid"), model_dir
    ).toPandas()
    assert sorted(labelled_pdf.record_id) == [
        record_id for (record_id,) in rows(records.select("record_id").distinct())
    ]
    assert (labelled_pdf.label.isna() == ~labelled_pdf.complete).all()
    assert ((labelled_pdf.label == "Threat") == (labelled_pdf.probability > 0.5)).all()
    joined_pdf = original_df.toPandas().merge(labelled_pdf, on="name")
    assert (joined_pdf.probability_x - joined_pdf.probability_y).abs().groupby(
        joined_pdf.name
    ).min().max() < 1e-9


def test_streamed_documents_are_scored_once_and_match_batch_scores(
    spark, tmp_path, trained
):
    def score_stream():
        return score_documents(
            stream_table(spark, str(tmp_path), "lake_files"),
            trained[0],
            str(tmp_path / "job"),
        )

    add_input_file(
        tmp_path,
        "lake_files",
        [make_lake_file(1, "neo", [asteroid()]), make_lake_file(2, "neo", "[{")],
    )
    score_stream()
    add_input_file(
        tmp_path,
        "lake_files",
        [
            make_lake_file(
                3,
                "neo",
                [asteroid(orbital_data=make_orbit(inclination=None)), asteroid()],
            )
        ],
    )
    expected = (
        model.label_records(table(spark, "neo_records", [record(1)]), trained[0])
        .first()
        .probability
    )
    assert rows(score_stream().select("file_id", "pos", "probability")) == [
        (1, 0, expected),
        (3, 0, None),
        (3, 1, expected),
    ]


def test_cross_validation_scores_every_asteroid_out_of_fold(spark, sample_dir, trained):
    scored_pdf = queries.threat_cross_validation(spark, sample_dir).toPandas()
    assert sorted(scored_pdf.name) == [
        name for (name,) in rows(trained[1].select("name"))
    ]
    assert (
        scored_pdf.fold.value_counts() - len(scored_pdf) / 5
    ).abs().max() <= 2 * math.sqrt(len(scored_pdf))
    assert compute_roc_auc(scored_pdf) >= 0.8
    assert (
        scored_pdf.disagrees
        == ((scored_pdf.probability > 0.5) != (scored_pdf.threat_level == 1))
    ).all()


def test_batch_and_streaming_scores_meet_minimum_auc(
    spark, sample_dir, records, trained, tmp_path
):
    label_expr = (
        "CAST(is_potentially_hazardous_asteroid IS TRUE AS INT) AS threat_level"
    )
    labels_df = records.selectExpr("record_id", label_expr).distinct()
    batch_df = model.label_records(records, trained[0]).join(labels_df, "record_id")
    parsed_df = document_rows(
        parse_documents(read_table(spark, sample_dir, "lake_files"), "neo")
    )
    streamed_df = score_documents(
        stream_table(spark, sample_dir, "lake_files"), trained[0], str(tmp_path)
    )
    for scored_df in (
        batch_df,
        streamed_df.join(
            parsed_df.selectExpr("file_id", "pos", label_expr), ["file_id", "pos"]
        ),
    ):
        assert compute_roc_auc(scored_df.where("complete").toPandas()) >= 0.8


def test_model_trained_on_larger_catalogue_beats_majority_class_baseline(
    spark, sample_dir
):
    scored_df = queries.threat_model_train(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    )
    assert compute_roc_auc(scored_df.where("split = 'test'").toPandas()) >= 0.82
    metrics = model.evaluate_thresholds(scored_df).where("threshold_pct = 50").first()
    assert metrics.asteroids >= 4000
    assert metrics.tp + metrics.tn > max(
        metrics.tp + metrics.fn, metrics.tn + metrics.fp
    )


def test_training_runs_max_passes_unless_validation_triggers_early_stopping(
    spark, caplog
):
    noise_df = spark.range(300).selectExpr(
        "id", "sin(id) AS x", "cos(id * id) AS y", "CAST(hash(id) > 0 AS INT) AS flag"
    )

    def fit_and_get_pass_counts(**settings):
        caplog.clear()
        with caplog.at_level(logging.INFO, "skyledger"):
            Classifier.fit(
                noise_df,
                "id",
                ["x", "y"],
                "flag",
                NetworkSettings(tolerance=0, **settings),
            )
        return [log_record.args[0] for log_record in caplog.records]

    assert fit_and_get_pass_counts(max_passes=130, validation_share=0) == [100, 130]
    assert fit_and_get_pass_counts(max_passes=12, passes_per_round=5, patience=9) == [
        12
    ]
    assert fit_and_get_pass_counts(passes_per_round=5)[-1] < 100
