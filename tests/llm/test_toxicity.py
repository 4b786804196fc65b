import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strayflow.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_cumulative_link,
)
from strayflow.llm.queries import read_table, toxicity_ratings
from strayflow.llm.toxicity import drop_toxic, fit_severity, predict_severity
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, words

# Placeholder toxic words for testing, in order of increasing severity.
INSULTS = [
    [],
    ["grumbler", "dullard"],
    ["blighter", "rotter"],
    ["villainous", "scoundrel"],
]


def make_graded_text(grade: int, seed) -> str:
    rng = random.Random(seed)
    tokens = words(rng.randint(40, 200), seed) + (
        rng.choices(INSULTS[grade], k=4) if grade else []
    )
    return " ".join(rng.sample(tokens, len(tokens)))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic double")


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense_features = rng.normal(size=(6000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    levels = (
        rng.random((6000, 1))
        < exceedance_probabilities(dense_features @ weights, thresholds)
    ).sum(axis=1)
    features = SparseRows(*np.nonzero(dense_features), dense_features.ravel(), 6000)
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        features, 3, levels, np.ones(6000), penalty=0.3
    )
    assert fitted_weights == pytest.approx(
        weights, abs=0.15
    ) and fitted_thresholds == pytest.approx(thresholds, abs=0.15)


def test_classifies_four_severity_grades_on_held_out_texts(spark):
    docs_df = documents(
        spark, [make_graded_text(doc_id % 4, doc_id) for doc_id in range(1000)]
    )
    labels_df = labels(
        spark,
        [(doc_id, float(doc_id % 4)) for doc_id in range(800)]
        + [(None, 3.0), (5, None), (0, 0.0)],
    )
    model = fit_severity(docs_df, labels_df, max_rows_per_grade=150)
    assert list(model.grades) == [0, 1, 2, 3] and np.all(np.diff(model.thresholds) > 0)
    predictions = predict_severity(docs_df.filter("doc_id >= 800"), model).collect()
    assert np.mean([round(row.severity) == row.doc_id % 4 for row in predictions]) > 0.9
    assert all(
        sum(row.probabilities) == pytest.approx(1) and min(row.probabilities) >= 0
        for row in predictions
    )


def test_drop_toxic_keeps_edge_case_texts_and_does_not_truncate_long_texts(spark):
    train_df = documents(
        spark,
        [make_graded_text(3 * (doc_id % 5 == 0), doc_id) for doc_id in range(300)]
        + EDGE_CASE_TEXTS,
    )
    labels_df = labels(
        spark,
        [(doc_id, float(doc_id % 5 == 0 and doc_id < 300)) for doc_id in range(308)],
    )
    model = fit_severity(train_df, labels_df, max_entries=300)
    toxic_suffix_text = " ".join(
        words(8000, "long") + ["SCOUNDREL!", "Villainous,"] * 80
    )
    docs_df = documents(
        spark, [toxic_suffix_text, *EDGE_CASE_TEXTS, (3, ""), (None, "no id")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [3, *range(1, len(EDGE_CASE_TEXTS) + 1)]
    )


@pytest.mark.parametrize(
    ("known", "severity"), [([], 0), ([(0, 2.0), (1, 2.0), (2, float("nan"))], 2)]
)
def test_predicts_constant_severity_with_fewer_than_two_grades(spark, known, severity):
    docs_df = documents(spark, ["some text", None, "more"])
    model = fit_severity(docs_df, labels(spark, known))
    assert [row.severity for row in predict_severity(docs_df, model).collect()] == [
        severity
    ] * 3
    assert (
        predict_severity(
            documents(spark, []),
            fit_severity(documents(spark, []), labels(spark, known)),
        ).count()
        == 0
    )


def test_predicts_held_out_corpus_labels(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.xxhash64("doc_id", F.lit(1)) % 5 == 0
    predictions = collect_by_id(
        predict_severity(docs_df, fit_severity(docs_df, labels_df.filter(~is_held_out)))
    )
    labeled_predictions = [
        (row.toxic, predictions[row.doc_id].toxic)
        for row in labels_df.filter(is_held_out).collect()
    ]
    assert (
        np.mean([predicted for is_toxic, predicted in labeled_predictions if is_toxic])
        > 0.85
    )
    assert (
        np.mean(
            [predicted for is_toxic, predicted in labeled_predictions if not is_toxic]
        )
        < 0.01
    )
    assert toxicity_ratings(spark, str(data_root / "sf0.001")).count() == 200
