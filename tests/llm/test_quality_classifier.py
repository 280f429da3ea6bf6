import numpy as np
import pytest
from pyspark.sql import functions as F

from custory.llm import queries
from custory.llm.ordinal import fit_ordinal, tail_probabilities
from custory.llm.quality_classifier import fit_grade_model, grade_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.0, 0.8, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.random((20_000, len(weights))) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        np.nonzero(features)[1],
        features.sum(axis=1),
        grades,
        len(weights),
        levels=4,
        l1=1,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.append(weights, thresholds), abs=0.1
    )

    sparse_weights, _ = fit_ordinal(
        np.nonzero(features)[1],
        features.sum(axis=1),
        grades,
        len(weights),
        levels=4,
        l1=200,
    )
    assert (sparse_weights == 0).tolist() == (weights == 0).tolist()


def test_tail_probabilities_decrease_from_one_to_zero_for_any_score():
    probabilities = tail_probabilities(np.array([-1e6, 0.5, 1e6]), np.array([0.5, 3.0]))
    assert probabilities == pytest.approx(
        np.array([[1, 0, 0, 0], [1, 0.5, 1 / (1 + np.exp(2.5)), 0], [1, 1, 1, 0]])
    )


def test_grades_unrated_documents_despite_noisy_and_invalid_ratings(spark):
    def make_text(seed):
        return [
            generate_text(seed, 60) + " you utter nincompoop",
            generate_text(seed, 60).replace(" ", "$$ "),
            generate_text(seed, 60),
        ][seed % 3]

    rows = [(i, make_text(i)) for i in range(150)] + EDGE_CASE_DOCS
    rating_rows = [(i, i % 3) for i in range(120)] + [
        (0, 0),
        (1, 2),
        (None, 1),
        (2, None),
        (5, 9),
        (901, 1),
        (7_777, 0),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    ratings = spark.createDataFrame(rating_rows, "doc_id long, grade int")
    graded = grade_documents(
        docs, fit_grade_model(docs, ratings, levels=3, max_rows=100), min_grade=2
    ).collect()

    assert sort_rows(row[:1] for row in graded) == sort_rows(row[:1] for row in rows)
    assert all(
        0 <= row.tail_probability <= row.expected_grade / 2 <= 1 for row in graded
    )
    by_id = {row.doc_id: row for row in graded}
    assert [(by_id[i].grade, by_id[i].kept) for i in range(120, 150)] == [
        (0, False),
        (1, False),
        (2, True),
    ] * 10
    assert by_id[901][1:] == by_id[902][1:]

    untrained_grades = grade_documents(
        docs, fit_grade_model(docs, ratings.limit(0), levels=3), min_grade=2
    )
    assert untrained_grades.drop("doc_id").distinct().count() == 1


def test_held_out_documents_are_selected_accurately(spark, data_root):
    docs, labels = (
        queries.table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = queries.labels_to_ratings(labels)
    held_out = F.col("doc_id") % 5 == 0
    graded = grade_documents(
        docs.where(held_out),
        fit_grade_model(docs, ratings.where(~held_out), 3),
        queries.GOOD,
    )
    pass_rates = dict(
        graded.drop("grade")
        .join(ratings, "doc_id")
        .groupBy("grade")
        .agg(F.avg(F.expr("int(kept)")))
        .collect()
    )
    assert (
        pass_rates[queries.GOOD] > 0.96
        and pass_rates[queries.POOR] < 0.05
        and pass_rates[queries.TOXIC] < 0.05
    )
