"""Test the quality classifier on held-out labels and synthetic low-quality documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from sector_signals.llm.quality import (
    fit_quality_model,
    keep_good,
    non_negative_risk_gradients,
)
from sector_signals.llm.queries import quality_scores, read_table
from sector_signals.llm.text_traits import extract_text_features
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import frame, collect_sorted_rows


def test_predicts_held_out_labels(spark, sample_data):
    sf_dir = str(sample_data / "sf0.1")
    scored_df = (
        quality_scores(spark, sf_dir)
        .filter("held_out")
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
    )
    acceptance_rates = dict(
        collect_sorted_rows(scored_df.groupBy("quality").agg(avg("predicted")))
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.05


def test_estimates_prior_and_drops_low_quality_documents_without_negative_labels(spark):
    positives = [(doc_id, generate_text(50 + doc_id, doc_id)) for doc_id in range(300)]
    negatives = [
        (doc_id, generate_text(90, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(300, 350)
    ]
    negatives += [(doc_id, "again " * doc_id) for doc_id in range(350, 400)]
    trusted_df = frame(spark, zip([*range(0, 300, 2), 0, None, 999]), "doc_id bigint")
    docs_df = make_documents_df(
        spark, [*positives, *negatives, positives[7], (None, generate_text(200, -1))]
    )
    model = fit_quality_model(docs_df, trusted_df, sample_rows=350)
    assert model.prior == pytest.approx(0.75, abs=0.05)
    filtered_df = keep_good(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        *sorted([7, *range(300)]),
    ]

    edge_cases_df = make_documents_df(
        spark, [(1, None), (2, ""), (3, generate_text(200_000, 1)), (4, "😀\0")]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            edge_cases_df.select("doc_id", model.score(col("text")))
        )
    ]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_trusted_sample_limit_does_not_exclude_unlabeled_documents(spark):
    positives = [
        (doc_id, generate_text(50 + doc_id % 200, doc_id)) for doc_id in range(900)
    ]
    negatives = [
        (doc_id, generate_text(90, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(900, 1100)
    ]
    negatives += [(doc_id, "again " * (doc_id - 1050)) for doc_id in range(1100, 1200)]
    docs_df = make_documents_df(spark, positives + negatives)
    trusted_df = frame(spark, zip(range(0, 900, 9)), "doc_id bigint")
    limited_model = fit_quality_model(docs_df, trusted_df, sample_rows=100)
    full_model = fit_quality_model(docs_df, trusted_df)
    assert limited_model.prior == pytest.approx(full_model.prior)
    assert (*limited_model.weights, limited_model.bias) == pytest.approx(
        (*full_model.weights, full_model.bias), abs=1e-4
    )


def test_fitted_model_is_local_minimum_of_reference_risk(spark):
    positives = [(doc_id, generate_text(50 + doc_id, doc_id)) for doc_id in range(150)]
    negatives = [
        (doc_id, generate_text(90, doc_id).replace(" ", "! ", doc_id - 150))
        for doc_id in range(150, 200)
    ]
    docs_df = make_documents_df(spark, positives + negatives)
    model = fit_quality_model(
        docs_df, frame(spark, zip(range(0, 150, 3)), "doc_id bigint")
    )
    features = np.array(
        [
            row
            for _, row in collect_sorted_rows(
                docs_df.select("doc_id", extract_text_features(col("text")))
            )
        ]
    )
    centered = features - np.outer(
        features[:, -1], features.sum(axis=0) / features[:, -1].sum()
    )
    scale = np.maximum(centered.std(axis=0), 0.04)

    def compute_risk(params: np.ndarray) -> float:
        weights, bias = params[:-1], params[-1]
        scores = 1 / (1 + np.exp(-(centered / scale)[:, :-1] @ weights - bias))
        trusted_scores = scores[0:150:3]
        negative_class_risk = max(
            0, scores.mean() - model.prior * trusted_scores.mean()
        )
        return (
            model.prior * -np.log(trusted_scores).mean()
            + negative_class_risk
            + 1e-3 * weights @ weights / 2
        )

    fitted_params = np.append((np.array(model.weights) * scale)[:-1], model.bias)
    directions = np.random.default_rng(1).normal(size=(500, len(fitted_params)))
    assert all(
        compute_risk(fitted_params + step_size * direction)
        > compute_risk(fitted_params) - 1e-8
        for direction in directions
        for step_size in (0.001, 0.01, 0.1)
    )


def test_gradient_is_reversed_when_risk_is_negative():
    positive_scores = np.array([0.9])
    assert (
        non_negative_risk_gradients(positive_scores, np.array([0.8]), prior=0.5)[1] > 0
    )
    assert (
        non_negative_risk_gradients(positive_scores, np.array([0.2]), prior=0.5)[1] < 0
    )


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_keeps_all_rows_without_trusted_documents(spark, rows):
    docs_df = make_documents_df(spark, rows)
    assert (
        collect_sorted_rows(
            keep_good(
                docs_df, fit_quality_model(docs_df, frame(spark, [], "doc_id bigint"))
            ),
            "doc_id",
            "text",
        )
        == rows
    )
