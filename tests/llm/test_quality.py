"""Test the weakly supervised quality model against known labeller accuracies and held-out labels."""

import numpy as np
import pytest

from civitide.llm.jobs import read_corpus
from civitide.llm.quality import fit_label_model, fit_quality_model, score_quality
from civitide.sources.tables import table_path
from tests.llm.corpus import documents
from tests.support import to_sorted_tuples


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = rng.random((100_000, 1)) < 0.7
    noisy_labels = true_labels == (rng.random((100_000, 5)) < accuracies)
    votes = np.where(rng.random((100_000, 5)) < 0.3, 1, 2 * noisy_labels)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    posteriors, estimated_accuracies = fit_label_model(patterns, counts)
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.02)
    assert np.average(posteriors, weights=counts) == pytest.approx(0.7, abs=0.02)


def test_scores_agree_with_held_out_labels(spark, data_dir):
    docs = read_corpus(spark, data_dir, "documents")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = fit_quality_model(docs.join(labels, "doc_id", "left_anti"))
    eval_df = score_quality(docs, model).join(
        labels.selectExpr("doc_id", "quality good"), "doc_id"
    )
    keep_rates = dict(
        to_sorted_tuples(
            eval_df.selectExpr("good", "int(keep) keep").groupBy("good").avg("keep")
        )
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.1


def test_scores_edge_case_rows(spark):
    sentence = "The ferry left at noon, and most of the town came down to watch it go. "
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "BUY!! " * 400_000),
        *[(None, sentence)] * 2,
    ]
    docs = documents(spark, rows)
    scores_df = score_quality(docs, fit_quality_model(docs))
    assert to_sorted_tuples(scores_df.filter("doc_id < 4")) == [
        (doc_id, 0.0, False) for doc_id in (1, 2, 3)
    ]
    assert to_sorted_tuples(scores_df.filter("keep"), "doc_id") == [(None,), (None,)]


def test_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert to_sorted_tuples(score_quality(documents(spark, [(1, "a tie")]), model)) == [
        (1, 0.5, True)
    ]
