"""Document quality scoring with weak supervision.

1. Several overlapping labelling functions vote on every document: good, bad or abstain.
2. The corpus is aggregated to a count per vote pattern. Expectation-maximisation on these counts
   estimates each labelling function's confusion matrix (Dawid and Skene, 1979).
3. The posteriors are used as soft labels to train a logistic regression on hashed features, which
   scores every document, including those on which the labelling functions abstain or disagree.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    counts_to_offsets,
    run_offsets,
    slice_batches,
)
from civitide.llm.frames import bottom_k_sample, quoted_col, valid_utf8_text, steps
from civitide.llm.words import STOP_WORDS, Words, pad_with_spaces, tokenize_words

Batches = Iterable[pa.RecordBatch]

SIGNALS = (
    "words",
    "stop_words",
    "symbols",
    "capitals",
    "lower_case",
    "sentence_ends",
    "repeated_pairs",
    "repeated_runs",
)

# Maps each labelling function's name to its (votes bad, votes good) SQL predicates on the signals.
LABELLING_FUNCTIONS = {
    "length": ("words < 5", "false"),
    "function_words": (
        "words >= 20 AND stop_words < 0.08",
        "stop_words BETWEEN 0.15 AND 0.65",
    ),
    "symbols": ("symbols > 0.05", "symbols < 0.01"),
    "shouting": ("capitals > 0.3", "capitals BETWEEN 0.002 AND 0.1"),
    "running_text": ("lower_case < 0.68", "lower_case > 0.72"),
    "sentences": (
        "words >= 20 AND sentence_ends NOT BETWEEN 0.01 AND 0.4",
        "sentence_ends BETWEEN 0.02 AND 0.25",
    ),
    "stutter": ("repeated_pairs > 0.6", "words >= 5 AND repeated_pairs < 0.3"),
    "repeated_passages": ("repeated_runs > 0.3", "words >= 5 AND repeated_runs < 0.1"),
}

# Limits the number of vote patterns, which is at most 3**n for n labelling functions.
_MAX_LABELLING_FUNCTIONS = 12

_FEATURE_BITS = 16
_BAD, _SILENT, _GOOD = range(3)


class QualityModel(NamedTuple):
    """Fitted model: fraction of good documents, labelling function accuracies and feature weights."""

    good_share: float
    accuracies: dict[str, float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLING_FUNCTIONS,
    training_rows: int = 8000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all ``docs`` and train the classifier on ``training_rows`` of them.

    Each labelling function is a pair of SQL predicates on :data:`SIGNALS`. Training rows are sampled
    by a hash of the id. Empty input returns an untrained model that always predicts 0.5.
    """
    if len(labellers) > _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"There may be at most {_MAX_LABELLING_FUNCTIONS} labellers.")
    vote_exprs = [
        F.expr(
            f"CASE WHEN {is_bad} THEN {_BAD} WHEN {is_good} THEN {_GOOD} ELSE {_SILENT} END"
        )
        for is_bad, is_good in labellers.values()
    ]
    sample_key = F.xxhash64(quoted_col(id_column)).alias("draw")
    texts = docs.select(sample_key, valid_utf8_text(text_column).alias("text"))
    signal_schema = ", ".join(f"{name} double" for name in SIGNALS)

    with steps(docs.sparkSession) as persist:
        signals_df = texts.mapInArrow(
            partial(_compute_batch_signals, False), f"draw bigint, {signal_schema}"
        )
        votes_df = persist(
            signals_df.select("draw", F.array(*vote_exprs).alias("votes"))
        )
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        (cutoff,) = bottom_k_sample(votes_df, training_rows).agg(F.max("draw")).first()
    if not patterns:
        return QualityModel(
            0.5, dict.fromkeys(labellers, 0.5), np.zeros(2**_FEATURE_BITS)
        )
    counts = np.array([row["count"] for row in patterns])
    posteriors, accuracies = fit_label_model(
        np.array([row.votes for row in patterns]), counts
    )

    feature_schema = "features array<int>, values array<float>"
    sample = (
        texts.filter(F.col("draw") <= cutoff)
        .mapInArrow(
            partial(_compute_batch_signals, True),
            f"draw bigint, {signal_schema}, {feature_schema}",
        )
        .select(
            "draw",
            F.struct(F.array(*vote_exprs).alias("votes"), "features", "values").alias(
                "row"
            ),
        )
        .groupBy("draw")
        .agg(F.min("row").alias("row"))
        .select("draw", "row.*")
        .toArrow()
        .sort_by("draw")
    )
    posterior_by_pattern = {
        tuple(row.votes): posterior for row, posterior in zip(patterns, posteriors)
    }
    labels = np.array(
        [posterior_by_pattern[tuple(votes)] for votes in sample["votes"].to_pylist()]
    )
    weights = _train_logistic_regression(
        sample["features"].combine_chunks(), sample["values"].combine_chunks(), labels
    )
    good_share = float(np.average(posteriors, weights=counts))
    return QualityModel(good_share, dict(zip(labellers, accuracies.tolist())), weights)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, a ``quality`` score between 0 and 1, and a ``keep`` flag.

    ``keep`` is true when ``quality >= threshold``. Null texts and texts without words score 0.
    There is one output row per input row, including duplicates and null ids. Other columns are
    ignored, and empty input returns an empty result. Does not shuffle.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            words = tokenize_words(batch["text"])
            row_indices, features, values = _extract_features(
                words, _compute_signals(batch["text"], words)
            )
            logits = np.bincount(
                row_indices, weights.value[features] * values, len(batch)
            )
            quality = _sigmoid(logits) * (words.counts > 0)
            yield pa.record_batch({"id": batch["id"], "quality": quality})

    texts = docs.select(
        quoted_col(id_column).alias("id"), valid_utf8_text(text_column).alias("text")
    )
    scored = texts.mapInArrow(
        score_batches, f"{texts.select('id').schema.toDDL()}, quality double"
    )
    meets_threshold = (F.col("quality") >= threshold).alias("keep")
    return scored.select(F.col("id").alias(id_column), "quality", meets_threshold)


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the posterior P(good) of each vote pattern and each labelling function's accuracy.

    ``patterns`` has one row of votes per pattern: 0 for bad, 1 for abstain and 2 for good. EM is
    initialised by treating patterns with no bad vote as likely good, which also determines which
    latent class means good.
    """
    one_hot_votes = np.eye(3)[patterns]
    posteriors = np.where((patterns == _BAD).any(axis=1), 0.1, 0.9)
    # Smooth with pseudo-counts that favour correct votes to stabilise estimates on tiny corpora.
    pseudo_counts = np.array([[1.0, 1.0, 0.5], [0.05, 1.0, 2.0]])[:, None, :]
    for _ in range(500):
        class_counts = np.stack([1 - posteriors, posteriors]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes) + pseudo_counts
        )
        confusion = vote_counts / vote_counts.sum(axis=2, keepdims=True)
        log_probs = np.einsum("clv,plv->cp", np.log(confusion), one_hot_votes)
        log_probs += np.log(class_counts.sum(axis=1, keepdims=True) + 1)
        prev_posteriors = posteriors
        posteriors = _sigmoid(log_probs[1] - log_probs[0])
        if np.abs(posteriors - prev_posteriors).max() < 1e-9:
            break
    correct, incorrect = (
        vote_counts[c, :, _BAD] + vote_counts[1 - c, :, _GOOD] for c in (0, 1)
    )
    return posteriors, correct / (correct + incorrect)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: 0 other, 1 symbol, 2 uppercase, 3 lowercase/non-ASCII, 4 sentence end."""
    classes = np.zeros(256, np.uint8)
    classes[list(b"!#$%&*+<=>@[\\]^_`{|}~")] = 1
    classes[ord("A") : ord("Z") + 1] = 2
    classes[ord("a") : ord("z") + 1] = classes[0x80:] = 3
    classes[list(b".?")] = 4
    return classes


_BYTE_CLASSES = _build_byte_classes()
_STOP_WORD_HASHES = tokenize_words(pa.array(sorted(STOP_WORDS))).hashes


def _compute_signals(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute each text's word count and ratios (per byte for character classes, else per word)."""
    data, offsets = get_bytes_and_offsets(pad_with_spaces(texts))
    classes = _BYTE_CLASSES.take(data)
    byte_lengths = np.maximum(np.diff(offsets) - 2, 1)
    symbols, capitals, lower_case, sentence_ends = (
        np.add.reduceat(classes == class_id, offsets[:-1], dtype=np.int32)
        for class_id in range(1, 5)
    )

    def compute_repetition_ratio(ngram_size: int) -> np.ndarray:
        row_indices, hashes = words.grams(ngram_size)
        keys = np.sort(row_indices.view(np.uint64) << 48 | hashes >> 16)
        repeat_row_indices = (keys[1:][keys[1:] == keys[:-1]] >> 48).view(np.int64)
        return np.bincount(repeat_row_indices, minlength=len(texts)) / np.maximum(
            words.counts, 1
        )

    ratios = [
        words.share_in(_STOP_WORD_HASHES),
        *(count / byte_lengths for count in (symbols, capitals, lower_case)),
        sentence_ends / np.maximum(words.counts, 1),
        compute_repetition_ratio(2),
        compute_repetition_ratio(5),
    ]
    return dict(zip(SIGNALS, [words.counts.astype(float), *ratios]))


def _extract_features(
    words: Words, signals: dict
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed term frequencies and binned signals as sparse (row, feature, value) arrays."""
    rows = np.arange(len(words.counts))
    bins = [
        np.log2(signals["words"] + 1),
        *(np.sqrt(signals[name]) * 16 for name in SIGNALS[1:]),
    ]
    bins = [np.zeros(len(rows)), *bins]
    bin_hashes = [
        mix64(values.astype(np.uint64) * GOLDEN_GAMMA + i)
        for i, values in enumerate(bins)
    ]
    word_rows = words.owners
    return (
        np.concatenate([word_rows, np.tile(rows, len(bin_hashes))]),
        (np.concatenate([words.hashes, *bin_hashes]) >> (64 - _FEATURE_BITS)).view(
            np.int64
        ),
        np.concatenate(
            [1 / words.counts[word_rows], np.ones(len(rows) * len(bin_hashes))]
        ),
    )


def _compute_batch_signals(
    with_features: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = tokenize_words(batch["text"])
        signals = _compute_signals(batch["text"], words)
        columns = {"draw": batch["draw"]} | signals
        if with_features:
            row_indices, features, values = _extract_features(words, signals)
            keys, inverse = np.unique(
                row_indices << _FEATURE_BITS | features, return_inverse=True
            )
            offsets = run_offsets(keys >> _FEATURE_BITS).astype(np.int32)
            features = (keys % 2**_FEATURE_BITS).astype(np.int32)
            values = np.bincount(inverse, values).astype(np.float32)
            columns["features"] = pa.ListArray.from_arrays(offsets, features)
            columns["values"] = pa.ListArray.from_arrays(offsets, values)
        yield pa.record_batch(columns)


def _train_logistic_regression(
    features: pa.ListArray, values: pa.ListArray, labels: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels using Nesterov accelerated gradient descent."""
    sizes = features.value_lengths().to_numpy()
    starts = counts_to_offsets(sizes)[:-1]
    features = features.flatten().to_numpy().astype(np.intp)
    values = values.flatten().to_numpy()
    step_size = 4 / np.add.reduceat(values**2, starts).max()
    weights = prev_weights = np.zeros(2**_FEATURE_BITS)
    for iteration in range(150):
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        errors = (
            _sigmoid(np.add.reduceat(lookahead.take(features) * values, starts))
            - labels
        )
        gradient = np.bincount(
            features, np.repeat(errors, sizes) * values, len(weights)
        )
        prev_weights = weights
        weights = lookahead - step_size * (gradient + 0.1 * lookahead) / len(labels)
    return weights
