"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from civitide.llm import darts
from civitide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import documents, split_words, random_text, words
from tests.support import to_sorted_tuples


def weighted_shingles(text: str) -> dict:
    tokens = split_words(text)
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def brute_force(texts: list[str]) -> list[tuple]:
    shingle_sets, cluster_ids = [weighted_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and similarity(shingle_sets[i], shingle_sets[j]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, cluster_ids.count(cluster_id))
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = words(rng, 1)[0]
    return " ".join(tokens)


def test_minhash_match_rate_approximates_weighted_jaccard():
    rng = random.Random(1)
    phrase = random_text(rng, 8) + " "
    body = random_text(rng, 60)
    left = [body, body, phrase * 40 + body, phrase * 2, "one two"]
    right = [
        edited(rng, body, 2),
        random_text(rng, 60),
        phrase * 3 + body,
        phrase * 300,
        "One, two!",
    ]
    expected = [
        similarity(weighted_shingles(a), weighted_shingles(b))
        for a, b in zip(left, right)
    ]
    left, right = (darts.build_shingles(pa.array(texts), 5) for texts in (left, right))
    assert darts.weighted_jaccard(left, right) == pytest.approx(expected)
    match_rates = (
        darts.dart_minhash(left, 4096) == darts.dart_minhash(right, 4096)
    ).mean(axis=1)
    assert match_rates == pytest.approx(expected, abs=0.03)


def test_bitmap_bounds_never_underestimate_similarity_and_prune_dissimilar_pairs():
    rng = random.Random(2)
    base_text = random_text(rng, 300)
    texts = [
        " ".join(edited(rng, base_text, n % 20).split()[: 300 - 3 * n])
        for n in range(60)
    ]
    shingles = darts.build_shingles(pa.array(texts), 5)
    bitmaps = [
        np.frombuffer(buffer, np.uint64)
        for buffer in darts.build_parity_bitmaps(shingles).tolist()
    ]
    bounds = darts.similarity_upper_bounds(bitmaps, shingles.totals, 25)
    shingle_sets = [weighted_shingles(text) for text in texts]
    exact = np.array(
        [[similarity(a, b) for b in shingle_sets[25:]] for a in shingle_sets[:25]]
    )
    assert (bounds >= exact - 1e-12).all()
    assert (bounds[exact < 0.7] < 0.8).all()


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(), SimilarityConfig(crowd=3, tile=8, first_partners=1)],
)
def test_clusters_match_brute_force(spark, likeness):
    rng = random.Random(3)
    original = random_text(rng, 150)
    template = random_text(rng, 80)
    edit_chain = [random_text(rng, 100)]
    for _ in range(25):
        edit_chain.append(edited(rng, edit_chain[-1], 2))
    texts = [edited(rng, original, rng.randint(0, 5)) for _ in range(120)]
    texts += [f"{template} {random_text(rng, rng.randint(6, 40))}" for _ in range(100)]
    texts += edit_chain + [random_text(rng, rng.randint(1, 60)) for _ in range(30)]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), likeness
    )
    assert to_sorted_tuples(clusters_df) == brute_force(texts)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(4)
    long_text = random_text(rng, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "Hello there"),
        (5, "hello, THERE."),
        (6, "hello"),
    ]
    rows += [
        (7, long_text),
        (8, edited(rng, long_text, 50)),
        (9, "twice"),
        (9, "twice"),
    ]
    rows += [(None, "hello"), (None, "no id"), (9, "the same id")]
    docs = documents(spark, rows)
    assert to_sorted_tuples(cluster_near_duplicates(docs)) == [
        *[
            (None, None, 1),
            (None, 6, 2),
            (1, 1, 2),
            (2, 1, 2),
            (3, 3, 1),
            (4, 4, 2),
            (5, 4, 2),
        ],
        *[(6, 6, 2), (7, 7, 2), (8, 7, 2), (9, 9, 1), (9, 9, 2), (9, 9, 2)],
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        3,
        4,
        6,
        7,
        9,
        9,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert to_sorted_tuples(cluster_near_duplicates(documents(spark, []))) == []
