"""Test greedy string tiling against a brute-force reference, and detection of injected benchmark items."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from civitide.llm.arrays import mix64
from civitide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    greedy_string_tiling,
)
from tests.llm.corpus import documents, random_text, words
from tests.support import to_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []
    for length in range(min(len(item), len(doc)), min_match - 1, -1):
        for item_start in range(len(item) - length + 1):
            for doc_start in range(len(doc) - length + 1):
                if (
                    item[item_start : item_start + length]
                    == doc[doc_start : doc_start + length]
                ):
                    item[item_start : item_start + length] = [
                        "marked in the item"
                    ] * length
                    doc[doc_start : doc_start + length] = [
                        "marked in the document"
                    ] * length
                    tiles.append((item_start, doc_start, length))
    return sorted(tiles)


@settings(max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    token_hashes = [mix64(np.array(tokens, np.uint64)) for tokens in (item, doc)]
    assert greedy_string_tiling(*token_hashes, min_match) == brute_force(
        item, doc, min_match
    )


def test_detects_reordered_and_reformatted_items_and_keeps_clean_documents(spark):
    rng = random.Random(1)
    item, other_item = words(rng, 40), words(rng, 20)

    def pad_with_noise(*passages: list[str]) -> str:
        return " ".join(
            f"{random_text(rng, 30)} {' '.join(passage)}" for passage in passages
        )

    rows = [
        (1, pad_with_noise(item)),
        (2, pad_with_noise(item[30:], item[10:20], item[:10], item[20:30])),
        (3, pad_with_noise([word.upper() + "," for word in item])),
        (4, pad_with_noise(item[:20])),
        (5, pad_with_noise(item[:19])),
        (6, pad_with_noise(item[:12], item[:12], item[:12])),
        (7, pad_with_noise(item[::-1])),
        (8, random_text(rng, 300_000) + " " + pad_with_noise(other_item)),
        (None, pad_with_noise(other_item)),
        *[(9, None), (10, ""), (11, "too short")],
    ]
    items = [(1, " ".join(item)), (1, " ".join(item)), (None, " ".join(other_item))]
    items += [(3, None), (4, ""), (5, "too short")]
    docs = documents(spark, [*rows, rows[0]])
    benchmark = documents(spark, items, ITEMS_SCHEMA)

    matches_df = find_contamination(docs, benchmark)
    assert to_sorted_tuples(
        matches_df, "doc_id", "item_id", "coverage", "size(tiles)"
    ) == [
        *[(None, None, 1.0, 1), (1, 1, 1.0, 1), (2, 1, 1.0, 4)],
        *[(3, 1, 1.0, 1), (4, 1, 0.5, 1), (8, None, 1.0, 1)],
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert to_sorted_tuples(clean_df, "doc_id") == [
        (5,),
        (6,),
        (7,),
        (9,),
        (10,),
        (11,),
    ]


def test_common_phrase_counts_toward_coverage_but_matches_alone_only_if_most_of_item(
    spark,
):
    rng = random.Random(2)
    prefix = random_text(rng, 8)
    suffixes = [words(rng, 12) for _ in range(30)]
    items = [
        (item_id, " ".join([prefix, *suffix]))
        for item_id, suffix in enumerate(suffixes)
    ]
    items += [(99, f"{prefix} yes or no")]
    rows = [(1, prefix), (2, " ".join([*suffixes[5][4:8], "and", prefix]))]
    rows += [(3, " ".join(suffixes[6][:9]))]
    matches_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert to_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (1, 99),
        (2, 5),
        (2, 99),
    ]


def test_detects_every_occurrence_of_high_frequency_item(spark):
    item = random_text(random.Random(3), 12)
    docs = spark.range(900).selectExpr(
        "id AS doc_id", f"id || IF(id % 3 = 0, ' {item}', '') text"
    )
    matches_df = find_contamination(docs, documents(spark, [(7, item)], ITEMS_SCHEMA))
    assert to_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (doc_id, 7) for doc_id in range(0, 900, 3)
    ]


def test_empty_input_returns_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(
        documents(spark, rows), documents(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        documents(spark, []), documents(spark, rows, ITEMS_SCHEMA)
    ).isEmpty()
