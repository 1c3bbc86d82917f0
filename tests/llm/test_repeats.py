"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from civitide.llm.repeats import remove_repeats, deduplicate_passages
from civitide.llm.suffix_sort import SegmentFormat, multikey_ranks
from tests.llm.corpus import documents, random_text
from tests.support import records, to_sorted_tuples


def brute_force(rows: list[tuple], length: int) -> dict:
    """Return the expected removed spans and retained bytes for each (id, text) row."""
    encoded_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded_docs):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    expected = {}
    for row, (doc_id, data) in zip(rows, encoded_docs):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        expected[row] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return expected


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    actual = records(remove_repeats(documents(spark, rows), length, **options))
    expected = brute_force(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        assert (spans, row["kept_bytes"]) == expected[row["doc_id"], row["text"]]
        assert row["data"] == row["a.b"] == "mine"


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=3), max_size=40
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    keys = np.repeat(np.array(rows, np.uint8).reshape(-1, 3), 8, axis=1)
    assert multikey_ranks(keys).tolist() == [sorted(rows).index(row) for row in rows]


@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=6), st.integers(1, 9)
)
def test_segments_detect_all_repeated_windows(texts, length):
    segment_format = SegmentFormat(length)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    anchors, starts, counts = segment_format.locate(data, ends)
    packed = segment_format.pack(data, anchors, starts, counts)
    packed["doc"] = np.searchsorted(ends, starts, "right")
    masks = segment_format.repeated_windows(packed).tolist()
    actual = {
        start + n
        for start, mask in zip(starts, masks)
        for n in range(32)
        if mask >> n & 1
    }
    assert actual == {
        end - len(text) + start
        for doc_id, (text, end) in enumerate(zip(texts, ends))
        for start in range(len(text) - length + 1)
        if any(
            text[start : start + length] in earlier_text
            for earlier_text in texts[:doc_id]
        )
    }


@pytest.mark.parametrize("block_bytes", [700, 2**21])
def test_passage_deduplication_is_exact_for_any_block_size(spark, block_bytes):
    rng = random.Random(1)
    source_text = random_text(rng, 900)
    footer = random_text(rng, 12)

    def make_overlapping_text() -> str:
        starts = [rng.randrange(len(source_text)) for _ in range(rng.randint(0, 5))]
        parts = [
            source_text[start : start + rng.choice([30, 45, 50, 60, 900])]
            for start in starts
        ]
        return random_text(rng, 3).join(parts) + rng.choice(["", footer])

    rows = [(rng.randrange(-50, 10**6), make_overlapping_text()) for _ in range(300)]
    rows += [
        (None, source_text),
        (7, None),
        (8, ""),
        (9, source_text[:300] * 3),
        (9, source_text[:400]),
        rows[0],
    ]
    rows += [(10, "a" * 49), (11, "a" * 5000), (12, "a" * 50), (13, "a" * 49)]
    assert_matches_brute_force(spark, rows, 50, block_bytes=block_bytes)


def test_deduplicates_common_passage_across_bucket_boundaries(spark):
    passage = random_text(random.Random(2), 9)[:52]
    rows = [(doc, f"{doc % 7}{passage}") for doc in range(400, 0, -1)]
    assert_matches_brute_force(
        spark, rows + [(doc, "z" * 50) for doc in range(500, 3000)], 50, block_bytes=50
    )


def test_handles_long_text_and_multibyte_characters_at_span_boundaries(spark):
    long_text = random_text(random.Random(3), 350_000)
    rows = [
        (1, long_text),
        (2, f"new {long_text} end"),
        (3, "x" * 50 + "é"),
        (4, "x" * 50 + "è!"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[0],
        (2, "new  end"),
        rows[2],
        (4, "è!"),
    ]


def test_empty_table_has_no_repeats(spark):
    assert_matches_brute_force(spark, [], 50)
