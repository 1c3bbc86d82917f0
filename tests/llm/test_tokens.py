"""Test token counting and caching, using the tokenizer libraries as a reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civitide.llm import tokens
from civitide.llm.tokens import Vocabulary, count_tokens
from tests.llm.corpus import documents, random_text
from tests.support import to_sorted_tuples

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [*" \n\t\xa0'aé字!,.", "  ", "'s", "The", "12", "<|endoftext|>"]


def make_reference_counter(file_name: str):
    content = Vocabulary.load(file_name).content
    if file_name.endswith(".model"):
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counters():
    return tokens.make_token_counter(
        *Vocabulary.load(TOKENIZER_FILES[0])
    ), make_reference_counter(TOKENIZER_FILES[0])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_per_word_counting_matches_full_text_encoding(counters, texts):
    per_word_counter, reference_counter = counters
    assert list(per_word_counter(pa.array(texts))) == [
        reference_counter(text) for text in texts
    ]


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "Hello  wörld <|endoftext|>\n"), (None, "Hello")]
    rows += [(4, random_text(random.Random(1), 60_000)), (5, "Hello"), (5, "Hello")]
    for file_name in TOKENIZER_FILES:
        reference_counter = make_reference_counter(file_name)
        result_df = count_tokens(
            documents(spark, rows), Vocabulary.load(file_name), str(tmp_path)
        )
        expected = [
            (doc_id, len((text or "").encode()), reference_counter(text or ""), False)
            for doc_id, text in rows
        ]
        assert sorted(to_sorted_tuples(result_df), key=str) == sorted(expected, key=str)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    vocabulary = Vocabulary.load(TOKENIZER_FILES[0])
    cache_path = str(tmp_path)
    assert count_tokens(documents(spark, []), vocabulary, cache_path).isEmpty()
    count_tokens(
        documents(spark, [(1, "one"), (2, "one"), (3, "one two")]),
        vocabulary,
        cache_path,
    )
    assert spark.read.parquet(cache_path).count() == 2

    docs_df = documents(spark, [(4, "one two"), (5, "one two three")])
    result_df = count_tokens(docs_df, vocabulary, cache_path)
    assert to_sorted_tuples(result_df, "doc_id", "n_tokens", "cached") == [
        (4, 2, True),
        (5, 3, False),
    ]
    assert spark.read.parquet(cache_path).count() == 3
