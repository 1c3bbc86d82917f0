"""Tokenize batches of texts into arrays of word hashes.

A word is a run of letters, marks and digits in any script. Case and punctuation are ignored.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civitide.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    hash_spans,
    mix64,
    counts_to_offsets,
)

# The most common stop words in English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset("""
    a an and are as at be been but by for from had has have he in is it its not of on or she that
    the their they this to was we were which will with you
    als auch auf das dass dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au aux avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    che della di e gli non per sono è
    ao com da do dos em não o os um uma
    dat een het met niet op te van voor zijn
    """.split())


class Words(NamedTuple):
    """The concatenated word hashes of all texts, and the start offset of each text's words."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def share_in(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's word hashes in ``vocabulary``; 0 if it has none."""
        is_in = pc.is_in(self.hashes, pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        return np.diff(counts_to_offsets(is_in)[self.offsets]) / np.maximum(
            self.counts, 1
        )

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every word n-gram within a single text, in order."""
        text_indices = self.owners
        num_ngrams = max(len(self.hashes) - n + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for shift in range(n):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[shift : shift + num_ngrams]
        in_same_text = (
            text_indices[:num_ngrams] == text_indices[n - 1 : n - 1 + num_ngrams]
        )
        return text_indices[:num_ngrams][in_same_text], mix64(hashes[in_same_text])


def tokenize_words(texts: pa.Array) -> Words:
    """Split each text into lowercased words and hash them."""
    data, offsets, in_word = get_word_bytes(texts)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def pad_with_spaces(texts: pa.Array) -> pa.Array:
    """Pad each text with a space on both sides so that words cannot span adjacent texts."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return pc.binary_join_element_wise(empty, texts, empty, space)


def get_word_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes, offsets and in-word byte mask of the lowercased, space-padded texts."""
    data, offsets = get_bytes_and_offsets(pad_with_spaces(pc.utf8_lower(texts)))
    in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = (
        2 + (data[lead_offsets] >= 0xE0).astype(np.uint8) + (data[lead_offsets] >= 0xF0)
    )
    characters = np.zeros(len(lead_offsets), "<u4")
    for shift in range(4):
        byte = data.take(lead_offsets + shift, mode="clip") * (shift < widths)
        characters |= byte.astype(np.uint32) << (8 * shift)
    distinct = np.unique(characters)
    categories = [
        unicodedata.category(char.decode())[0] for char in distinct.view("S4")
    ]
    is_separator = np.isin(
        characters, distinct[[category not in "LMN" for category in categories]]
    )
    for shift in range(4):
        in_word[lead_offsets[is_separator & (shift < widths)] + shift] = False
    return data, offsets, in_word
