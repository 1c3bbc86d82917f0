"""Vectorized weighted shingling and similarity sketches for batches of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from civitide.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    counts_to_offsets,
    run_offsets,
    expand_group_indices,
)
from civitide.llm.words import tokenize_words

# A key packs the text's index in the batch, followed by this many bits of the shingle's hash.
_HASH_BITS = 53
_NO_DART = np.iinfo(np.uint64).max
_MAX_BITMAP_WORDS = 2**12


class Shingles(NamedTuple):
    """The distinct shingles of ``size`` texts, as sorted keys with their weights."""

    keys: np.ndarray
    weights: np.ndarray
    size: int

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return (self.keys >> _HASH_BITS).view(np.int64)

    @property
    def hashes(self) -> np.ndarray:
        """The hash of each shingle, stable across texts and batches."""
        return self.keys & (2**_HASH_BITS - 1)

    @property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.bincount(self.owners, self.weights, self.size).astype(float)


def build_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build word shingles weighted by 1 + ln(term frequency).

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    words = tokenize_words(texts)
    text_indices, hashes = words.grams(shingle_size)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    groups, positions = expand_group_indices(words.counts[short_indices])
    word_hashes = mix64(
        words.hashes[words.offsets[short_indices][groups] + positions]
        + positions.view(np.uint64)
    )
    hashes = np.concatenate(
        [hashes, np.add.reduceat(word_hashes, np.flatnonzero(positions == 0))]
    )
    text_indices = np.concatenate([text_indices, short_indices]).view(np.uint64)
    keys = np.sort(text_indices << _HASH_BITS | hashes >> (64 - _HASH_BITS))
    offsets = run_offsets(keys)
    return Shingles(keys[offsets[:-1]], 1 + np.log(np.diff(offsets)), len(texts))


def weighted_jaccard(left: Shingles, right: Shingles) -> np.ndarray:
    """Compute the row-wise weighted Jaccard similarity of two batches of texts."""
    positions = right.keys.searchsorted(left.keys)
    shared = np.flatnonzero(np.append(right.keys, np.uint64(0))[positions] == left.keys)
    min_weights = np.minimum(left.weights[shared], right.weights[positions[shared]])
    intersection = np.bincount(left.owners[shared], min_weights, left.size)
    return intersection / np.maximum(left.totals + right.totals - intersection, 1e-300)


def dart_minhash(shingles: Shingles, num_hashes: int, seed: int = 0) -> np.ndarray:
    """Compute a DartMinHash signature for each text (Christiani, 2020).

    Two signatures match in a coordinate with probability equal to their weighted Jaccard
    similarity. Each shingle's hash generates pseudorandom points (darts) in a weight-rank plane,
    and a text selects the darts below its weight for that shingle. Each dart maps to one
    coordinate, which keeps the minimum rank. Generation stops at the rank where all coordinates
    are expected to be filled, so the cost for n shingles and k hashes is O(n + k log k) rather
    than their product. Texts with an empty coordinate are retried with a higher rank limit.
    """
    signatures = np.full(shingles.size * num_hashes, _NO_DART)
    text_indices = shingles.owners
    total_weights = shingles.totals
    element_hashes = mix64(shingles.hashes + seed * GOLDEN_GAMMA % 2**64)
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        active = np.flatnonzero(is_incomplete[text_indices])
        rank_limits = num_darts / total_weights[text_indices[active]]
        for element, rank, dart_hash in _generate_darts(
            element_hashes[active], shingles.weights[active], rank_limits
        ):
            coordinate = ((dart_hash & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
            # Positive floats sort like their bit patterns, and the rank also identifies the dart.
            flat_index = text_indices[active[element]] * num_hashes + coordinate
            np.minimum.at(signatures, flat_index, rank.view(np.uint64))
        is_incomplete &= (signatures.reshape(-1, num_hashes) == _NO_DART).any(axis=1)
        num_darts *= 2
    return signatures.reshape(-1, num_hashes)


def _generate_darts(
    element_hashes: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
):
    """Yield (element index, rank, hash) arrays for darts below each weight and rank limit.

    Region n covers weights from 2^n - 1 to 2^(n+1) - 1 and is split by rank into unit-area cells.
    The gaps between darts in a cell are exponentially distributed and seeded by the cell's hash.
    """
    for region in range(math.ceil(math.log2(weights.max() + 1))):
        width = 2**region
        in_region = np.flatnonzero(weights > width - 1)
        element, cell = expand_group_indices(
            np.ceil(rank_limits[in_region] * width).astype(np.int64)
        )
        element = in_region[element]
        state = (
            element_hashes[element]
            + (cell.view(np.uint64) * 64 + region) * GOLDEN_GAMMA
        )
        scaled_rank, limit = cell.astype(float), np.minimum(
            cell + 1, rank_limits[element] * width
        )
        while len(element):
            state = mix64(state + 1)
            scaled_rank -= np.log(_to_unit_interval(state >> 11, 53))
            active = np.flatnonzero(scaled_rank < limit)
            element, state, scaled_rank, limit = (
                array[active] for array in (element, state, scaled_rank, limit)
            )
            dart_hash = mix64(state)
            accepted = np.flatnonzero(
                width * (1 + _to_unit_interval(dart_hash >> 32, 32)) - 1
                < weights[element]
            )
            yield element[accepted], scaled_rank[accepted] / width, dart_hash[accepted]


def _to_unit_interval(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.view(np.int64) + 0.5) * 2.0**-bits


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature.

    The low bits of each rank are dropped because logarithm rounding can vary across platforms.
    """
    position_salts = np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    hashes = mix64((signatures >> 20) + position_salts).reshape(
        len(signatures), num_bands, -1
    )
    return hashes.sum(axis=2).view(np.int64)


def build_parity_bitmaps(shingles: Shingles) -> pa.Array:
    """Build a parity bitmap per text, in which each shingle toggles one bit.

    Bitmaps use four to eight bits per unit of weight. Once two bitmaps are XOR-folded to the same
    size, their Hamming distance is a lower bound on the number of differing shingles.
    """
    sizes = 2 ** np.ceil(np.log2(np.clip(shingles.totals / 16, 1, _MAX_BITMAP_WORDS)))
    sizes = sizes.astype(np.int64)
    offsets = counts_to_offsets(sizes)
    text_indices = shingles.owners
    hashes = shingles.hashes.view(np.int64)
    bitmap_words = np.zeros(offsets[-1], np.int64)
    word_indices = offsets[text_indices] + ((hashes >> 6) & (sizes[text_indices] - 1))
    np.bitwise_xor.at(bitmap_words, word_indices, 1 << (hashes & 63))
    return to_binary_array(bitmap_words, offsets)


def similarity_upper_bounds(
    bitmaps: list[np.ndarray], total_weights: np.ndarray, num_left: int
) -> np.ndarray:
    """Compute pairwise similarity upper bounds between the first ``num_left`` texts and the rest."""
    left_weights = total_weights[:num_left, None]
    right_weights = total_weights[None, num_left:]
    distances = np.abs(left_weights - right_weights)
    sizes = np.array([len(bitmap) for bitmap in bitmaps])
    for size in set(sizes.tolist()):
        # If bitmap sizes differ by more than 2x, the weight difference gives a tight enough bound.
        indices = np.flatnonzero((sizes == size) | (sizes == 2 * size))
        folded = np.array(
            [np.bitwise_xor.reduce(bitmaps[i].reshape(-1, size)) for i in indices]
        )
        right_bitmaps = folded[indices >= num_left]
        columns = indices[indices >= num_left] - num_left
        for row, bitmap in zip(indices[indices < num_left], folded):
            hamming_distances = np.bitwise_count(right_bitmaps ^ bitmap).sum(
                axis=1, dtype=np.int32
            )
            distances[row, columns] = np.maximum(
                distances[row, columns], hamming_distances
            )
    return (left_weights + right_weights - distances) / (
        left_weights + right_weights + distances
    )
