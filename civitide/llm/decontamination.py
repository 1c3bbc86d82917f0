"""Find documents that contain benchmark items, even with their passages reordered.

Documents and items are joined on shared word n-grams (seeds). Candidate pairs whose seeds could
reach the coverage threshold are verified with greedy string tiling (Wise, 1993), which marks the
longest matches first and uses each word at most once on either side. Coverage is the fraction of
the item's words covered by tiles.

One item may have leaked into much of the corpus, so the joins on seeds and on items are salted to
mitigate skew.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from civitide.llm.arrays import GOLDEN_GAMMA, slice_batches
from civitide.llm.frames import MAX_ID, non_null_id, valid_utf8_text, steps, exclude_ids
from civitide.llm.words import tokenize_words
from civitide.operators.joins import (
    salted_group_totals,
    salt,
    salted_lookup,
    bloom_prefilter,
)
from civitide.scratch import materialize

Batches = Iterable[pa.RecordBatch]

# Maximum size of the seed Bloom filter in 64-bit words (32 MB), regardless of benchmark size.
_MAX_BLOOM_FILTER_WORDS = 2**22

# Seeds that occur at least this many times in the benchmark are treated as common phrases.
_COMMON_SEED_THRESHOLD = 16

_TILE_TYPE = pa.struct(
    {"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()}
)
_TILED_PAIRS_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "item": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE_TYPE),
    }
)


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find document-item pairs where at least ``min_coverage`` of the item's words are matched.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Returns both ids, ``coverage`` and
    ``tiles`` as word positions ``(item_start, doc_start, length)``. Each tile has at least
    ``min_match`` words. Ties in match length are broken by earliest position in the item, then in
    the document. Case and punctuation are ignored.

    Null texts and texts with fewer than ``min_match`` words never match. Duplicate rows count
    once, and null is treated as a valid id. Other columns are ignored. The result is empty if
    either input is empty.
    """
    spark = docs_df.sparkSession
    docs_df = docs_df.select(
        non_null_id(id_column).alias("doc"), valid_utf8_text(text_column).alias("text")
    )
    docs_df = docs_df.withColumn("version", F.xxhash64("text"))
    items_df = benchmark.select(
        non_null_id("item_id").alias("item"), valid_utf8_text("text").alias("text")
    )

    with steps(spark) as save:
        items_df = save(
            items_df.distinct().withColumn("key", F.xxhash64("item", "text"))
        )
        seeds_df = items_df.mapInArrow(
            partial(_extract_item_seeds, min_match),
            "seed bigint, key bigint, place int, words int",
        )
        seeds_df = save(_select_join_seeds(save(seeds_df), min_match, min_coverage))
        doc_seeds_df = docs_df.mapInArrow(
            partial(
                _extract_document_seeds,
                min_match,
                spark.sparkContext.broadcast(_build_seed_bloom_filter(seeds_df)),
            ),
            "seed bigint, doc bigint, version bigint",
        )
        # Every tile consists of seeds, so seed coverage is an upper bound on tile coverage.
        candidates_df = save(
            salted_lookup(save(doc_seeds_df), seeds_df, "seed", spread_by="doc")
            .groupBy("doc", "version", "key", "words", "granted")
            .agg(_count_covered_words(F.col("place"), min_match).alias("matched"))
            .where(F.expr("(matched + granted) / words") >= min_coverage)
            .select("doc", "version", "key")
        )
        doc_texts_df = bloom_prefilter(
            docs_df, candidates_df.select("doc"), words=2**18
        ).dropDuplicates(["doc", "version"])
        item_texts_df = salted_lookup(
            candidates_df, items_df.withColumnRenamed("text", "test"), "key", "doc"
        )
        pairs_df = doc_texts_df.join(item_texts_df, ["doc", "version"])
        tiled_df = pairs_df.mapInArrow(
            partial(_tile_pairs, min_match), from_arrow_schema(_TILED_PAIRS_SCHEMA)
        )
        return materialize(
            tiled_df.where(F.col("coverage") >= min_coverage).select(
                F.nullif("doc", F.lit(MAX_ID)).alias(id_column),
                F.nullif("item", F.lit(MAX_ID)).alias("item_id"),
                "coverage",
                "tiles",
            )
        )


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options
) -> DataFrame:
    """Drop rows whose id is reported by :func:`find_contamination`, leaving the rest unchanged."""
    contaminated_df = find_contamination(
        docs_df, benchmark, id_column=id_column, **options
    )
    return exclude_ids(docs_df, contaminated_df, id_column)


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles ``(item_start, doc_start, length)`` for two sequences of word hashes.

    Uses Karp-Rabin rolling hashes to binary search for the longest unmarked match. All matches of
    that length are verified word by word and marked, then the search repeats for shorter lengths.
    """
    item_seq = _TilingSequence(item, min_match)
    doc_seq = _TilingSequence(doc, min_match)
    tiles, max_length = [], min(len(item), len(doc))

    def find_matches(length: int) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        (item_starts, item_hashes), (doc_starts, doc_hashes) = item_seq.unmarked(
            length
        ), doc_seq.unmarked(length)
        item_mask = _isin_sorted(item_hashes, doc_hashes)
        doc_mask = _isin_sorted(doc_hashes, item_hashes)
        return (item_starts[item_mask], item_hashes[item_mask]), (
            doc_starts[doc_mask],
            doc_hashes[doc_mask],
        )

    while max_length >= min_match:
        (item_seq.starts, _), (doc_seq.starts, _) = find_matches(min_match)
        if not len(item_seq.starts):
            break
        length = min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            (starts, _), _ = find_matches(mid)
            length, max_length = (mid, max_length) if len(starts) else (length, mid - 1)
        (item_starts, item_hashes), (doc_starts, doc_hashes) = find_matches(length)
        for item_start, item_hash in zip(item_starts.tolist(), item_hashes):
            if item_seq.is_free(item_start, length):
                span = item[item_start : item_start + length]
                for doc_start in map(int, doc_starts[doc_hashes == item_hash]):
                    if (
                        doc_seq.is_free(doc_start, length)
                        and (doc[doc_start : doc_start + length] == span).all()
                    ):
                        item_seq.mark(item_start, length)
                        doc_seq.mark(doc_start, length)
                        tiles.append((item_start, doc_start, length))
                        break
        max_length = length - 1
    return sorted(tiles)


class _TilingSequence:
    """Tiling state for one sequence: rolling hashes, marked words and candidate tile ``starts``."""

    def __init__(self, words: np.ndarray, min_match: int):
        def powers(base: int) -> np.ndarray:
            return np.cumprod(np.full(len(words), base, np.uint64))

        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(words * powers(GOLDEN_GAMMA))]
        )
        self._scales = powers(pow(GOLDEN_GAMMA, -1, 2**64))
        self._marked = np.zeros(len(words) + 1, bool)
        self._marked[-1] = True
        self.starts = np.arange(len(words) - min_match + 1)

    def unmarked(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the unmarked spans of ``length`` words."""
        marked_indices = np.flatnonzero(self._marked)
        starts = self.starts[
            marked_indices[np.searchsorted(marked_indices, self.starts)]
            >= self.starts + length
        ]
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._scales[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        return not self._marked[start : start + length].any()

    def mark(self, start: int, length: int) -> None:
        self._marked[start : start + length] = True


def _isin_sorted(values: np.ndarray, lookup_values: np.ndarray) -> np.ndarray:
    lookup_values = np.sort(lookup_values)
    return lookup_values.searchsorted(values, "right") > lookup_values.searchsorted(
        values
    )


def _extract_item_seeds(min_match: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = tokenize_words(batch["text"])
        row_indices, seeds = words.grams(min_match)
        yield pa.record_batch(
            {
                "seed": seeds.view(np.int64),
                "key": batch["key"].take(row_indices),
                "place": (
                    np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)
                ).astype(np.int32),
                "words": words.counts[row_indices].astype(np.int32),
            }
        )


def _count_covered_words(position: Column, min_match: int) -> Column:
    """Build an aggregate that counts the item words covered by seeds at the given positions."""
    positions = F.sort_array(F.collect_set(position))
    next_positions = F.slice(positions, 2, F.size(positions))
    covered_lengths = F.zip_with(
        positions,
        next_positions,
        lambda pos, next_pos: F.least(next_pos - pos, F.lit(min_match)),
    )
    return F.aggregate(covered_lengths, F.lit(0), lambda acc, x: acc + x)


def _select_join_seeds(
    seeds_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to join on, with each item's count of words assumed to match (``granted``).

    Joining on a common seed would pair every item containing it with every document containing it.
    Unless an item's common seeds alone could reach ``min_coverage``, they are excluded from the
    join and assumed to match, so a candidate pair must also share a rarer seed.
    """
    seeds_df = seeds_df.select("*", salt("key"))
    seed_flags_df = salted_group_totals(
        seeds_df, "seed", is_stock=F.count("*") >= _COMMON_SEED_THRESHOLD
    )
    seeds_df = seeds_df.join(seed_flags_df, ["seed", "salt"])
    common_word_count = _count_covered_words(
        F.when(F.col("is_stock"), F.col("place")), min_match
    )
    assumed_matches = F.when(
        common_word_count / F.max("words") < min_coverage, common_word_count
    ).otherwise(0)
    return (
        seeds_df.join(
            seeds_df.groupBy("key").agg(assumed_matches.alias("granted")), "key"
        )
        .where("NOT is_stock OR granted = 0")
        .drop("salt", "is_stock")
    )


def _build_seed_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which each seed sets two bits of one 64-bit word.

    The filter only reduces the join input; false positives do not affect the result.
    """
    size = min(
        2 ** math.ceil(math.log2(16 * seeds_df.count() + 1)), _MAX_BLOOM_FILTER_WORDS
    )
    mask_sql = (
        "shiftleft(1L, int(seed & 63)) | shiftleft(1L, int(shiftright(seed, 6) & 63))"
    )
    blocks = seeds_df.groupBy(F.expr(f"shiftright(seed, 12) & {size - 1} AS word"))
    blocks = blocks.agg(F.expr(f"bit_or({mask_sql}) AS bits")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom_filter


def _extract_document_seeds(
    min_match: int, known: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct n-grams that pass the benchmark's Bloom filter, ``known``."""
    for batch in slice_batches(batches, "text"):
        row_indices, seeds = tokenize_words(batch["text"]).grams(min_match)
        seeds = seeds.view(np.int64)
        blocks = known.value[(seeds >> 12) & (len(known.value) - 1)]
        hits = np.flatnonzero(
            (blocks >> (seeds & 63)) & (blocks >> (seeds >> 6 & 63)) & 1
        )
        row_indices, seeds = np.unique(
            np.stack([row_indices[hits], seeds[hits]]), axis=1
        )
        key_columns = {
            name: batch[name].take(row_indices) for name in ("doc", "version")
        }
        yield pa.record_batch({"seed": seeds} | key_columns)


def _tile_pairs(min_match: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", "test"):
        doc_words, item_words = tokenize_words(batch["text"]), tokenize_words(
            batch["test"]
        )
        tiles = [
            greedy_string_tiling(item_words.of(row), doc_words.of(row), min_match)
            for row in range(len(batch))
        ]
        covered_counts = np.array(
            [sum(length for _, _, length in pair_tiles) for pair_tiles in tiles]
        )
        columns = [
            batch["doc"],
            batch["item"],
            covered_counts / item_words.counts,
            tiles,
        ]
        yield pa.record_batch(columns, schema=_TILED_PAIRS_SCHEMA)
