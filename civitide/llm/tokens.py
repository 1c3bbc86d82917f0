"""Token counting, with a persistent cache to avoid encoding the same text twice."""

import hashlib
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from importlib.metadata import version
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civitide import files
from civitide.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
    slice_batches,
)
from civitide.llm.frames import quoted_col, valid_utf8_text, steps
from civitide.operators.joins import salted_group_totals, salt, bloom_prefilter
from civitide.scratch import materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens bigint"

# Size limit of each task's per-word token count cache, and the number of words encoded per call.
_MAX_CACHED_WORDS = 500_000
_WORDS_PER_BATCH = 8192


class Vocabulary(NamedTuple):
    """The content of a tokenizer file, and the library that reads it."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file, by default from the folder in ``$TOKENIZER_DIR``."""
        path = Path(name)
        libraries = {".json": "tokenizers", ".model": "sentencepiece"}
        if path.suffix not in libraries:
            raise ValueError(
                f"A tokenizer file must end in .json or .model, unlike {name}."
            )
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(libraries[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of everything that can affect token counts: the file, library and its version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``n_tokens`` and whether the count was already ``cached``.

    Texts are encoded in full, with no special tokens added and no truncation or padding.
    ``cache_dir`` is a shared directory of counts keyed by tokenizer digest and content digest. Only
    distinct cache misses are shuffled and encoded, and their counts are appended to the cache.
    Every stored count is correct, so an interrupted or concurrent run at worst leaves duplicates.

    Normalisation is limited to changes that cannot affect tokenization: null is treated as empty
    text with no tokens, and invalid UTF-8 bytes become U+FFFD. Duplicate rows and rows with null
    ids are preserved, other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    cache_path = f"{str(cache_dir).rstrip('/')}/tokenizer_digest={vocabulary.digest}"
    texts = docs.select(
        quoted_col(id_column).alias("id"), valid_utf8_text(text_column).alias("text")
    )
    texts = texts.withColumn("content_digest", F.unhex(F.sha2("text", 256)))
    if files.exists(spark, cache_path):
        cache_df = spark.read.schema(_CACHE_SCHEMA).parquet(
            files.escape_glob(cache_path)
        )
    else:
        cache_df = spark.createDataFrame([], _CACHE_SCHEMA).limit(0)

    with steps(spark) as persist:
        n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
        rows = persist(texts.select("id", "content_digest", n_bytes, salt("id")))
        digests = rows.select("content_digest").distinct()
        cached_counts = cache_df.groupBy("content_digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )
        cache_lookup = persist(digests.join(cached_counts, "content_digest", "left"))

        misses = cache_lookup.filter("n_tokens IS NULL").select("content_digest")
        count_batches = partial(
            _count_batch_tokens, spark.sparkContext.broadcast(tuple(vocabulary))
        )
        new_counts = persist(
            bloom_prefilter(texts.drop("id"), misses, words=2**18)
            .dropDuplicates(["content_digest"])
            .join(misses, "content_digest", "left_semi")
            .mapInArrow(count_batches, _CACHE_SCHEMA)
        )
        if not new_counts.isEmpty():
            new_counts.hint("rebalance").write.mode("append").parquet(cache_path)

        hits = cache_lookup.filter("n_tokens IS NOT NULL").withColumn(
            "cached", F.lit(True)
        )
        all_counts = hits.unionByName(new_counts.withColumn("cached", F.lit(False)))
        salted = salted_group_totals(rows, "content_digest").join(
            all_counts, "content_digest"
        )
        result = rows.join(salted, ["content_digest", "salt"])
        return materialize(
            result.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", "cached")
        )


def _count_batch_tokens(
    vocabulary: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    token_counter = None
    for batch in slice_batches(batches, "text", size=2**21):
        token_counter = token_counter or make_token_counter(*vocabulary.value)
        counts = pa.array(token_counter(batch["text"]), pa.int64())
        yield pa.record_batch(
            {"content_digest": batch["content_digest"], "n_tokens": counts}
        )


def make_token_counter(
    library: str, content: bytes
) -> Callable[[pa.Array], Iterable[int]]:
    """Build a function that counts each text's tokens, single-threaded to suit a Spark task."""
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_counts(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    if _supports_per_word_encoding(json.loads(content)):
        return partial(_count_by_words, get_token_counts, {})
    return lambda texts: [get_token_counts([text])[0] for text in texts.to_pylist()]


def _supports_per_word_encoding(config: dict) -> bool:
    """Return True if no token can span the word boundaries used by :func:`_count_by_words`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
            for token in config.get("added_tokens", [])
        )
    )


def _count_by_words(
    count: Callable, remembered: dict[str, int], texts: pa.Array
) -> np.ndarray:
    """Sum per-word token counts for each text, encoding each distinct word once.

    Texts are split before a space or newline that follows a visible ASCII character, and before a
    comma or period that follows a lowercase letter. The byte-level regex always splits there too,
    with no further lookahead, so the sum exactly equals the token count of the full text.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_boundary[1:-1] = (before - ord("!") < 94) & (
        (after == ord(" ")) | (after == ord("\n"))
    )
    is_boundary[1:-1] |= (before - ord("a") < 26) & (
        (after == ord(",")) | (after == ord("."))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary_array(data, boundaries).dictionary_encode()
    distinct = (
        words.dictionary.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
    )

    if len(remembered) > _MAX_CACHED_WORDS:
        remembered.clear()
    uncached = [word for word in distinct if word not in remembered]
    for start in range(0, len(uncached), _WORDS_PER_BATCH):
        batch = uncached[start : start + _WORDS_PER_BATCH]
        remembered.update(zip(batch, count(batch)))
    counts = np.fromiter(map(remembered.get, distinct), np.int64, len(distinct))
    return np.diff(
        counts_to_offsets(counts[words.indices.to_numpy()])[
            np.searchsorted(boundaries, offsets)
        ]
    )
