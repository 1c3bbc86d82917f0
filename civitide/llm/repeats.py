"""Exact substring deduplication across documents using a distributed suffix array.

1. Pack texts into compressed blocks, splitting long texts into chunks across several blocks.
2. Exclude suffixes whose prefix (``lead`` in :mod:`civitide.llm.suffix_sort`) is unique in the
   corpus, since they cannot match. Finding them shuffles only four bytes per prefix.
3. Sort and deduplicate the remaining suffixes within each block before shuffling them.
4. Range-partition the suffixes by their leading bytes using sampled splitters. Sort each bucket
   with multikey quicksort and find matches, including across its lower boundary.
5. Join the matches back to their blocks and convert them to document spans.

Matching compares the actual bytes, so the result is exact. Suffixes are passed between stages as
packed binary values, because a Spark row per suffix would be larger than the suffix itself.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    hash_spans,
    counts_to_offsets,
    run_offsets,
    expand_group_indices,
)
from civitide.llm.frames import (
    PersistFn,
    non_null_id,
    get_shuffle_partitions,
    steps,
    text_or_empty,
    unwrap_rows,
    wrap,
)
from civitide.llm.suffix_sort import SegmentFormat
from civitide.scratch import materialize, temporary_table

Batches = Iterable[pa.RecordBatch]

_BLOCK_BYTES = 2**21
_PREFIXES_PER_BUCKET = 2**21
_SEGMENTS_PER_BUCKET = 2**17
_MAX_TASKS = 2**17

# These limits bound the size of the sample and the splitters, at about 100 bytes per record.
_SAMPLES_PER_BUCKET = 32
_MAX_SAMPLES = 2**22
_MAX_BUCKETS = 2**19

# A document chunk: its start offset in the document and its end offset in the block.
_CHUNK_DTYPE = np.dtype(
    [("doc", "i8"), ("version", "i8"), ("offset", "i8"), ("end", "i8")]
)
# A segment of a block: the slot of its sort record and a bitmask of its known duplicate windows.
_ENTRY_DTYPE = np.dtype([("start", "u4"), ("slot", "u4"), ("mask", "u4")])
_CANDIDATE_DTYPE = np.dtype(
    [("doc", "i8"), ("start", "u4"), ("to_anchor", "u1"), ("count", "u1")]
)
_MATCH_DTYPE = np.dtype([("slot", "u4"), ("mask", "u4")])


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = _BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes in their full, original form. Every row is kept, and these
    columns are added, overwriting any with the same name:

    * ``removed``: the maximal removed spans as ``(start, end)`` byte offsets, end exclusive;
    * ``kept_bytes``: the exact remaining bytes, which may include partial characters;
    * ``kept_text``: the remaining text, with partially removed characters kept whole.

    Null text is treated as empty. Repeats within a single id, including duplicate rows, are not
    removed. Null ids sort last. Empty input returns an empty result. ``block_bytes`` controls how
    much text a task holds in memory at a time and does not affect the result.
    """
    return unwrap_rows(
        _with_repeated_spans(docs, length, block_bytes, id_column, text_column),
        removed=F.col("removed"),
        kept_bytes=_slices_outside_spans(lambda offset, _: offset).cast("binary"),
        kept_text=_slices_outside_spans(_align_to_utf8_boundary),
    )


def deduplicate_passages(
    docs: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with ``kept_text`` from :func:`remove_repeats`, adding no columns."""
    rows = _with_repeated_spans(docs, length, _BLOCK_BYTES, id_column, text_column)
    return unwrap_rows(
        rows, **{text_column: _slices_outside_spans(_align_to_utf8_boundary)}
    )


def _with_repeated_spans(
    docs: DataFrame, length: int, block_bytes: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each ``row`` with its text bytes as ``data`` and its repeated spans as ``removed``."""
    if length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    join_keys = {
        "doc": non_null_id(id_column),
        "version": F.xxhash64(text_or_empty(text_column)),
    }
    texts = wrap(
        docs, **join_keys, data=text_or_empty(text_column).cast("binary")
    ).drop("row")
    with steps(docs.sparkSession) as persist:
        spans = materialize(
            _find_repeated_spans(texts, SegmentFormat(length), block_bytes, persist)
        )
    rows = wrap(docs, **join_keys).join(
        spans.hint("shuffle_hash"), list(join_keys), "left"
    )
    return rows.select(
        "row",
        F.coalesce(F.col("row")[text_column], F.lit("")).cast("binary").alias("data"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def _find_repeated_spans(
    texts: DataFrame, form: SegmentFormat, block_bytes: int, persist: PersistFn
) -> DataFrame:
    """Return the ``removed`` spans for each ``(doc, version)`` that contains repeats."""
    pack = partial(_pack_blocks, form, block_bytes)
    packed = texts.mapInArrow(pack, "data binary, pieces binary, size bigint")
    with temporary_table(
        packed.withColumn("block", F.monotonically_increasing_id())
    ) as blocks:
        candidates = persist(
            _join_bucket_results(
                blocks, _find_shared_prefixes(blocks, form)
            ).mapInArrow(
                partial(_find_candidates, form),
                "block long, pieces binary, entries binary, data binary, sent binary, size long",
            )
        )
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_splitters(candidates, form)
    )
    matches = (
        candidates.select("block", "data", "sent")
        .mapInArrow(
            partial(_partition_records, form, splitters), "bucket int, records binary"
        )
        .transform(_repartition_by_bucket, len(splitters.value["positions"]) + 1)
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: _sort_bucket(form, splitters, rows),
            "block bigint, mail binary",
        )
    )
    spans = (
        _join_bucket_results(candidates.select("block", "pieces", "entries"), matches)
        .mapInArrow(
            partial(_build_covered_spans, form),
            "doc bigint, version bigint, start int, end int",
        )
        .groupBy("doc", "version")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    # Spans from consecutive chunks of a long document may be adjacent or overlap, but never nest.
    starts = "filter(spans, (span, n) -> n = 0 OR spans[n - 1].end < span.start)"
    ends = "filter(spans, (span, n) -> n = size(spans) - 1 OR span.end < spans[n + 1].start)"
    merged = f"zip_with({starts}, {ends}, (a, b) -> named_struct('start', a.start, 'end', b.end))"
    return spans.selectExpr("doc", "version", f"{merged} AS removed")


def _repartition_by_bucket(rows: DataFrame, buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin. They are similar in size, so hashing would add skew."""
    return rows.repartitionById(min(buckets, _MAX_TASKS), "bucket")


def _join_bucket_results(blocks: DataFrame, bucket_results: DataFrame) -> DataFrame:
    """Left-join each block to its concatenated bucket results (``mail``).

    A block's results are never larger than the data it shuffled to the buckets.
    """
    results_by_block = bucket_results.groupBy("block").agg(
        F.listagg("mail").alias("mail")
    )
    joined = blocks.join(results_by_block.hint("merge"), "block", "left")
    return joined.withColumn("mail", F.coalesce("mail", F.lit(b"")))


def _estimate_bucket_count(
    blocks: DataFrame, target_bucket_size: float
) -> tuple[int, int]:
    """Return the number of buckets needed and the blocks' total ``size``."""
    total_size = blocks.agg(F.sum("size")).first()[0] or 0
    return (
        max(math.ceil(total_size / target_bucket_size), get_shuffle_partitions(blocks)),
        total_size,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _compress_array(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 1)


def _decompress_array(compressed: bytes, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), dtype)


def _pack_blocks(
    form: SegmentFormat, block_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Pack document chunks into blocks. Chunks overlap so that each window is in exactly one."""
    data, chunks = bytearray(), []

    def build_block() -> pa.RecordBatch:
        row = {
            "data": zstandard.compress(data, 1),
            "pieces": _compress_array(np.array(chunks, _CHUNK_DTYPE)),
        }
        return pa.RecordBatch.from_pylist([row | {"size": len(data)}])

    for batch in batches:
        texts, offsets = get_bytes_and_offsets(batch["data"])
        keys = zip(batch["doc"].to_pylist(), batch["version"].to_pylist())
        for (doc, version), (doc_start, doc_end) in zip(
            keys, pairwise(offsets.tolist())
        ):
            for start in range(doc_start, doc_end - form.length + 1, block_bytes):
                data += texts[
                    start : min(start + block_bytes + form.length - 1, doc_end)
                ].data
                chunks.append((doc, version, start - doc_start, len(data)))
                if len(data) >= block_bytes:
                    yield build_block()
                    data, chunks = bytearray(), []
    if chunks:
        yield build_block()


def _unpack_block(
    form: SegmentFormat, row: dict
) -> tuple[np.ndarray, np.ndarray, tuple, np.ndarray]:
    """Return a block's bytes, chunks, segment locations and segment prefix hashes."""
    data = _decompress_array(row["data"], np.uint8)
    chunks = _decompress_array(row["pieces"], _CHUNK_DTYPE)
    segments = form.locate(data, chunks["end"])
    prefix_hashes = hash_spans(data, segments[0], np.full(len(segments[0]), form.lead))
    return data, chunks, segments, prefix_hashes


def _find_shared_prefixes(blocks: DataFrame, form: SegmentFormat) -> DataFrame:
    """Return the low 32 bits of each block's prefix hashes that may also occur in another block.

    The high 32 bits select the bucket, so the false positive rate does not grow with corpus size.
    """
    num_buckets, _ = _estimate_bucket_count(
        blocks, _PREFIXES_PER_BUCKET * (form.windows + 1) / 2
    )

    def partition_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            hashes = _unpack_block(form, row)[3]
            hashes = np.sort(
                ((hashes >> 32) * num_buckets >> 32 << 32) | (hashes & 0xFFFFFFFF)
            )
            hashes = hashes[run_offsets(hashes)[:-1]]
            offsets = run_offsets(hashes >> 32)
            yield pa.record_batch(
                {
                    "bucket": (hashes[offsets[:-1]] >> 32).astype(np.int32),
                    "block": np.full(len(offsets) - 1, row["block"]),
                    "leads": to_binary_array(hashes.astype(np.uint32), offsets),
                }
            )

    def find_shared_hashes(rows: pa.Table) -> pa.Table:
        data, offsets = get_bytes_and_offsets(rows["leads"])
        hashes = data.view(np.uint32)
        is_shared = _is_duplicated(hashes)
        shared_offsets = counts_to_offsets(is_shared)[offsets // 4]
        results = pa.table(
            {
                "block": rows["block"],
                "mail": to_binary_array(hashes[is_shared], shared_offsets),
            }
        )
        return results.filter(np.diff(shared_offsets) > 0)

    partitioned = _repartition_by_bucket(
        blocks.mapInArrow(partition_hashes, "bucket int, block bigint, leads binary"),
        num_buckets,
    )
    return partitioned.groupBy("bucket").applyInArrow(
        find_shared_hashes, "block bigint, mail binary"
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the 32-bit values that occur more than once."""
    sorted_keys = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    run_lengths = np.diff(run_offsets(sorted_keys >> 32))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[sorted_keys[np.repeat(run_lengths > 1, run_lengths)] & 0xFFFFFFFF] = (
        True
    )
    return is_duplicate


def _find_candidates(form: SegmentFormat, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct segments that may repeat, along with all their occurrences."""
    for row in _iter_rows(batches):
        data, chunks, segments, prefix_hashes = _unpack_block(form, row)
        all_hashes = np.concatenate(
            [prefix_hashes.astype(np.uint32), np.frombuffer(row["mail"], np.uint32)]
        )
        is_shared = _is_duplicated(all_hashes)[: len(prefix_hashes)]
        anchors, starts, counts = (array[is_shared] for array in segments)
        records = form.pack(data, anchors, starts, counts)
        records["doc"] = chunks["doc"][np.searchsorted(chunks["end"], starts, "right")]
        distinct, slots, masks = form.collapse(records)
        candidates = np.zeros(len(distinct), _CANDIDATE_DTYPE)
        candidates[slots] = np.rec.fromarrays(
            [records["doc"], starts, anchors - starts, counts], _CANDIDATE_DTYPE
        )
        candidates["doc"] = distinct["doc"]
        # Segments overlap, so store the text they cover once and zero out the rest.
        segment_ends = np.zeros(len(data), np.uint32)
        segment_ends[candidates["start"]] = (
            candidates["start"] + candidates["count"] + form.length - 1
        )
        data = data * (
            np.maximum.accumulate(segment_ends) > np.arange(len(data), dtype=np.uint32)
        )
        entries = np.rec.fromarrays([starts, slots, masks], _ENTRY_DTYPE)
        compressed = {
            "entries": _compress_array(entries),
            "data": _compress_array(data),
            "sent": _compress_array(candidates),
        }
        block = {
            "block": row["block"],
            "pieces": row["pieces"],
            **compressed,
            "size": len(candidates),
        }
        yield pa.RecordBatch.from_pylist([block])


def _build_sort_records(
    form: SegmentFormat, row: dict, sample_rate: float = 1.0
) -> np.ndarray:
    """Build the sort records for a block's candidates, randomly sampled at ``sample_rate``."""
    candidates = _decompress_array(row["sent"], _CANDIDATE_DTYPE)
    slots = np.flatnonzero(
        np.random.default_rng(row["block"]).random(len(candidates)) < sample_rate
    )
    candidates = candidates[slots]
    data = _decompress_array(row["data"], np.uint8)
    starts = candidates["start"].astype(np.int64)
    records = form.pack(
        data, starts + candidates["to_anchor"], starts, candidates["count"]
    )
    records["doc"], records["block"], records["slot"] = (
        candidates["doc"],
        row["block"],
        slots,
    )
    return records


def _assign_sort_positions(
    form: SegmentFormat, records: np.ndarray, hot_prefixes: np.ndarray
) -> tuple:
    """Return the records to shuffle and their sort keys for range partitioning.

    Segments are keyed by prefix, so all possible matches land in the same bucket. To avoid skew,
    segments with a hot prefix are split into windows, each keyed by its full bytes and document id.
    """
    is_hot = np.isin(form.leads(records), hot_prefixes)
    segments = records[~is_hot]
    windows = form.split(records[is_hot])[0]
    sort_keys = np.zeros((len(segments) + len(windows), form.key_bytes + 8), np.uint8)
    sort_keys[: len(segments), : form.lead] = segments["key"][:, : form.lead]
    sort_keys[len(segments) :, : form.key_bytes] = windows["key"]
    sort_keys.view(">u8")[len(segments) :, -1] = windows["doc"].astype(np.uint64) ^ (
        1 << 63
    )
    return (
        np.concatenate([segments, windows]),
        sort_keys.view(f"S{form.key_bytes + 8}").ravel(),
    )


def _sample_splitters(
    candidates: DataFrame, form: SegmentFormat
) -> dict[str, np.ndarray]:
    """Sample each bucket's upper-bound record and sort key, and find prefixes too hot for one bucket."""
    num_buckets, num_records = _estimate_bucket_count(candidates, _SEGMENTS_PER_BUCKET)
    num_buckets = min(num_buckets, _MAX_BUCKETS)
    sample_rate = min(num_buckets * _SAMPLES_PER_BUCKET, _MAX_SAMPLES) / max(
        num_records, 1
    )

    def sample_records(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.record_batch(
                {"records": [_build_sort_records(form, row, sample_rate).tobytes()]}
            )

    sample_df = candidates.select("block", "data", "sent").mapInArrow(
        sample_records, "records binary"
    )
    sample = get_bytes_and_offsets(
        sample_df.filter("length(records) > 0").toArrow()["records"]
    )[0].view(form.dtype)
    prefixes, counts = np.unique(form.leads(sample), return_counts=True)
    hot_prefixes = prefixes[counts > max(len(sample) / num_buckets / 4, 2)]
    sample, sort_keys = _assign_sort_positions(form, sample, hot_prefixes)
    step = max(math.ceil(len(sample) / num_buckets), 1)
    indices = np.argsort(sort_keys)[step - 1 :: step]
    return {
        "records": sample[indices],
        "positions": sort_keys[indices],
        "hot_leads": hot_prefixes,
    }


def _partition_records(
    form: SegmentFormat, splitters: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Range-partition the sort records into buckets, buffering several blocks at a time."""

    def partition_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        records, sort_keys = _assign_sort_positions(
            form, np.concatenate(buffer), splitters.value["hot_leads"]
        )
        buckets = np.searchsorted(splitters.value["positions"], sort_keys).astype(
            np.int32
        )
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        compressed = [
            _compress_array(records.take(order[start:end]))
            for start, end in pairwise(offsets)
        ]
        columns = {
            "bucket": buckets[order[offsets[:-1]]],
            "records": pa.array(compressed, pa.binary()),
        }
        return pa.record_batch(columns)

    buffer = []
    for row in _iter_rows(batches):
        buffer.append(_build_sort_records(form, row))
        if sum(map(len, buffer)) >= _SEGMENTS_PER_BUCKET:
            yield partition_buffer(buffer)
            buffer = []
    if buffer:
        yield partition_buffer(buffer)


def _sort_bucket(form: SegmentFormat, splitters: Broadcast, rows: pa.Table) -> pa.Table:
    """Sort a bucket and return, per block, bitmasks of the windows found in an earlier document.

    Identical windows are ordered by document and may span a bucket boundary. The splitter is the
    last suffix in the previous bucket, so including it in the sort finds cross-boundary matches.
    """
    bucket = rows["bucket"][0].as_py()
    lower_splitter = splitters.value["records"][max(bucket - 1, 0) : bucket]
    parts = [zstandard.decompress(part.as_py()) for part in rows["records"]]
    records = np.frombuffer(b"".join([lower_splitter.tobytes(), *parts]), form.dtype)
    masks = form.repeated_windows(records) << records["shift"]
    masks[: len(lower_splitter)] = 0

    match_indices = np.flatnonzero(masks)
    match_indices = match_indices[
        np.argsort(records["block"][match_indices], kind="stable")
    ]
    blocks = records["block"][match_indices]
    matches = np.rec.fromarrays(
        [records["slot"][match_indices], masks[match_indices]], dtype=_MATCH_DTYPE
    )
    offsets = run_offsets(blocks)
    return pa.table(
        {"block": blocks[offsets[:-1]], "mail": to_binary_array(matches, offsets)}
    )


def _build_covered_spans(
    form: SegmentFormat, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge each chunk's repeated windows into byte spans relative to the document."""
    for row in _iter_rows(batches):
        chunks = _decompress_array(row["pieces"], _CHUNK_DTYPE)
        entries = _decompress_array(row["entries"], _ENTRY_DTYPE)
        matches = np.frombuffer(row["mail"], _MATCH_DTYPE)
        masks_by_slot = np.zeros(len(entries), np.uint32)
        np.bitwise_or.at(masks_by_slot, matches["slot"], matches["mask"])
        masks = entries["mask"] | masks_by_slot[entries["slot"]]
        entry_idx, window_idx = expand_group_indices(np.frexp(masks)[1])
        starts = (entries["start"][entry_idx] + window_idx)[
            (masks[entry_idx] >> window_idx & 1) == 1
        ]

        chunk_idx = np.searchsorted(chunks["end"], starts, "right")
        is_new_span = (np.diff(starts, prepend=0) > form.length) | (
            np.diff(chunk_idx, prepend=0) > 0
        )
        offsets = run_offsets(np.cumsum(is_new_span))
        chunk_idx = chunk_idx[offsets[:-1]]
        shift = (chunks["offset"] - np.r_[0, chunks["end"][:-1]])[chunk_idx]
        yield pa.record_batch(
            {
                "doc": chunks["doc"][chunk_idx],
                "version": chunks["version"][chunk_idx],
                "start": (starts[offsets[:-1]] + shift).astype(np.int32),
                "end": (starts[offsets[1:] - 1] + form.length + shift).astype(np.int32),
            }
        )


def _slices_outside_spans(align) -> Column:
    """Concatenate the slices of ``data`` outside ``removed``; ``align(offset, direction)`` may widen each."""
    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length("data")))

    def extract_slice(start: Column, end: Column) -> Column:
        start, end = align(start, -1), align(end, 1)
        return F.substring("data", start + 1, end - start).cast("string")

    return F.array_join(F.zip_with(starts, ends, extract_slice), "")


def _align_to_utf8_boundary(offset: Column, direction: int) -> Column:
    """Move ``offset`` in ``direction`` to the nearest UTF-8 character boundary in ``data``."""
    positions = [offset + direction * distance for distance in range(4)]
    is_continuation = [
        F.substring("data", pos + 1, 1).between(b"\x80", b"\xbf") for pos in positions
    ]
    return F.coalesce(
        *[F.when(~flag, pos) for flag, pos in zip(is_continuation, positions)], offset
    )
