"""Task-level suffix operations: select anchors, then pack, sort and compare segments.

Only the first ``length`` bytes of a suffix, its *window*, are compared. A window's *minimizer* is
its fixed-length substring with the lowest hash, and its *anchor* is the position of that substring.
Equal windows have equal minimizers at equal offsets, and adjacent windows usually share an anchor.
A run of such windows is therefore shuffled as one *segment*: the suffix at the anchor, followed by
the few bytes before it. This produces about 13 times fewer records than one per byte, without
losing any matches.
"""

from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from civitide.llm.arrays import run_offsets, expand_group_indices

_MAX_WINDOWS = 25
_CHUNK_SIZE = 2**16
_SEGMENTS_PER_BATCH = 2**12


def multikey_ranks(keys: np.ndarray) -> np.ndarray:
    """Rank each row of a byte matrix by how many rows sort before it; equal rows share a rank.

    Uses multikey quicksort (Bentley and Sedgewick, 1997) on eight-byte characters, splitting all
    active partitions at once. Each partition is split three ways around a pivot's current
    character, and only the bucket equal to the pivot advances to the next character.
    """
    num_rows = len(keys)
    max_depth = keys.shape[1] // 8
    characters = np.ascontiguousarray(keys).view(">u8").astype(np.uint64).ravel()
    ranks = np.zeros(num_rows, np.int64)
    pivots = np.zeros(num_rows, np.uint64)
    row_indices = np.random.default_rng(0).permutation(num_rows)
    cursors = row_indices * max_depth
    partition_ids = np.zeros(num_rows, np.int64)
    starts = np.zeros(1, np.int64)
    depths = np.zeros(1, np.int64)
    while len(cursors):
        current = characters[cursors]
        pivots[partition_ids] = current
        pivot = pivots[partition_ids]
        bucket_ids = 3 * partition_ids + (current >= pivot) + (current > pivot)
        sizes = np.bincount(bucket_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_active_bucket = (sizes.ravel() > 1) & (depths < max_depth)
        is_active_row = is_active_bucket[bucket_ids]
        done = np.flatnonzero(~is_active_row)
        ranks[cursors[done] // max_depth] = starts[bucket_ids[done]]
        cursors = (cursors + (current == pivot))[is_active_row]
        partition_ids = (np.cumsum(is_active_bucket) - 1)[bucket_ids[is_active_row]]
        starts = starts[is_active_bucket]
        depths = depths[is_active_bucket]
    return ranks


class SegmentFormat:
    """Record layout and operations for segments of ``length``-byte windows.

    A record's ``key`` holds the bytes from the anchor onward, the bytes before it (both zeroed
    outside the segment), the segment's start offset and its window count. ``block`` and ``slot``
    identify its source, and ``shift`` is the index of its first window in the original segment.
    The ``lead`` attribute is the minimizer length in bytes.
    """

    def __init__(self, length: int):
        self.length = length
        self.windows = min(_MAX_WINDOWS, (length + 1) // 2)
        self.lead = length - self.windows + 1
        self.span = length + self.windows - 1
        self.key_bytes = (self.span + 2 + 7) // 8 * 8
        source_fields = [
            ("doc", "i8"),
            ("block", "i8"),
            ("slot", "u4"),
            ("shift", "u4"),
        ]
        self.dtype = np.dtype([("key", "u1", self.key_bytes), *source_fields])

    def locate(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each segment's anchor, start and window count for texts ending at ``ends``."""
        sizes = np.diff(ends, prepend=0)
        tail = np.minimum(sizes, self.length - 1)
        has_full_window = np.repeat(
            np.tile([True, False], len(ends)), np.c_[sizes - tail, tail].ravel()
        )
        step = _CHUNK_SIZE - self.windows
        anchors = np.zeros(len(data), np.uint32)
        for start in range(0, len(data) - self.length + 1, step):
            chunk_anchors = self._anchors(data[start : start + step + self.length - 1])
            anchors[start : start + len(chunk_anchors)] = chunk_anchors + start
        anchors = np.where(has_full_window, anchors, len(data))
        runs = run_offsets(anchors)
        is_valid_run = has_full_window[runs[:-1]]
        starts = runs[:-1][is_valid_run]
        return anchors[starts].astype(np.int64), starts, np.diff(runs)[is_valid_run]

    def pack(self, data: np.ndarray, anchors, starts, counts) -> np.ndarray:
        """Build records whose keys encode the given segments of ``data``."""
        lookbehind = self.windows - 1
        padded = np.pad(data, (lookbehind, self.span))
        spans = sliding_window_view(padded, self.span)[anchors]
        records = np.zeros(len(anchors), self.dtype)
        records["key"][:, : self.span] = np.roll(spans, -lookbehind, axis=1)
        return self._trimmed(records, starts - anchors + lookbehind, counts)

    def split(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Explode segments into one record per window; also return each record's parent index."""
        parents, window_offsets = expand_group_indices(
            records["key"][:, -1].astype(np.int64)
        )
        windows = records.take(parents)
        windows["shift"] += window_offsets.astype(np.uint32)
        return (
            self._trimmed(windows, windows["key"][:, -2] + window_offsets, 1),
            parents,
        )

    def leads(self, records: np.ndarray) -> np.ndarray:
        """Return the records' minimizers as comparable byte strings."""
        return (
            np.ascontiguousarray(records["key"][:, : self.lead])
            .view(f"S{self.lead}")
            .ravel()
        )

    def collapse(
        self, records: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort and deduplicate segments, keeping the copy from the earliest document.

        Returns the distinct records, each input record's index into them, and a bitmask per input
        record with all window bits set if it duplicates an earlier document's segment.
        """
        ranks = multikey_ranks(records["key"])
        is_rank_used = np.zeros(len(records), bool)
        is_rank_used[ranks] = True
        dense_ranks = (np.cumsum(is_rank_used) - 1)[ranks]
        min_doc_ids = np.full(is_rank_used.sum(), np.iinfo(np.int64).max)
        doc_ids = np.ascontiguousarray(records["doc"])
        np.minimum.at(min_doc_ids, dense_ranks, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[dense_ranks]
        distinct_indices = np.zeros(len(min_doc_ids), np.int64)
        distinct_indices[dense_ranks[~is_duplicate]] = np.flatnonzero(~is_duplicate)
        full_masks = (np.uint32(1) << records["key"][:, -1]) - 1
        return records.take(distinct_indices), dense_ranks, full_masks * is_duplicate

    def repeated_windows(self, records: np.ndarray) -> np.ndarray:
        """Return a bitmask per record of its windows also found in an earlier document's record.

        Only distinct segments that share a minimizer need to be compared window by window.
        """
        distinct, dense_ranks, masks = self.collapse(records)
        runs = run_offsets(self.leads(distinct))
        sizes = np.diff(runs)
        candidates = np.flatnonzero(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        batch_ids = np.repeat(np.cumsum(sizes) // _SEGMENTS_PER_BATCH, sizes)
        partial_masks = np.zeros(len(distinct), np.uint32)
        distinct["shift"] = 0
        for start, end in pairwise(run_offsets(batch_ids)):
            windows, parents = self.split(distinct.take(candidates[start:end]))
            duplicate_bits = self.collapse(windows)[2]
            np.add.at(
                partial_masks,
                candidates[start:end][parents],
                duplicate_bits << windows["shift"],
            )
        return masks | partial_masks[dense_ranks]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of each window in a chunk; hash ties go to the leftmost position."""
        hashes = data.astype(np.uint32)
        for shift in _doubling_shifts(self.lead):
            hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 15)) * 0x2C1B3C6D + hashes[
                shift:
            ]
        minima = (hashes * 0x297A2D39) & 0xFFFF0000 | np.arange(
            len(hashes), dtype=np.uint32
        )
        for shift in _doubling_shifts(self.windows):
            minima = np.minimum(minima[:-shift], minima[shift:])
        return minima & 0xFFFF

    def _trimmed(self, records: np.ndarray, first_window, counts) -> np.ndarray:
        """Trim records in place to ``counts`` windows, starting at offset ``first_window``."""
        positions = np.roll(np.arange(self.span), 1 - self.windows)
        start, count = np.ogrid[: self.windows, : self.windows + 1]
        end = start + count + self.length - 1
        in_segment = (positions >= start[..., None]) & (positions < end[..., None])
        records["key"][:, : self.span] *= in_segment[first_window, counts].view(
            np.uint8
        )
        records["key"][:, -2], records["key"][:, -1] = first_window, counts
        return records


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts at which to combine an array with itself to aggregate ``width`` items."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
