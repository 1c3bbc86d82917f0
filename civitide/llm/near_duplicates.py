"""Near-duplicate clustering using DartMinHash LSH with exact similarity verification.

Texts whose signatures match on a band share an LSH bucket. The clusters are identical to those from
an all-pairs comparison within each bucket, but are computed without enumerating every pair:

1. Deduplicate identical texts into a single node.
2. Verify each node against one leader, the most central node in its buckets. This alone merges
   most of a near-duplicate cluster, regardless of its size.
3. Skip buckets whose nodes are now all in one cluster. In the rest, prune nodes with too many
   shingles that occur in no other cluster, such as pages that only share a template.
4. Compare the remaining nodes in bounded-size tiles, using bitmaps to get a similarity upper bound.
   Verify each node's top candidates, raising the limit until no candidate list is truncated.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.llm import darts
from civitide.llm.arrays import get_bytes_and_offsets, to_list_array, slice_batches
from civitide.llm.frames import (
    MAX_ID,
    PersistFn,
    fingerprint,
    non_null_id,
    valid_utf8_text,
    get_shuffle_partitions,
    steps,
    unwrap_rows,
    wrap,
)
from civitide.operators.graph import connected_components
from civitide.operators.joins import salted_group_totals, salt, bloom_prefilter
from civitide.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 32 bands of 5 hashes, a pair with similarity 0.8 is missed with probability about 3e-6.
    ``crowd``, ``tile`` and ``first_partners`` only tune performance and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    seed: int = 0
    crowd: int = 256
    tile: int = 256
    first_partners: int = 32


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``class_id`` (the smallest id in its cluster) and ``class_size``.

    Two texts match if the weighted Jaccard similarity of their word shingles is at least the
    threshold. A shingle that occurs n times has weight 1 + ln n; case and punctuation are ignored.
    Clusters are the connected components of the match graph.

    A text shorter than the shingle size is a single shingle. Texts without words match only if
    identical, and null is treated as empty. There is one output row per input row, so repeated rows
    count as duplicates; rows that only share an id are evaluated independently. Null ids sort last.
    Other columns are ignored, and empty input returns an empty result.
    """
    return _assign_clusters(docs, likeness, id_column, text_column).select(
        F.nullif("id", F.lit(MAX_ID)).alias(id_column),
        F.nullif(F.col("first.id"), F.lit(MAX_ID)).alias("class_id"),
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the row with the smallest id in each :func:`cluster_near_duplicates` cluster.

    Rows are unchanged. Ties on id are broken by text fingerprint, then arbitrarily.
    """
    clusters = _assign_clusters(docs, likeness, id_column, text_column)
    canonical = (
        clusters.filter("id = first.id AND node = first.node")
        .select("id", "node")
        .distinct()
    )
    rows = wrap(docs, id=non_null_id(id_column), node=fingerprint(text_column))
    return unwrap_rows(
        rows.dropDuplicates(["id", "node"]).join(canonical, ["id", "node"])
    )


def _assign_clusters(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``(id, node)`` with its cluster's minimum pair (``first``) and size."""
    docs = docs.select(
        non_null_id(id_column).alias("id"),
        fingerprint(text_column).alias("node"),
        valid_utf8_text(text_column).alias("text"),
    )
    with steps(docs.sparkSession) as persist:
        compute_buckets = partial(_compute_lsh_buckets, likeness)
        sketches = persist(
            docs.mapInArrow(
                compute_buckets, "id bigint, node binary, buckets array<bigint>"
            )
        )
        candidates = persist(_find_shared_buckets(sketches))
        # Most texts share no bucket, so drop them with a Bloom filter before shuffling.
        texts = persist(
            bloom_prefilter(docs.drop("id"), candidates.select("node"), words=2**18)
            .dropDuplicates(["node"])
            .join(candidates.select("node"), "node")
            .mapInArrow(
                partial(_add_weights_and_bitmaps, likeness),
                "node binary, text string, weight double, bitmap binary",
            )
        )
        members = candidates.select(
            "*", salt("node"), F.explode("buckets").alias("bucket")
        )
        clusters = _SimilaritySearch(likeness, texts, persist).groups(
            members.drop("buckets")
        )

        rows = sketches.select("id", "node", salt("id"))
        salted_clusters = salted_group_totals(rows, "node").join(clusters, "node")
        rows = rows.join(salted_clusters, ["node", "salt"], "left")
        rows = persist(rows.withColumn("group", F.coalesce("group", "node")))
        cluster_stats = salted_group_totals(
            rows, "group", first=F.min(F.struct("id", "node")), class_size=F.count("*")
        )
        return materialize(
            rows.join(cluster_stats, ["group", "salt"]).drop("group", "salt")
        )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` with its shared ``buckets`` and their total size as ``centrality``."""
    distinct_nodes = (
        sketches.filter("buckets IS NOT NULL").drop("id").dropDuplicates(["node"])
    )
    members = distinct_nodes.select(
        "node", salt("node"), F.explode("buckets").alias("bucket")
    )
    shared_buckets = salted_group_totals(members, "bucket", size=F.count("*")).filter(
        "size > 1"
    )
    return (
        members.join(shared_buckets.hint("shuffle_hash"), ["bucket", "salt"])
        .groupBy("node")
        .agg(
            F.sum("size").alias("centrality"), F.collect_list("bucket").alias("buckets")
        )
    )


@dataclass
class _SimilaritySearch:
    """Clusters candidate nodes by similarity. ``texts`` holds their text, weight and bitmap."""

    likeness: SimilarityConfig
    texts: DataFrame
    save: PersistFn

    def groups(self, members: DataFrame) -> DataFrame:
        """Return the cluster label (``group``) of each ``node`` that shares a bucket."""
        leaders = salted_group_totals(
            members, "bucket", leader=F.max(F.struct("centrality", "node"))
        )
        leader_pairs = self.save(
            members.join(leaders, ["bucket", "salt"])
            .groupBy(F.col("node").alias("a"))
            .agg(F.max("leader")["node"].alias("b"))
            .filter("a <> b")
        )
        clusters = self._merge(
            self.texts.selectExpr("node", "node AS group"), leader_pairs
        )
        members = self._without_loners(self.save(self._unsettled(members, clusters)))
        quota = self.likeness.first_partners
        while True:
            pairs = self.save(self._promising_pairs(members, quota))
            clusters = self._merge(clusters, pairs)
            if pairs.filter("held_back").isEmpty():
                return clusters
            members = self.save(self._unsettled(members, clusters))
            quota = 16 * quota

    def _merge(self, clusters: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge clusters linked by a verified pair. The join on ``b`` is salted to handle skew."""
        texts_a, texts_b = (
            self.texts.selectExpr(f"node {side}", f"text text_{side}") for side in "ab"
        )
        pairs = pairs.select("a", "b", salt("a"))
        matches = self.save(
            pairs.join(texts_a, "a")
            .join(salted_group_totals(pairs, "b").join(texts_b, "b"), ["b", "salt"])
            .mapInArrow(
                partial(_verify_candidate_pairs, self.likeness), "a binary, b binary"
            )
        )
        if matches.isEmpty():
            return clusters
        edges = matches.union(clusters.select("node", "group"))
        components = connected_components(clusters.select("node"), edges)
        return self.save(components.selectExpr("node", "component AS group"))

    def _unsettled(self, members: DataFrame, clusters: DataFrame) -> DataFrame:
        """Return members of multi-cluster buckets; ``strays`` flags those outside the leader's cluster."""
        nodes = clusters.join(self.texts.select("node", "weight"), "node")
        members = members.select("bucket", "node", "salt", "centrality").join(
            nodes, "node"
        )
        bucket_stats = salted_group_totals(
            members,
            "bucket",
            mixed=F.min("group") != F.max("group"),
            main=F.max(F.struct("centrality", "group"))["group"],
            size=F.count("*"),
            lightest=F.min("weight"),
        )
        members = members.join(bucket_stats.filter("mixed"), ["bucket", "salt"])
        return members.withColumn("strays", F.expr("group <> main")).drop(
            "mixed", "main"
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune members of large buckets that share too few shingles to reach the threshold.

        Among nodes in large buckets, shingles exclusive to one cluster cannot contribute to a
        cross-cluster match. A node's remaining weight therefore gives an upper bound on its
        similarity, assuming the lowest-weight candidate possible.
        """
        is_large_bucket = F.col("size") > self.likeness.crowd
        large_bucket_nodes = (
            members.filter(is_large_bucket).select("node", "group").distinct()
        )
        large_bucket_nodes = self.save(
            large_bucket_nodes.withColumn("number", F.monotonically_increasing_id())
        )
        exclusive_counts = (
            large_bucket_nodes.join(self.texts, "node")
            .select("number", F.xxhash64("group").alias("group"), "text")
            .mapInArrow(
                partial(_explode_shingles, self.likeness),
                "shingle bigint, number bigint, group bigint",
            )
            .groupBy("shingle")
            .agg(
                F.min("number").alias("number"),
                (F.min("group") == F.max("group")).alias("own"),
            )
            .groupBy("number")
            .agg(F.count_if("own").alias("private"))
            .join(large_bucket_nodes.drop("group"), "number")
        )
        shared_weight = F.col("weight") - F.coalesce("private", F.lit(0))
        upper_bound = shared_weight / (
            F.col("weight") + F.greatest("lightest", shared_weight) - shared_weight
        )
        may_match = ~is_large_bucket | (
            upper_bound >= self.likeness.threshold - _TOLERANCE
        )
        candidates = members.join(exclusive_counts, "node", "left").filter(may_match)
        return self.save(candidates.select(*members.columns))

    def _promising_pairs(self, members: DataFrame, quota: int) -> DataFrame:
        """Return up to ``quota`` candidate pairs per tile for each node flagged in ``strays``.

        ``held_back`` is true if the node's candidate list was truncated.
        """
        tile_counts = salted_group_totals(
            members,
            "bucket",
            rows=F.ceil(F.count_if("strays") / self.likeness.tile),
            columns=F.ceil(F.count("*") / self.likeness.tile),
            mixed=F.min("group") != F.max("group"),
        )
        members = members.select("bucket", "node", "salt", "group", "strays")
        members = members.join(tile_counts.filter("mixed"), ["bucket", "salt"]).join(
            self.texts, "node"
        )

        def replicate_to_tiles(
            df: DataFrame, hash_axis: str, explode_axis: str
        ) -> DataFrame:
            return df.select(
                "bucket",
                F.pmod(F.xxhash64("node", "bucket"), f"{hash_axis}s").alias(hash_axis),
                F.explode(F.expr(f"sequence(0L, {explode_axis}s - 1)")).alias(
                    explode_axis
                ),
                F.struct(
                    F.lit(hash_axis == "column").alias("answers"),
                    *["node", "group", "strays", "weight", "bitmap"],
                ).alias("member"),
            )

        tiles = (
            replicate_to_tiles(members.filter("strays"), "row", "column")
            .unionByName(replicate_to_tiles(members, "column", "row"))
            .repartition(get_shuffle_partitions(members), "bucket", "row", "column")
            .groupBy("bucket", "row", "column")
            .agg(F.sort_array(F.collect_list("member")).alias("members"))
        )
        compare = partial(_compare_tiles, self.likeness.threshold - _TOLERANCE, quota)
        pairs = tiles.select("members").mapInArrow(
            compare, "a binary, b binary, held_back boolean"
        )
        return pairs.groupBy("a", "b").agg(F.bool_or("held_back").alias("held_back"))


def _compute_lsh_buckets(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its LSH ``buckets``, or null if it has no words."""
    num_hashes = likeness.bands * likeness.band_size
    for batch in slice_batches(batches, "text"):
        texts = batch["text"].dictionary_encode()
        shingles = darts.build_shingles(texts.dictionary, likeness.shingle_words)
        signatures = darts.dart_minhash(shingles, num_hashes, likeness.seed)
        buckets = to_list_array(darts.hash_bands(signatures, likeness.bands))
        indices = texts.indices.to_numpy()
        buckets = buckets.take(pa.array(indices, mask=shingles.totals[indices] == 0))
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _add_weights_and_bitmaps(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles = darts.build_shingles(batch["text"], likeness.shingle_words)
        weighted_batch = batch.append_column("weight", pa.array(shingles.totals))
        yield weighted_batch.append_column(
            "bitmap", darts.build_parity_bitmaps(shingles)
        )


def _verify_candidate_pairs(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text_a", "text_b"):
        shingles = (
            darts.build_shingles(batch[f"text_{side}"], likeness.shingle_words)
            for side in "ab"
        )
        is_match = darts.weighted_jaccard(*shingles) >= likeness.threshold - _TOLERANCE
        yield batch.select(["a", "b"]).filter(is_match)


def _explode_shingles(
    likeness: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles = darts.build_shingles(batch["text"], likeness.shingle_words)
        key_columns = {
            name: batch[name].take(shingles.owners) for name in ("number", "group")
        }
        yield pa.record_batch({"shingle": shingles.hashes.view(np.int64)} | key_columns)


def _compare_tiles(
    threshold: float, quota: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's query nodes (sorted first) with its target nodes in other clusters."""
    for batch in batches:
        tiles = batch["members"]
        members = pa.RecordBatch.from_struct_array(tiles.flatten())
        is_target, is_query_node, weights = (
            members[name].to_numpy(zero_copy_only=False)
            for name in ("answers", "strays", "weight")
        )
        nodes, clusters = (
            get_bytes_and_offsets(members[name])[0].view("S16")
            for name in ("node", "group")
        )
        nodes, clusters = (
            np.unique(ids, return_inverse=True)[1] for ids in (nodes, clusters)
        )
        bitmap_bytes, offsets = get_bytes_and_offsets(members["bitmap"])
        bitmaps = np.split(bitmap_bytes.view(np.uint64), offsets[1:-1] // 8)

        pairs = [np.zeros((3, 0), np.int64)]
        for start, end in pairwise(tiles.offsets.to_numpy() - tiles.offsets[0].as_py()):
            split = end - np.count_nonzero(is_target[start:end])
            queries = np.s_[start:split, None]
            targets = np.s_[None, split:end]
            # Query nodes are also targets, so their pairs appear in both orders. Keep only one.
            is_eligible = clusters[queries] != clusters[targets]
            is_eligible &= ~is_query_node[targets] | (nodes[queries] < nodes[targets])
            bounds = darts.similarity_upper_bounds(
                bitmaps[start:end], weights[start:end], split - start
            )
            is_candidate = is_eligible & (bounds >= threshold)
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                candidates = np.flatnonzero(is_candidate[row])
                top_k = candidates[
                    np.argsort(-bounds[row, candidates], kind="stable")[:quota]
                ]
                pairs.append(
                    np.broadcast_arrays(
                        start + row, split + top_k, len(candidates) > quota
                    )
                )
        indices_a, indices_b, truncated = np.hstack(pairs)
        pair_columns = {
            "a": members["node"].take(indices_a),
            "b": members["node"].take(indices_b),
        }
        yield pa.record_batch(pair_columns | {"held_back": truncated == 1})
