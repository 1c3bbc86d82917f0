"""Exact top-k inner product search, using a table of pivot distances to prune candidates.

For any pivot p, the distance between a query q and a row x is at least |d(q, p) - d(x, p)|. The
maximum over all pivots gives an upper bound on the score, because twice the inner product is
|q|^2 + |x|^2 - d(q, x)^2. Rows are scored in descending order of that bound until no remaining
bound can reach the k-th score (LAESA; Micó, Oncina and Vidal, 1994).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.llm.arrays import to_list_array, expand_group_indices
from civitide.llm.frames import bottom_k_sample, quoted_col, get_shuffle_partitions
from civitide.operators.ranking import top_per_key
from civitide.scratch import materialize_measured

# Up to this squared norm, every inner product fits in a 64-bit integer.
_MAX_SQUARED_NORM = 9e18
_INITIAL_CANDIDATES = 32


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component x to ``floor(scale * x)``; null if x is null, non-finite or too large."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 16384,
    block_queries: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Find each query's ``k`` highest inner products with ``rows``. Vectors must hold integers.

    Returns ``query_id``, a 1-based ``rank``, the row's id and ``score``. Ties go to the smaller id.
    With ``exclude_self``, rows with the query's own id are skipped. Pivots are selected from
    ``pivot_sample`` rows, but every row is indexed and the result is exact. A task searches one
    block of rows for one block of queries, so neither side has to fit in memory.

    A row or query is dropped if its id or vector is null, a component is null, or its norm is so
    large that scores could overflow 64 bits. Shorter vectors are zero-padded. Rows that share an
    id are deduplicated, keeping the best score. Other columns are ignored; empty inputs produce
    an empty result.
    """
    queries, rows = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (queries, rows)
    )
    sample = bottom_k_sample(
        rows.withColumn("draw", F.xxhash64("id")), pivot_sample
    ).collect()
    vectors = pa.array([row.vector for row in sample], pa.list_(pa.int64()))
    add_distances = partial(
        _add_pivot_distances,
        _select_farthest_first_pivots(_to_padded_matrix(vectors).astype(float), pivots),
    )

    def build_distance_table(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
        distances = df.mapInArrow(
            add_distances, "id bigint, vector array<bigint>, away array<double>"
        )
        table, metrics = materialize_measured(distances, size=F.count("*"))
        return table, max(math.ceil(metrics["size"] / block_size), 1)

    def group_by_tile(
        df: DataFrame, own_col: str, own_blocks: int, other_col: str, other_blocks: int
    ):
        tiled = df.select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own_col),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other_col),
        )
        num_partitions = min(get_shuffle_partitions(df), 2 * own_blocks * other_blocks)
        return tiled.repartition(num_partitions, "asking", "holding").groupBy(
            "asking", "holding"
        )

    queries, query_blocks = build_distance_table(queries, block_queries)
    rows, row_blocks = build_distance_table(rows, block_rows)
    candidates = (
        group_by_tile(queries, "asking", query_blocks, "holding", row_blocks)
        .cogroup(group_by_tile(rows, "holding", row_blocks, "asking", query_blocks))
        .applyInArrow(
            lambda query_block, row_block: _search_tile(
                query_block, row_block, k, exclude_self
            ),
            "query_id bigint, id bigint, score bigint",
        )
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_per_key(candidates, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


class PivotTable:
    """A search index over one block of rows and their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.distances = np.ascontiguousarray(distances.T, np.float32)
        self.squares = np.square(vectors, dtype=float).sum(axis=1)
        self.farthest = float(distances.max(initial=0))
        self.scored = 0

    def search(
        self, vector, distances, k: int, exclude_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` row ids and scores for a query with the given pivot distances."""
        upper_bounds = self._bounds(vector, distances)
        candidates = np.argsort(-upper_bounds)
        candidates = candidates[self.ids[candidates] != exclude_id]
        ids = self.ids[:0]
        scores = self.ids[:0]
        batch_size = _INITIAL_CANDIDATES
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            self.scored += len(batch)
            new_scores = np.einsum("ij,j->i", self.vectors.take(batch, axis=0), vector)
            if len(ids) == k:
                batch = batch[new_scores >= scores[-1]]
                new_scores = new_scores[new_scores >= scores[-1]]
            if len(batch):
                ids, scores = _select_top_k(
                    np.r_[ids, self.ids[batch]], np.r_[scores, new_scores], k
                )
                if len(ids) == k:
                    candidates = candidates[upper_bounds[candidates] >= scores[-1]]
        return ids, scores

    def _bounds(self, vector: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's score. The margins far exceed any rounding error."""
        min_distances = np.zeros(len(self.ids), np.float32)
        for row_distances, query_distance in zip(
            self.distances, distances.astype(np.float32)
        ):
            np.maximum(
                min_distances, np.abs(row_distances - query_distance), out=min_distances
            )
        margin = 1e-6 * (self.farthest + distances.max(initial=0))
        min_distances = np.maximum(min_distances.astype(float) - margin, 0)
        squared_norm_sums = self.squares + np.square(vector, dtype=float).sum()
        return (squared_norm_sums * (1 + 1e-9) - min_distances**2) / 2


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        quoted_col(id_column).cast("bigint").alias("id"),
        quoted_col(vector_column).cast("array<bigint>").alias("vector"),
    )
    squared_norm = F.expr("aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)")
    return df.filter(F.col("id").isNotNull() & (squared_norm <= _MAX_SQUARED_NORM))


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert lists to the rows of a zero-padded matrix with at least ``min_width`` columns."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[expand_group_indices(lengths)] = values
    return matrix


def _select_farthest_first_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots greedily, each time taking the sampled row farthest from earlier pivots."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(num_pivots, len(sample))):
        selected.append(int(min_distances.argmax()))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[selected[-1]], axis=1)
        )
    return sample[selected]


def _add_pivot_distances(
    pivots: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(float)
        distances = np.zeros((len(batch), len(pivots)))
        for pivot_index, pivot in enumerate(pivots):
            deltas = vectors - np.pad(pivot, (0, vectors.shape[1] - len(pivot)))
            distances[:, pivot_index] = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        yield batch.append_column("away", to_list_array(distances))


def _search_tile(
    queries: pa.Table, rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(rows):
        row_vectors = _to_padded_matrix(
            rows["vector"], _to_padded_matrix(queries["vector"]).shape[1]
        )
        table = PivotTable(
            rows["id"].to_numpy(), row_vectors, _to_padded_matrix(rows["away"])
        )
        query_matrices = _to_padded_matrix(
            queries["vector"], row_vectors.shape[1]
        ), _to_padded_matrix(queries["away"])
        for query_id, vector, distances in zip(
            queries["id"].to_pylist(), *query_matrices
        ):
            ids, scores = table.search(
                vector, distances, k, query_id if exclude_self else None
            )
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])
