"""Graph algorithms implemented as iterative joins.

Each runs to convergence with no iteration limit. Every iteration is materialized in the shared
checkpoint directory, which truncates lineage and limits the cost of a lost executor to one step.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitide.operators.joins import TILE_ROWS, lookup, salted_lookup
from civitide.scratch import drop_materialized, materialize, materialize_measured

# Anderson acceleration for PageRank: iterates to combine, and maximum accelerated steps.
_HISTORY_SIZE = 6
_MAX_ACCELERATED_STEPS = 100


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's ``root`` and ``depth`` from ``(node, parent)`` rows.

    Roots have a null parent, and every non-null parent must exist as a node. Nodes whose ancestor
    chain enters a cycle are dropped. Any other columns of ``links`` are preserved.

    Uses pointer jumping: each node replaces its ancestor pointer with that ancestor's own pointer,
    so the iteration count is logarithmic in the depth. Each iteration rewrites only unresolved
    nodes. The join is salted because many nodes may share an ancestor.
    """
    initial = links.withColumns(
        {
            "root": F.coalesce("parent", "node"),
            "depth": F.col("parent").isNotNull().cast("bigint"),
            "_rooted": F.col("parent").isNull(),
        }
    ).drop("parent")
    updates = {
        "root": F.col("_above.root"),
        "depth": F.col("depth") + F.col("_above.depth"),
        "_rooted": F.col("_above._rooted"),
    }
    resolved = initial.filter("_rooted")
    pending = initial.filter("NOT _rooted")
    while True:
        ancestors = resolved.unionByName(pending).selectExpr(
            "node AS root", "struct(root, depth, _rooted) AS _above"
        )
        updated = salted_lookup(
            pending, ancestors, "root", spread_by="node"
        ).withColumns(updates)
        state, metrics = materialize_measured(
            updated.drop("_above"),
            found=F.count_if("_rooted"),
            left=F.count_if(~F.col("_rooted")),
        )
        resolved = resolved.unionByName(state.filter("_rooted"))
        pending = state.filter("NOT _rooted")
        # Depths are contiguous, so if no node was resolved, all remaining nodes lead into cycles.
        if not metrics["found"] or not metrics["left"]:
            return resolved.drop("_rooted")


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component`` and the component ``size``.

    ``edges`` are undirected ``(a, b)`` node pairs. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node is relabelled to its neighbour with the smallest hash, which removes
    a roughly constant fraction of the nodes per iteration regardless of the graph's diameter.

    Each task goes beyond direct neighbours by finding local components in chunks of ``chunk_size``
    edges. Partitions are coalesced to that size, which avoids a long tail of small iterations.
    """
    label_maps = []
    label_schema = nodes.selectExpr(
        "node", "node AS name", "bigint(NULL) AS priority"
    ).schema
    for step in count():
        canonical = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_measured(canonical.distinct(), edges=F.count("*"))
        if not metrics["edges"]:
            break
        labels = materialize(
            edges.selectExpr(
                "a", "b", *[f"xxhash64({end}, {step}) AS hash_{end}" for end in "ab"]
            )
            .coalesce(math.ceil(metrics["edges"] / chunk_size))
            .mapInArrow(
                _make_local_component_labeller(chunk_size), label_schema.toNullable()
            )
            .groupBy("node")
            .agg(F.min_by("name", "priority").alias("name"))
        )
        label_maps.append(labels)
        for end in "ab":
            relabelled = edges.join(labels.withColumnRenamed("node", end), end)
            edges = relabelled.drop(end).withColumnRenamed("name", end)

    def compose_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
        final_labels = later.selectExpr("node AS name", "name AS final")
        joined = earlier.join(final_labels, "name", "left")
        return joined.select("node", F.coalesce("final", "name").alias("name"))

    # Compose from the last (smallest) mapping so the full node set is joined only at the end.
    identity_map = nodes.selectExpr("node", "node AS name")
    labelled = materialize(
        reduce(compose_labels, reversed([identity_map, *label_maps]))
    )
    components = labelled.groupBy("name").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labelled, components, "name").drop("name")


def _make_local_component_labeller(chunk_size: int) -> Callable:
    """Build a ``mapInArrow`` function that labels each local component by its lowest-hash node."""

    def label_chunk(edges: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            edges["a"].chunks + edges["b"].chunks
        ).dictionary_encode()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[endpoints.indices.to_numpy()] = np.concatenate(
            [edges["hash_a"], edges["hash_b"]]
        )
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[endpoints.indices.to_numpy()], 2)
        roots = np.arange(len(hashes))
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        nodes = endpoints.dictionary.take(hash_order)
        labels = {
            "node": nodes,
            "name": nodes.take(roots),
            "priority": hashes[hash_order][roots],
        }
        return pa.table(labels).to_batches()

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                buffer.append(batch.slice(offset, chunk_size))
                if sum(map(len, buffer)) >= chunk_size:
                    yield from label_chunk(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield from label_chunk(pa.Table.from_batches(buffer))

    return label_partition


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank as ``rank``, scaled to a mean of 1.

    ``edges`` are ``(source, target, weight)`` rows. Dangling nodes teleport uniformly to all
    nodes. Iteration stops when the largest relative change in rank is at most ``tolerance``.

    Power iteration needs about a hundred steps to converge on rank sinks, such as two authors who
    reply only to each other. Anderson acceleration (Anderson, 1965) instead starts each step from
    the combination of recent iterates that minimizes the residual norm. The inner products it
    needs are collected as metrics while each step is materialized.
    """
    # Split the edges of high-degree nodes into tiles and replicate the node's rank to each tile.
    num_tiles = F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    outgoing = edges.groupBy("source").agg(F.sum("weight").alias("total"), num_tiles)
    transitions = materialize(
        salted_lookup(edges, outgoing, "source", spread_by="target").select(
            "source",
            F.pmod(F.xxhash64("target"), "tiles").alias("tile"),
            "target",
            (F.col("weight") / F.col("total") * damping).alias("share"),
        )
    )
    start = (
        nodes.selectExpr(
            "node AS source", "1D AS rank", "array() AS ranks", "array() AS moves"
        )
        .join(outgoing.hint("merge"), "source", "left")
        .withColumn("leak", F.when(F.isnull("total"), 1.0).otherwise(1 - damping))
    )
    (teleport,) = start.selectExpr("coalesce(avg(leak), 0)").first()
    metric_exprs = {
        "change": F.expr("coalesce(max(abs(try_divide(moves[0], ranks[0]))), 0)"),
        "jumping": F.expr("avg(ranks[0] * leak)"),
        "products": F.array(
            *[F.expr(f"sum(moves[0] * get(moves, {n}))") for n in range(_HISTORY_SIZE)]
        ),
    }
    gram_matrix = np.zeros((_HISTORY_SIZE, _HISTORY_SIZE))
    teleports = []
    previous_state = None
    for step in count():
        state, metrics = materialize_measured(
            _page_rank_step(start, transitions, teleport), **metric_exprs
        )
        if previous_state is not None:
            drop_materialized(previous_state)
        previous_state = state
        if metrics["change"] <= tolerance:
            return state.selectExpr("source AS node", "ranks[0] AS rank")
        # Acceleration may not converge, so fall back to power iteration after the step limit.
        teleports = [metrics["jumping"], *teleports][
            : _HISTORY_SIZE if step < _MAX_ACCELERATED_STEPS else 1
        ]
        depth = len(teleports)
        gram_matrix = np.roll(gram_matrix, 1, axis=(0, 1))
        gram_matrix[0, :depth] = gram_matrix[:depth, 0] = metrics["products"][:depth]
        weights = _min_norm_weights(gram_matrix[:depth, :depth])
        rank_sql = " + ".join(
            f"ranks[{n}] * {float(weight)!r}D" for n, weight in enumerate(weights)
        )
        start = state.selectExpr("*", f"{rank_sql} AS rank")
        teleport = float(weights @ teleports)


def _page_rank_step(
    start: DataFrame, transitions: DataFrame, jumping: float
) -> DataFrame:
    """Iterate once from ``rank``, prepending the result to ``ranks`` and its residual to ``moves``.

    Both joins are sort-merge joins: a broadcast would collect all ranks on the driver every step.
    """
    tiled_ranks = start.selectExpr(
        "source", "explode(sequence(0L, tiles - 1)) AS tile", "rank"
    )
    contributions = (
        transitions.join(tiled_ranks.hint("merge"), ["source", "tile"])
        .groupBy("target")
        .agg(F.expr("sum(share * rank) AS received"))
        .withColumnRenamed("target", "source")
    )
    new_rank_sql = f"coalesce(received, 0) + {jumping!r}D"
    return start.join(contributions.hint("merge"), "source", "left").selectExpr(
        "source",
        "leak",
        "tiles",
        f"slice(array({new_rank_sql}) || ranks, 1, {_HISTORY_SIZE}) AS ranks",
        f"slice(array({new_rank_sql} - rank) || moves, 1, {_HISTORY_SIZE}) AS moves",
    )


def _min_norm_weights(products: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return weights summing to 1 that minimize the combined vector's norm."""
    scale = np.diag(products) ** -0.5
    cosines = products * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = np.linalg.solve(cosines, scale) * scale
    return weights / weights.sum()
