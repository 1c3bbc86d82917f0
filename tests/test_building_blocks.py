"""Test generic operators against brute force on random data with key skew and edge cases."""

import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from civitide.operators import graph, joins, ordered
from civitide.operators.profiling import profile_tables
from tests.samples import at
from tests.support import assert_same_rows, frame, records, to_sorted_tuples


@pytest.mark.parametrize("block_width", [1, 16, 1000])
def test_scan_is_independent_of_block_width(spark, block_width):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        {"key": rng.choice(keys), "place": n, "value": rng.choice([None, None, n % 7])}
        for n in range(-100, 200)
    ]
    expected = []
    for row in rows:
        group = [other for other in rows if other["key"] == row["key"]]
        index = group.index(row)
        preceding = [
            other["value"] for other in group[:index] if other["value"] is not None
        ]
        following = [
            other["value"] for other in group[index + 1 :] if other["value"] is not None
        ]
        extrema = {
            "low": min(preceding, default=None),
            "high": max(preceding, default=None),
        }
        nearest = {
            "back": preceding[-1] if preceding else None,
            "ahead": following[0] if following else None,
        }
        totals = {
            "total": sum(preceding),
            "done": index,
            "left": len(group) - index - 1,
        }
        expected.append(row | extrema | nearest | totals)

    result_df = ordered.scan(
        frame(spark, "key string, place int, value int", rows).repartition(5),
        ["key"],
        ["place"],
        F.floor(F.col("place") / block_width),
        low=ordered.min_before("value"),
        high=ordered.max_before("value"),
        back=ordered.last_non_null_before("value"),
        ahead=ordered.following("value"),
        total=ordered.sum_before("value"),
        done=ordered.count_before(),
        left=ordered.count_after(),
    )
    assert_same_rows(result_df, expected)


def test_ordered_list_concatenates_blocks_in_order(spark):
    df = spark.range(-20, 30).selectExpr("id % 2 = 0 AS even", "id").repartition(4)
    result_df = ordered.collect_ordered_list(
        df, ["even"], ["id"], F.shiftright("id", 3), items=-F.col("id")
    )
    assert to_sorted_tuples(result_df) == [
        (False, list(range(19, -30, -2))),
        (True, list(range(20, -30, -2))),
    ]


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df = spark.range(60).selectExpr("IF(id < 40, 0, id) AS key", "id AS a")
    right_df = spark.range(90).selectExpr(
        "IF(id < 50, 0, nullif(id, 55)) AS key", "id AS b"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=4)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    key_partitions = to_sorted_tuples(joined_df, "key", "spark_partition_id()")
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 100).selectExpr("int(id) AS id")
    filtered_df = joins.bloom_prefilter(df, keys_df, words=512)
    assert (
        set(to_sorted_tuples(keys_df)) <= set(to_sorted_tuples(filtered_df))
        and filtered_df.count() < 2000
    )


def test_as_of_join(spark):
    rng = random.Random(2)
    history = {(rng.choice("aab"), at(rng.randrange(-900, 900) / 2)) for _ in range(40)}
    history = [
        (key, since, number) for number, (key, since) in enumerate(sorted(history))
    ]
    rows = [
        (rng.choice(["a", "b", "c", None]), at(tick / 2)) for tick in range(-1000, 1100)
    ]
    expected = []
    for key, time in rows:
        cutoff = time - timedelta(seconds=25)
        matches = [
            entry for entry in history if entry[0] == key and cutoff <= entry[1] <= time
        ]
        expected.append(
            {"key": key, "time": time, "number": matches[-1][2] if matches else None}
        )
    result_df = joins.as_of_join(
        frame(spark, "key string, time timestamp", rows),
        frame(spark, "key string, since timestamp, number int", history),
        ["key"],
        "time",
        "since",
        tolerance_seconds=25,
    )
    assert_same_rows(result_df.drop("since"), expected)


def generate_random_points(seed: int, count: int) -> list[tuple]:
    """Generate points near a city, a hotspot, the date line and a pole, plus a null latitude."""
    rng = random.Random(seed)
    areas = [
        (43.7, -79.4, 0.01, 0.01),
        (43.7, -79.4, 1e-5, 1e-5),
        (0, 180, 0.004, 0.004),
    ]
    areas += [(89.997, 0, 0.003, 180), (10, 10, 0, 0)]
    points = [("nowhere", None, 1.0)]
    for point_id in range(count):
        lat, lon, lat_delta, lon_delta = rng.choice(areas)
        lon = (lon + rng.uniform(-lon_delta, lon_delta) + 180) % 360 - 180
        points.append((str(point_id), lat + rng.uniform(-lat_delta, lat_delta), lon))
    return points


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    star = [(node, 150) for node in range(300, 400)]
    cycles = [(500, 500), (501, 502), (502, 503), (503, 501), (504, 503)]
    result_df = graph.find_roots(
        frame(spark, "node int, parent int", chain + star + cycles)
    )
    expected = [(node, 0, node if node < 300 else 151) for node in range(400)]
    assert to_sorted_tuples(result_df, "node", "root", "depth") == expected


@pytest.mark.parametrize("edges_at_once", [7, 1_000_000])
def test_connected_components(spark, edges_at_once):
    rng = random.Random(6)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(60, node) for node in range(60, 90)]]
    edges += [(rng.randrange(90, 200), rng.randrange(90, 200)) for _ in range(60)]
    components = {str(node): {str(node)} for node in range(200)}
    for a, b in edges:
        merged = components[str(a)] | components[str(b)]
        components |= dict.fromkeys(merged, merged)
    result_df = graph.connected_components(
        frame(spark, "node string", [(node,) for node in components]),
        frame(spark, "a string, b string", [(str(a), str(b)) for a, b in edges]),
        edges_at_once,
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_page_rank_is_exact_with_dangling_nodes_and_rank_sink(spark):
    rng, num_nodes = random.Random(7), 30
    weights = defaultdict(int)
    for _ in range(300):
        weights[
            rng.randrange(5, num_nodes - 1),
            rng.choice([0, rng.randrange(num_nodes - 1)]),
        ] += 1
    weights |= {(1, 2): 1, (2, 1): 1}
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        transition_matrix[source, target] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T, np.full(num_nodes, 0.15)
    )

    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = frame(spark, "source long, target long, weight int", weighted_edges)
    result_df = graph.page_rank(spark.range(num_nodes).toDF("node"), edges_df)
    assert [rank for _, rank in to_sorted_tuples(result_df)] == pytest.approx(
        expected, rel=1e-7
    )


def test_profile_counts_distinct_values_not_string_representations(spark):
    rows = [(0.0, at(0)), (-0.0, at(1e-6)), (None, None)]
    df = frame(spark, "`a.b` double, time timestamp", rows)
    actual = records(
        profile_tables({"some": df, "none": df.select("time").filter("false")})
    )
    assert {tuple(row.values()) for row in actual} == {
        ("some", "a.b", 3, 1, 1),
        ("some", "time", 3, 1, 2),
        ("none", "time", 0, 0, 0),
    }
