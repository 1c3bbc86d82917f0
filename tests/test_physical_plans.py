"""Scalability tests against the physical plans that Spark executes."""

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from civitide.operators import graph
from civitide.operators.joins import lookup
from civitide.operators.ordered import last_non_null_before, quantile_block, scan
from civitide.operators.ranking import latest_per_key
from civitide.operators.sensors.heart_rate import conform_heartbeats
from civitide.plans import all_plans
from civitide.scratch import materialize, materialize_measured
from civitide.sources.tables import read_table
from tests.support import physical_plan, to_sorted_tuples

PLANS = all_plans()

# These settings make a few hundred thousand rows behave like terabytes under the default config.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
ROW_COUNT = 120_000


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame (one key has a third of the rows) in a LARGE_DATA_CONF session."""
    session = spark.newSession()
    for setting in LARGE_DATA_CONF.items():
        session.conf.set(*setting)
    return session.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def measure_max_task_share(df, column: str) -> float:
    """Return the fraction of rows processed by the largest task when computing ``column``.

    The ids are selected as a payload because Spark detects skew by compressed size in bytes.
    """
    rows_per_task = Counter(
        task for task, *_ in to_sorted_tuples(df, "spark_partition_id()", "id", column)
    )
    return max(rows_per_task.values()) / ROW_COUNT


def test_lookup_splits_skewed_key_unlike_plain_join(hot):
    hot.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    counts_df = hot.groupBy("key").count()
    assert measure_max_task_share(hot.join(counts_df, "key"), "count") > 1 / 3
    assert measure_max_task_share(lookup(hot, counts_df, "key"), "count") < 0.05

    total_df = latest_per_key(lookup(hot, counts_df, "key"), ["key"], ["id"]).agg(
        F.sum("count")
    )
    assert total_df.collect()[0][0] == ROW_COUNT
    assert "skew=true" in physical_plan(total_df)


def test_scan_splits_skewed_group_when_input_is_partitioned_by_key(hot):
    partitioned_df = hot.repartition("key")
    scanned_df = scan(
        partitioned_df,
        ["key"],
        ["id"],
        F.shiftright("id", 8),
        earlier=last_non_null_before("id"),
    )
    assert measure_max_task_share(scanned_df, "earlier") < 0.05


def test_post_report_partially_deduplicates_before_shuffle(spark, tiny_dir):
    plan = physical_plan(PLANS["post_report"](spark, tiny_dir))
    assert re.findall(r"row_number\(\), 1, (\w+)", plan) == ["Partial", "Final"]
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_delay_board_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = physical_plan(PLANS["current_arrival_delay"](spark, tiny_dir))
    assert "EqualTo(service_id,1)" in plan
    assert "GreaterThanOrEqual(published_epoch_time," in plan
    assert "shape_dist_traveled" not in plan


def test_latest_extract_filter_is_pushed_down(spark, tiny_dir):
    plan = physical_plan(PLANS["scheduled_headways"](spark, tiny_dir))
    assert "EqualTo(extract_time,ScalarSubquery" in plan


def test_unused_long_text_columns_are_pruned(spark, tiny_dir):
    assert "notes" not in physical_plan(PLANS["package_entities"](spark, tiny_dir))


def test_json_payload_is_parsed_once(spark, tiny_dir):
    plan = physical_plan(PLANS["weather_daily_summary"](spark, tiny_dir))
    assert plan.count("from_json(") == 1


def test_valid_and_quarantined_samples_share_one_json_parse(spark, tiny_dir):
    materialized_plans = []

    def record_and_materialize(df):
        materialized_plans.append(physical_plan(df))
        return materialize(df)

    outputs = conform_heartbeats(
        read_table(spark, tiny_dir, "sensor_messages"), hold=record_and_materialize
    )
    plans = [*materialized_plans, *map(physical_plan, outputs)]
    assert [plan.count("from_json(") for plan in plans] == [1, 0, 0]


@pytest.mark.parametrize("board", ["trip_matched_delay_board", "calendar_delay_board"])
def test_corrected_board_pushes_down_publish_time_filter(spark, tiny_dir, board):
    plan = physical_plan(PLANS[board](spark, tiny_dir))
    assert "GreaterThanOrEqual(published_epoch_time," in plan


def test_quantile_blocks_are_balanced_for_sparse_and_clustered_values(hot):
    numbers_df = hot.selectExpr("IF(id % 2 = 0, id, id * 50000000000000) AS number")
    block_col = quantile_block(numbers_df, "number")
    blocks = to_sorted_tuples(
        numbers_df.groupBy(block_col).agg(
            F.min("number"), F.max("number"), F.count("*")
        )
    )
    assert (
        1000 < len(blocks) <= 65 * 65
        and max(size for *_, size in blocks) < 0.02 * ROW_COUNT
    )
    assert all(previous[2] < current[1] for previous, current in pairwise(blocks))


def test_page_rank_never_broadcasts_ranks(spark, monkeypatch):
    plans = []

    def record_and_materialize(df, **metrics):
        plans.append(physical_plan(df))
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(graph, "materialize_measured", record_and_materialize)
    edges_df = spark.range(3).selectExpr(
        "id AS source", "(id + 1) % 3 AS target", "1 AS weight"
    )
    ranks_df = graph.page_rank(spark.range(3).toDF("node"), edges_df)
    assert to_sorted_tuples(ranks_df) == [(node, pytest.approx(1)) for node in range(3)]
    assert plans and not any("Broadcast" in plan for plan in plans)
