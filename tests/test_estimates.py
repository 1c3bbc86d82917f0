"""Tests for results with no SQL equivalent: sketches vs. exact values, models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitide.operators.catalogue.topic_model import suggest_topics
from civitide.operators.social.feed import POSTS
from civitide.operators.social.themes import NO_THEME, discover_themes
from civitide.operators.social.trends import estimate_distinct_authors
from civitide.operators.transit.forecasts import correct_predictions
from civitide.operators.transit.performance import compute_delay_percentiles
from civitide.plans import all_plans
from civitide.sinks.snapshots import SnapshotStore
from tests.samples import CITY, PROVINCE, at, post
from tests.support import assert_same_rows, frame, query, records, to_sorted_tuples

PLANS = all_plans()


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = query(
        data_dir,
        "observed_stop_delays",
        """SELECT route_short_name, hour(timezone('America/Toronto', scheduled_at)) AS local_hour,
            list(delay_seconds ORDER BY delay_seconds) AS delays
        FROM observed_stop_delays GROUP BY local_hour, ROLLUP (route_short_name)""",
    )
    delays_by_group = {
        (row["route_short_name"], row["local_hour"]): row["delays"] for row in groups
    }
    actual = to_sorted_tuples(PLANS["delay_percentiles_approx"](spark, data_dir))
    assert len(actual) == len(delays_by_group)
    for route, hour, arrival_count, *estimates in actual:
        delays = delays_by_group[route, hour]
        assert arrival_count == len(delays)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * arrival_count)
            max_rank = math.ceil((quantile + 0.005) * arrival_count)
            assert estimate in delays[max(min_rank - 1, 0) : max_rank]


def test_sketch_error_bounds_hold_for_large_groups_across_partitions(spark):
    row_count = 200_000
    df = spark.range(row_count, numPartitions=16).withColumn(
        "time", F.timestamp_seconds(F.lit(0))
    )
    arrivals_df = df.selectExpr(
        "'7' AS route_short_name", "time scheduled_at", "id delay_seconds"
    )
    for *_, p50, p90, p99 in to_sorted_tuples(compute_delay_percentiles(arrivals_df)):
        assert np.array([p50, p90, p99]) / row_count == pytest.approx(
            [0.5, 0.9, 0.99], abs=0.005
        )
    posts_df = df.selectExpr(
        "'en' AS lang", "time AS timestamp_ms", "id % 70000 AS user_id"
    )
    (estimates,) = to_sorted_tuples(
        estimate_distinct_authors(posts_df), "daily_authors", "weekly_authors"
    )
    assert estimates == pytest.approx((70_000, 70_000), rel=0.05)


def test_distinct_author_estimates_are_within_five_percent(spark, data_dir):
    posts = query(
        data_dir,
        "post_table_upsert",
        """SELECT lang, timezone('America/Toronto', timestamp_ms)::DATE AS day, user_id
        FROM post_table_upsert""",
    )
    actual = to_sorted_tuples(PLANS["distinct_authors_approx"](spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == Counter(
        (p["lang"], p["day"]) for p in posts
    )
    for lang, day, _, *estimates in actual:
        for days, estimate in zip((1, 7), estimates):
            recent = [
                p
                for p in posts
                if p["lang"] == lang and 0 <= (day - p["day"]).days < days
            ]
            assert estimate == pytest.approx(
                len({p["user_id"] for p in recent}), rel=0.05, abs=2
            )


def test_influence_matches_exact_page_rank(spark, tiny_dir):
    posts = query(tiny_dir, "post_table_upsert", "FROM post_table_upsert")
    authors = sorted({row["user_id"] for row in posts})
    author_index_by_post = {row["id"]: authors.index(row["user_id"]) for row in posts}
    adjacency = np.zeros((len(authors), len(authors)))
    for row in posts:
        for target in (row["retweet_of_id"], row["in_reply_to_id"]):
            if target in author_index_by_post:
                adjacency[
                    author_index_by_post[row["id"]], author_index_by_post[target]
                ] += 1
    np.fill_diagonal(adjacency, 0)
    transitions = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(authors)) - 0.85 * transitions.T, np.full(len(authors), 0.15)
    )

    users, weights, influence = zip(
        *to_sorted_tuples(PLANS["author_influence_rank"](spark, tiny_dir))
    )
    assert list(users) == authors and list(weights) == list(adjacency.sum(axis=0))
    assert influence == pytest.approx(exact, rel=1e-7)


def test_correction_model_beats_feed_baseline_on_held_out_days(
    spark, data_dir, tmp_path
):
    corrected_df = PLANS["arrival_correction_model"](spark, data_dir, store=tmp_path)
    labels = query(
        data_dir,
        "judged_predictions",
        """SELECT message_id, service_date, -error AS actual_shift_seconds
        FROM judged_predictions WHERE service_date >= DATE '2024-01-15'""",
    )
    assert_same_rows(corrected_df.drop("predicted_shift_seconds"), labels)

    actual, predicted = np.array(
        to_sorted_tuples(corrected_df.drop("message_id", "service_date"))
    ).T
    mean_abs_errors = np.abs(actual - predicted).mean(), np.abs(actual).mean()
    assert mean_abs_errors[0] <= 0.7 * mean_abs_errors[1]
    (metrics,) = to_sorted_tuples(SnapshotStore(spark, tmp_path).read("evaluation"))
    assert metrics == pytest.approx((len(actual), *mean_abs_errors))


def test_correction_model_has_no_label_leakage(spark):
    def predict_shifts(test_shift: int, train_size: int) -> list:
        rows = [("old", date(2024, 1, 1), "7", at(0), 600, 10, 60_000)] * train_size
        rows += [("new", date(2024, 1, 2), "unseen", at(0), 900, 10, test_shift)]
        schema = """message_id string, service_date date, route_short_name string,
            predicted_at timestamp, arriving_in_seconds int, horizon_minutes int,
            shift_millis long"""
        corrected_df = correct_predictions(frame(spark, schema, rows), date(2024, 1, 2))
        return to_sorted_tuples(corrected_df, "predicted_shift_seconds")

    assert predict_shifts(-900_000, train_size=300) == [(pytest.approx(90, abs=2),)]
    assert predict_shifts(500_000, train_size=0) == [(0.0,)]


def test_topic_model_beats_majority_baseline_on_held_out_packages(
    spark, data_dir, tmp_path
):
    suggestions_df = PLANS["package_topic_model"](spark, data_dir, store=tmp_path)
    expected_splits = query(
        data_dir,
        "winning_visits",
        """SELECT qualified_name, CASE WHEN site_name ILIKE '%toronto%'
                THEN nullif(lower(trim(split_part(topics, ',', 1), ' ')), '') END AS label,
            if(label IS NULL, 'unlabelled', if(metadata_created >= '2022', 'test', 'train')) AS role
        FROM winning_visits""",
    )
    assert_same_rows(suggestions_df.drop("suggested_topic"), expected_splits)

    rows = records(suggestions_df)
    train_label_counts = Counter(
        sorted(row["label"] for row in rows if row["role"] == "train")
    )
    held_out = [row for row in rows if row["role"] == "test"]
    accuracy = np.mean([row["label"] == row["suggested_topic"] for row in held_out])
    baseline = np.mean(
        [row["label"] == train_label_counts.most_common(1)[0][0] for row in held_out]
    )
    assert {row["suggested_topic"] for row in rows} <= set(train_label_counts)
    assert accuracy >= baseline + 0.15
    (metrics,) = to_sorted_tuples(SnapshotStore(spark, tmp_path).read("evaluation"))
    assert metrics == pytest.approx((len(held_out), accuracy, baseline))


def test_topic_model_is_fitted_on_training_data_only(spark):
    rows = [
        ("a", CITY, "Transit", "2020", "bus routes", None),
        ("b", CITY, "Transit, Money", None, "tram stops", None),
        ("c", CITY, " money", "2021", "tax budget", None),
        ("d", CITY, "Secret", "2022", "budget", None),
        ("e", PROVINCE, "Secret", "2020", None, "filler " * 5000 + "tax"),
        ("f", PROVINCE, None, "2020", None, None),
    ]
    columns = (
        "qualified_name site_name topics metadata_created title notes excerpt".split()
    )
    packages_df = frame(spark, ", ".join(f"{name} string" for name in columns), rows)
    suggestions = dict(
        to_sorted_tuples(
            suggest_topics(packages_df, "2022"), "qualified_name", "suggested_topic"
        )
    )
    assert [suggestions[name] for name in "def"] == ["money", "money", "transit"]


def test_stop_clusters_have_low_within_cluster_variance(spark, data_dir):
    clustered_df = PLANS["stop_service_clusters"](spark, data_dir)
    profiles = query(
        data_dir,
        "timed_calls, newest_trips",
        """SELECT stop_id, len(periods) AS departures,
            [len([p FOR p IN periods IF p = n]) / len(periods) FOR n IN range(8)] AS profile
        FROM (SELECT stop_id, list(departs // 3600 % 24 // 3) AS periods
            FROM timed_calls JOIN newest_trips USING (trip_id)
            WHERE service_id = '1' AND stop_id IS NOT NULL AND departs IS NOT NULL GROUP BY ALL)""",
    )
    assert_same_rows(clustered_df.drop("cluster_id"), profiles)

    labels, points = map(
        np.array, zip(*to_sorted_tuples(clustered_df, "cluster_id", "profile"))
    )
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        sq_distances[range(len(points)), labels].sum()
        <= 0.7 * ((points - points.mean(0)) ** 2).sum()
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.95


def test_discover_themes_recovers_synthetic_themes(spark):
    """Posts are generated from three vocabularies, with filler words and mentions as noise."""
    rng = random.Random(1)
    words_by_theme = {
        "snow": "storm slush plough boots icy frozen drift salt".split(),
        "fare": "card reader refund charged receipt pass token price".split(),
        "lift": "elevator ramp stairs broken wheelchair escalator stroller step".split(),
    }
    posts = [post(0, "wordless", text="@someone 🚋 the")]
    for seq_no in range(1, 600):
        theme = rng.choice(list(words_by_theme))
        words = rng.sample(words_by_theme[theme], 5) + [
            rng.choice(["the", "Route 7", "today"])
        ]
        author = "TTChelps" if seq_no % 10 == 0 else "rider"
        posts.append(
            post(seq_no, f"{theme}-{seq_no}", name=author, text=" ".join(words))
        )

    actual = records(
        discover_themes(POSTS.current(frame(spark, "posts", posts)), most_themes=8)
    )
    assert sorted(row["id"] for row in actual) == sorted(row["id"] for row in posts)
    labels_by_theme_id = defaultdict(set)
    for row in actual:
        if row["id"] != "wordless":
            labels_by_theme_id[row["theme_id"]].add(row["id"][:4])
            assert set(row["theme_words"][:5]) <= set(words_by_theme[row["id"][:4]])
    assert sorted(map(sorted, labels_by_theme_id.values())) == [
        ["fare"],
        ["lift"],
        ["snow"],
    ]
    (no_tokens_row,) = (row for row in actual if row["id"] == "wordless")
    assert (no_tokens_row["theme_id"], no_tokens_row["theme_words"]) == (NO_THEME, [])


def test_discover_themes_keeps_rare_terms_and_ignores_terms_in_every_post(spark):
    texts = ["#transit"] * 3 + ["#transit heron ferry"] * 2
    texts += [f"#transit {words}" for words in ("snow storm", "fare card")] * 800
    posts = [post(seq_no, str(seq_no), text=text) for seq_no, text in enumerate(texts)]
    result_df = discover_themes(
        POSTS.current(frame(spark, "posts", posts)), most_themes=3
    )
    themes = {
        post_id: rest
        for post_id, *rest in to_sorted_tuples(
            result_df, "id", "theme_id", "theme_words"
        )
    }
    assert len(themes) == len(texts)
    assert themes["0"] == [NO_THEME, []]
    assert themes["3"] == [2, ["ferry", "heron"]]
