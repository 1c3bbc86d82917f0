"""Test source mixing against hand-computed targets and check its physical plan."""

import pytest

from civitide.llm.mixing import cyclic_weights, mix_sources, explicit_weights
from tests.llm.corpus import documents
from tests.support import physical_plan, to_sorted_tuples

DOCS_WITH_SOURCE_SCHEMA = "doc_id bigint, text string, source string"


def test_caps_targets_and_redistributes_excess(spark):
    # Sources in code point order are B, a, é, null, with weights 5, 2, 1, 5 and 100 words in total.
    rows = [
        (1, "w " * 2, "B"),
        (2, "w\t" * 7, "a"),
        (3, "w\n" * 41, "é"),
        (4, "w " * 50, None),
    ]
    rows += [(5, None, "a"), (6, "", "a")]
    docs = documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA)
    mixed_df = mix_sources(docs, cyclic_weights([5, 2, 1]), keep_unused=True)
    targets = dict(to_sorted_tuples(mixed_df, "source", "target"))
    assert targets == pytest.approx({"B": 6, "a": 21, "é": 73 / 6, None: 73 * 5 / 6})
    assert to_sorted_tuples(mixed_df.where("doc_id = 1"), "size", "copy") == [
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert set(
        to_sorted_tuples(mixed_df.where("doc_id > 4"), "size", "row", "`a.b`")
    ) == {(0, "mine", "mine")}
    assert not {"Python", "Arrow", "Pandas", "Cartesian"} & set(
        physical_plan(mixed_df).split()
    )


def test_sources_approximate_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + id % 9) AS text",
        "IF(id % 10 = 0, 'rare', 'hot') source",
    )
    weight_fn = explicit_weights({"rare": 1, "hot": 3})
    mixed_df = mix_sources(docs, weight_fn)
    source_stats = (
        mixed_df.groupBy("source", "target", "rate")
        .agg({"size": "sum", "copy": "max"})
        .collect()
    )
    for row in source_stats:
        assert row["sum(size)"] == pytest.approx(row.target, rel=0.02)
        assert row["max(copy)"] == int(row.rate) + 1
    repartitioned_mix_df = mix_sources(docs.repartition(5), weight_fn)
    assert to_sorted_tuples(repartitioned_mix_df, "doc_id", "copy") == to_sorted_tuples(
        mixed_df, "doc_id", "copy"
    )


def test_small_sources_with_long_documents_approximate_targets(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id < 60, 1500, 50 + id % 97)) AS text",
        "id % 20 AS source",
    )

    def max_relative_error(**options) -> float:
        mixed_df = mix_sources(docs, cyclic_weights([5, 2, 1]), **options)
        source_totals = mixed_df.groupBy("source", "target").sum("size").collect()
        return max(abs(actual / target - 1) for _, target, actual in source_totals)

    assert max_relative_error() < 0.1 < 0.3 < max_relative_error(trials=1)


def test_handles_edge_case_rows_and_sources(spark):
    rows = [
        (None, "a b", "kept"),
        (None, "a b", "kept"),
        (1, "w " * 500_000, "unweighted"),
    ]
    rows += [(2, None, "wordless")]
    mixed_df = mix_sources(
        documents(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        explicit_weights({"kept": 1, "wordless": 1}),
    )
    assert to_sorted_tuples(mixed_df, "source", "copy") == [
        ("kept", copy_index) for copy_index in (1, 1, 2, 2, 3, 3)
    ]


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(
        documents(spark, [], DOCS_WITH_SOURCE_SCHEMA), cyclic_weights([1])
    ).isEmpty()
