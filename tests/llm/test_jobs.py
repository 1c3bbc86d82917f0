"""Integration tests that run the jobs and the pipeline on a corpus directory."""

import random
import re
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from civitide.cli import build_parser
from civitide.llm import definitions, jobs
from civitide.scratch import materialize
from civitide.sources.tables import table_path
from tests.llm import test_near_duplicates, test_repeats
from tests.llm.corpus import documents, random_text
from tests.support import assert_same_rows, frame, records, to_sorted_tuples

DOCUMENTS_SCHEMA = jobs.CORPUS_TABLES["documents"]


def read_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(table_path(data_dir, "documents")).sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (jobs.page_archive, "pages", definitions.PAGE_ARCHIVE_SQL),
        (jobs.nearest_vectors, "embeddings", definitions.NEAREST_VECTORS_SQL),
    ],
    ids=["page_archive", "nearest_vectors"],
)
def test_job_matches_reference_sql_with_duplicate_content(
    spark, data_dir, tmp_path, job, table, statement
):
    source_df = jobs.read_corpus(spark, data_dir, table)
    key_column = source_df.columns[0]
    duplicates_df = source_df.filter(f"{key_column} % 3 = 0").withColumn(
        key_column, 100_000 - source_df[key_column]
    )
    source_df.union(duplicates_df).write.parquet(table_path(tmp_path, table))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{table_path(tmp_path, table)}/*.parquet").create_view(table)
        expected = conn.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(job(spark, str(tmp_path)), expected)


def test_every_job_has_cli_subcommand():
    parser = build_parser({job.__name__: job for job in jobs.JOBS})
    assert all(
        parser.parse_args([job.__name__, "corpus"]).job is job for job in jobs.JOBS
    )
    assert parser.parse_args("source_mix corpus --weights 3 1".split()).weights == [
        3.0,
        1.0,
    ]


def test_repeated_passages_match_brute_force(spark, tiny_dir):
    expected = []
    for (doc_id, text), (spans, deduped_bytes) in test_repeats.brute_force(
        read_texts(tiny_dir), 50
    ).items():
        num_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(deduped_bytes),
                len(spans),
                sha256(deduped_bytes).hexdigest(),
            )
        )
    assert to_sorted_tuples(jobs.repeated_passages(spark, tiny_dir)) == expected


def test_near_duplicates_match_brute_force(spark, tiny_dir):
    expected = test_near_duplicates.brute_force(
        [text for _, text in read_texts(tiny_dir)]
    )
    assert to_sorted_tuples(jobs.near_duplicates(spark, tiny_dir)) == expected


def test_source_mix_allocates_full_word_budget(spark, data_dir):
    rows = records(jobs.source_mix(spark, data_dir))
    word_counts = {
        doc_id: len(re.findall(r"[^ \t-\r]+", text))
        for doc_id, text in read_texts(data_dir)
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts and len(
        rows
    ) == len(word_counts)
    allocations = [row["target"] * row["size"] / row["source_size"] for row in rows]
    assert sum(allocations) == pytest.approx(sum(word_counts.values()))
    assert all(
        abs(row["taken"] - allocation) <= row["size"]
        for row, allocation in zip(rows, allocations)
    )


def test_source_mix_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, "a b", None, "rare", None)] * 2 + [(2, "w " * 96, None, "web", None)]
    frame(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        table_path(tmp_path, "documents")
    )
    mixed_df = jobs.source_mix(spark, str(tmp_path)).filter("doc_id = 1")
    assert (
        to_sorted_tuples(mixed_df, "size", "source_size", "target", "taken")
        == [(2, 4, 12.0, 6)] * 2
    )


def test_detected_page_language_matches_url(spark, tiny_dir):
    joined_df = jobs.text_languages(spark, tiny_dir).join(
        jobs.page_texts(spark, tiny_dir), "page_id"
    )
    rows = to_sorted_tuples(
        joined_df, "contains(url, '/' || language || '/')", "accepted", "n_chars > 0"
    )
    assert (
        rows
        == [(True, True, True)] * jobs.read_corpus(spark, tiny_dir, "pages").count()
    )


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(20)]
    passage = random_text(rng, 60)
    item = random_text(rng, 30)
    texts = dict(enumerate(clean_texts))
    texts |= {
        20: None,
        21: "",
        22: "12345 !!!",
        23: clean_texts[0],
        24: clean_texts[1] + " more",
    }
    texts |= {25: f"{random_text(rng, 90)}|{passage}", 26: f"kalo;{passage}"}
    texts |= {
        27: f"{random_text(rng, 50)} {item}",
        28: random_text(rng, 100_000),
        None: random_text(rng, 40),
    }
    sources = [None, "web"]
    rows = [
        (doc_id, text, "xx", sources[len(text or "") % 2], None)
        for doc_id, text in texts.items()
    ]
    benchmark = frame(spark, jobs.CORPUS_TABLES["benchmark"], [(1, item)])
    benchmark.write.parquet(table_path(tmp_path, "benchmark"))

    docs, dropped_ids_by_stage = (
        documents(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(dropped_df)]
        )
        docs = output_df
    assert dropped_ids_by_stage == [[20, 21, 22], [5, 23, 24], [], [27]]
    remaining = {
        doc_id: (text, n_chars)
        for doc_id, text, n_chars in to_sorted_tuples(docs, "doc_id", "text", "n_chars")
    }
    assert remaining.pop(26) == ("kalo;", 5)
    assert all(
        remaining[doc_id] == (texts[doc_id], len(texts[doc_id])) for doc_id in remaining
    )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {copy_index for (copy_index,) in to_sorted_tuples(mixed_df, "copy")} == {
        1,
        2,
        3,
    }


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        frame(spark, jobs.CORPUS_TABLES[name], []).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
