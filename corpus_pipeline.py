"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Every stage except the last preserves the ``docs`` columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.cli import main
from civitide.llm.decontamination import drop_contaminated
from civitide.llm.frames import exclude_ids
from civitide.llm.jobs import SOURCE_WEIGHTS, read_corpus
from civitide.llm.language import fit_language_model, identify_languages
from civitide.llm.mixing import cyclic_weights, mix_sources
from civitide.llm.near_duplicates import drop_near_duplicates
from civitide.llm.repeats import deduplicate_passages
from civitide.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. If no row has a label, the result
    is empty. Rejecting a row drops every row with the same ID.
    """
    predictions = identify_languages(
        docs, fit_language_model(docs), host_column="source"
    )
    return exclude_ids(
        docs, materialize(predictions.filter("NOT accepted").select("doc_id")), "doc_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    Identical rows also count as duplicates. Null text is treated as empty, and null IDs sort last.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``.

    Documents whose resulting text is null, empty or whitespace-only are dropped.
    """
    deduped_df = deduplicate_passages(docs).filter(F.col("text").rlike(r"\S"))
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Flagging a row drops every row with the same ID.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target size and add a 1-based ``copy`` index.

    A null source is treated as its own group. Sources with no words are excluded.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).drop(
        "source_size", "target", "rate"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for a corpus directory, materializing each stage as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
