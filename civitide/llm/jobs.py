"""Jobs that run the operators on a corpus directory. Each job takes ``(spark, data_dir)``.

The directory contains one ``<name>.parquet`` for each table in :data:`CORPUS_TABLES`.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide import defaults
from civitide.llm import language, quality, search, warc
from civitide.llm.decontamination import find_contamination
from civitide.llm.extraction import extract_main_text
from civitide.llm.frames import text_or_empty
from civitide.llm.mixing import cyclic_weights, mix_sources
from civitide.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from civitide.llm.repeats import remove_repeats
from civitide.llm.tokens import Vocabulary, count_tokens
from civitide.operators.joins import salted_group_totals, salt
from civitide.scratch import materialize, scratch_path
from civitide.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
}

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def text_languages(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.9
) -> DataFrame:
    """Identify the language of each document and web page.

    The model is trained on the document labels. Documents use their source as the host; pages are
    classified by main text, HTML and URL. Each row has either a ``doc_id`` or a ``page_id``.
    """
    docs, pages = (
        read_corpus(spark, data_dir, name) for name in ("documents", "pages")
    )
    options = {
        "model": language.fit_language_model(docs),
        "min_confidence": min_confidence,
    }
    pages = pages.withColumn(
        "declared", language.extract_declared_language(F.col("html"))
    )
    pages = extract_main_text(pages, keep=["page_id", "url", "declared"])
    page_predictions = language.identify_languages(
        pages,
        url_column="url",
        declared_column="declared",
        id_column="page_id",
        **options
    )
    doc_predictions = language.identify_languages(docs, host_column="source", **options)
    predictions = doc_predictions.unionByName(
        page_predictions, allowMissingColumns=True
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "accepted")


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score each document's quality with a model trained on heuristics instead of labels."""
    docs = read_corpus(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality_model(docs), threshold)


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.5
) -> DataFrame:
    """Find documents that contain benchmark items, with each item's coverage and matching tiles."""
    docs, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, min_coverage=min_coverage)


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return cluster_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Count the words each document contributes to the mix, cycling ``weights`` over the sources.

    Each input row is represented by its last copy, so duplicate rows are reported separately.
    """
    docs = read_corpus(spark, data_dir, "documents")
    mixed_df = mix_sources(docs, cyclic_weights(weights), keep_unused=True)
    return mixed_df.filter("copy IS NULL OR copy = copies").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(copy, 0) * size AS taken",
        "copies",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and hash the remaining bytes."""
    deduped_df = remove_repeats(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), length
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_archive(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    captured_at: datetime = defaults.AS_OF,
) -> DataFrame:
    """Write all pages to a WARC archive in ``store``, read it back and summarize each record."""
    store = store or scratch_path(spark, "archive")
    warc.write_archive(read_corpus(spark, data_dir, "pages"), store, captured_at)
    records = materialize(
        warc.read_archive(spark, store).select(
            "page_id",
            "record_id",
            "record_type",
            F.coalesce("refers_to", "record_id").alias("holder"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            salt("page_id"),
        )
    )
    responses = salted_group_totals(
        records,
        "holder",
        payload_bytes=F.max("payload_bytes"),
        payload_digest=F.max("payload_digest"),
        response=F.min(F.when(F.col("record_type") == "response", F.col("page_id"))),
    )
    resolved_df = records.drop("payload_bytes", "payload_digest").join(
        responses, ["holder", "salt"]
    )
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response")).alias(
        "refers_to"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding id divisible by ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", search.quantize(F.col("embedding")).alias("vector")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Count the tokens in each document, caching the counts in ``store`` for later runs."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = count_tokens(
        docs, Vocabulary.load(tokenizer), store or scratch_path(spark, "counts")
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


JOBS = (
    page_archive,
    page_texts,
    text_languages,
    document_quality,
    near_duplicates,
    repeated_passages,
    benchmark_contamination,
    source_mix,
    token_counts,
    nearest_vectors,
)
