"""Language identification from text and contextual metadata.

The posterior of a language is the product of

* the likelihood of the text, from a naive Bayes model of byte trigrams;
* the likelihoods of three hints: the language declared in the HTML, the URL's country-code TLD,
  and a language code in the URL path. The accuracy of each hint is estimated from the data;
* a prior from the host's other rows, smoothed towards its domain and, in turn, the whole corpus.

The text likelihood dominates for long texts, while the hints and prior dominate for short ones.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.llm.arrays import to_list_array, slice_batches
from civitide.llm.frames import quoted_col, valid_utf8_text
from civitide.llm.words import get_word_bytes
from civitide.operators.fence import with_fenced
from civitide.operators.joins import salted_group_totals, salt
from civitide.scratch import materialize

_FEATURE_BITS = 17
_FEATURES = 2**_FEATURE_BITS
_SMOOTHING = 0.01
_LANGUAGE_HINTS = ("declared", "suffix", "folder")

# Country-code TLDs, grouped by their dominant language.
COUNTRY_SUFFIXES = {
    "de": "at de",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


class LanguageModel(NamedTuple):
    """Per-language counts of hashed trigrams in the training data."""

    languages: list[str]
    counts: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 5000,
    max_languages: int = 200,
    label_column: str = "lang",
    text_column: str = "text",
    id_column: str = "doc_id",
) -> LanguageModel:
    """Count trigrams in about ``rows_per_language`` rows of each language, sampled by id hash.

    Rows with a null or empty label are ignored. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels.
    """
    df = labelled_df.select(
        F.pmod(F.xxhash64(quoted_col(id_column)), F.lit(2**40)).alias("draw"),
        F.lower(quoted_col(label_column)).alias("label"),
        valid_utf8_text(text_column).alias("text"),
    ).filter("label <> ''")
    label_counts = (
        df.groupBy("label").count().orderBy("label").limit(max_languages + 1).collect()
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"{label_column} has more than {max_languages} different values."
        )
    languages = [row.label for row in label_counts]
    counts = np.zeros((len(languages), _FEATURES), np.float32)
    if languages:
        cutoffs = F.lit(
            [2**40 * rows_per_language / row["count"] for row in label_counts]
        )
        lang_index = (F.array_position(F.lit(languages), F.col("label")) - 1).alias(
            "number"
        )
        is_sampled = F.col("draw") < F.get(cutoffs, lang_index.cast("int"))
        sample_df = df.filter(is_sampled).select(lang_index, "text")
        sparse_counts = sample_df.mapInArrow(
            partial(_count, len(languages)), "cell bigint, n bigint"
        )
        sparse_counts = (
            sparse_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    return LanguageModel(languages, counts)


def extract_declared_language(html: Column) -> Column:
    """Extract the language declared in a page's ``html`` or ``meta`` tag, or null if absent."""
    patterns = [
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
        r"""(?i)<meta\b(?=[^<>]*(?:content-language|og:locale))"""
        r"""[^<>]*\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    ]
    matches = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit("")) for pattern in patterns
    ]
    return F.lower(F.coalesce(*matches))


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    url_column: str | None = None,
    host_column: str | None = None,
    declared_column: str | None = None,
    min_confidence: float = 0.9,
    min_trigram_coverage: float = 0.5,
    prior_strength: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, most likely ``language``, ``confidence`` and ``accepted`` flag.

    The host is parsed from ``url_column``, falling back to ``host_column``. Host and domain priors
    are smoothed towards their parent level with a pseudocount of ``prior_strength`` rows. A row is
    accepted if its confidence is at least ``min_confidence`` and the fraction of its trigrams seen
    in training is at least ``min_trigram_coverage``, which rejects unknown scripts and gibberish.

    Text that is null or has no letters gets a null language and confidence 0, and is not accepted.
    The same applies to every row if the model has no languages. Null or malformed hints are
    ignored, and ties are broken by language name. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input gives empty output.
    """
    if not model.languages:
        default_exprs = [
            "string(NULL) AS language",
            "0D AS confidence",
            "false AS accepted",
        ]
        return rows.select(quoted_col(id_column), *map(F.expr, default_exprs))

    url, host, declared = (
        quoted_col(name).cast("string") if name else F.lit(None).cast("string")
        for name in (url_column, host_column, declared_column)
    )
    features_df = rows.select(
        quoted_col(id_column).alias("id"),
        *_context_columns(url, host, declared, model.languages),
        valid_utf8_text(text_column).alias("text"),
    )
    schema = f"{features_df.drop('text').schema.toDDL()}, text_odds array<double>, familiar double"
    broadcast_counts = rows.sparkSession.sparkContext.broadcast(model.counts)
    scored_df = materialize(
        features_df.mapInArrow(partial(_score_texts, broadcast_counts), schema)
    )
    posterior_df = _add_posterior(scored_df, len(model.languages), prior_strength)

    has_letters = F.col("familiar").isNotNull()
    confidence = F.array_max("posterior")
    language = F.element_at(
        F.lit(model.languages), F.array_position("posterior", confidence).cast("int")
    )
    accepted = (
        has_letters
        & (confidence >= min_confidence)
        & (F.col("familiar") >= min_trigram_coverage)
    )
    return posterior_df.select(
        F.col("id").alias(id_column),
        F.when(has_letters, language).alias("language"),
        F.when(has_letters, confidence).otherwise(0.0).alias("confidence"),
        accepted.alias("accepted"),
    )


def _context_columns(
    url: Column, host: Column, declared: Column, languages: list
) -> list[Column]:
    """Build hashed ``host`` and ``domain`` columns, plus a nullable language index per hint."""
    url_host = F.lower(F.regexp_extract(url, r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    host = F.coalesce(F.nullif(url_host, F.lit("")), host, F.lit(""))
    domain = F.regexp_extract(
        host, r"(?<![^.])[^.]+\.(?:(?:ac|com?|gov|net|org)\.\w\w|[^.]+)$", 0
    )
    tld = F.substring_index(url_host, ".", -1)
    tld_languages = [
        F.when(tld.isin(suffixes.split()), name)
        for name, suffixes in COUNTRY_SUFFIXES.items()
    ]
    hints = {
        "declared": F.regexp_extract(F.lower(declared), r"^\s*([a-z]+)", 1),
        "suffix": F.coalesce(*tld_languages),
        "folder": F.regexp_extract(
            F.lower(url), r"^\w+://[^/?#]*/([a-z]{2})([-_][a-z]{2})?/", 1
        ),
    }
    lang_indices = [
        (F.nullif(F.array_position(F.lit(languages), hints[name]), F.lit(0)) - 1).cast(
            "int"
        )
        for name in _LANGUAGE_HINTS
    ]
    return [
        F.xxhash64(host).alias("host"),
        F.xxhash64(F.coalesce(F.nullif(domain, F.lit("")), host)).alias("domain"),
        *[
            lang_index.alias(name)
            for lang_index, name in zip(lang_indices, _LANGUAGE_HINTS)
        ],
    ]


def _add_posterior(
    scored_df: DataFrame, num_languages: int, prior_strength: float
) -> DataFrame:
    """Add a language ``posterior`` column computed from ``text_odds`` and the context columns."""
    has_letters = F.col("familiar").isNotNull()
    # Each row contributes its text-only posterior to the priors, or zeros if it has no letters.
    vote = F.when(has_letters, F.col("text_odds")).otherwise(
        F.lit([0.0] * num_languages)
    )
    votes_df = scored_df.select("*", salt("id"), vote.alias("vote"))
    vote_sums = F.array(
        *[F.sum(F.col("vote")[lang_index]) for lang_index in range(num_languages)]
    )
    # Estimate each hint's accuracy on high-confidence texts, with a prior of 9 correct out of 10.
    hint_agreement = {
        name: F.when(F.array_max("vote") > 0.99, F.get("vote", name))
        for name in _LANGUAGE_HINTS
    }
    hint_accuracies = [
        ((F.sum(col) + 9) / (F.count(col) + 10)).alias(name)
        for name, col in hint_agreement.items()
    ]
    corpus_stats = votes_df.agg(vote_sums.alias("votes"), *hint_accuracies).first()

    totals = np.array([vote or 0.0 for vote in corpus_stats.votes]) + 1
    prior_df = votes_df.withColumn("posterior", F.lit((totals / totals.sum()).tolist()))
    for level in ("domain", "host"):
        prior_df = prior_df.join(
            salted_group_totals(votes_df, level, votes=vote_sums), [level, "salt"]
        )
        other_votes = F.zip_with(
            "votes",
            "vote",
            lambda total, row_vote: F.greatest(total - row_vote, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            other_votes,
            "posterior",
            lambda count, prior: count + prior_strength * prior,
        )
        prior_df = _normalize_posterior(prior_df, smoothed).drop("votes")

    def apply_likelihoods(prior: Column, lang_index: Column) -> Column:
        def apply_hint(acc: Column, name: str) -> Column:
            p_match = min(max(corpus_stats[name] or 0.9, 1 / num_languages), 0.99)
            p_mismatch = (1 - p_match) / max(num_languages - 1, 1)
            likelihood = F.when(F.col(name) == lang_index, p_match).when(
                F.col(name) != lang_index, p_mismatch
            )
            return acc * F.coalesce(likelihood, F.lit(1.0))

        return reduce(
            apply_hint, _LANGUAGE_HINTS, prior * F.col("text_odds")[lang_index]
        )

    return _normalize_posterior(prior_df, F.transform("posterior", apply_likelihoods))


def _normalize_posterior(rows: DataFrame, weights: Column) -> DataFrame:
    """Set the ``posterior`` column to ``weights`` normalized to sum to 1."""
    rows = with_fenced(rows, {"posterior": weights})
    rows = with_fenced(
        rows, {"total": F.expr("aggregate(posterior, 0D, (a, b) -> a + b)")}
    )
    return with_fenced(
        rows, {"posterior": F.expr("transform(posterior, each -> each / total)")}
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and the trigram count per text."""
    data, offsets, in_word = get_word_bytes(texts)
    is_letter = in_word & (data > ord("9"))
    letters = (data * is_letter).astype(np.uint32)
    hashes = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * 0x9E3779B1
    counts = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    return (hashes >> (32 - _FEATURE_BITS))[is_letter[1:-1]].astype(np.intp), counts


def _count(
    languages: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages * _FEATURES, np.int64)
    for batch in slice_batches(batches, "text"):
        features, lengths = _hash_trigrams(batch["text"])
        np.add.at(
            counts,
            np.repeat(batch["number"].to_numpy() * _FEATURES, lengths) + features,
            1,
        )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})


def _score_texts(
    counts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its normalized likelihoods and trigram coverage (``familiar``)."""
    frequencies = counts.value / np.maximum(counts.value.sum(axis=1, keepdims=True), 1)
    # Divide by 3: each byte appears in three trigrams, which naive Bayes treats as independent.
    log_probs = np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING / _FEATURES) / 3
    lookup_tables = np.vstack([log_probs, counts.value.any(axis=0)]).astype(float)
    for batch in slice_batches(batches, "text"):
        features, lengths = _hash_trigrams(batch["text"])
        sums = np.zeros((len(batch), len(lookup_tables)))
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        for column, table in enumerate(lookup_tables):
            sums[lengths > 0, column] = np.add.reduceat(table.take(features), starts)
        odds = np.exp(sums[:, :-1] - sums[:, :-1].max(axis=1, keepdims=True))
        trigram_coverage = pa.array(
            sums[:, -1] / np.maximum(lengths, 1), mask=lengths == 0
        )
        yield (
            batch.drop_columns("text")
            .append_column(
                "text_odds", to_list_array(odds / odds.sum(axis=1, keepdims=True))
            )
            .append_column("familiar", trigram_coverage)
        )
