"""Discover recurring themes in rider posts with unsupervised clustering."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    IDF,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.functions.text import words
from civitide.operators.joins import lookup
from civitide.operators.ranking import top_per_key
from civitide.operators.social.reports import OFFICIAL_ACCOUNTS, content, is_official
from civitide.scratch import materialize, materialize_measured

# URLs, handles, HTML entities and route numbers are stripped because they don't indicate a theme.
_NOISE_PATTERN = r"(?i)https?://\S+|@\w+|&\w+;|\broute \d\w*"
_STOP_WORD_LANGUAGES = ("english", "french")

# Sentinel theme ID for posts with no words in the vocabulary.
NO_THEME = -1

# Clusters whose centroids have at least this cosine similarity are merged into one theme.
_MERGE_SIMILARITY_THRESHOLD = 0.5

_WORDS_PER_THEME = 8


def discover_themes(
    posts: DataFrame,
    most_themes: int = 20,
    accounts: Sequence[str] = OFFICIAL_ACCOUNTS,
    seed: int = 1,
    num_features: int = 2**15,
) -> DataFrame:
    """Assign each post its closest ``theme_id`` and that theme's keywords, ``theme_words``.

    The model is trained on riders' original posts, flagged by ``is_rider_post``, since retweets
    would count the same text many times. Official posts and retweets are still assigned a theme.
    The vocabulary is every word that appears in at least two rider posts but not in all of them.
    Theme 0 is the largest. Posts with no vocabulary words (``recurring_words`` is 0) get
    :data:`NO_THEME`.

    The number of themes is not known in advance, so k-means splits the TF-IDF vectors into
    ``most_themes`` clusters and similar clusters are then merged. Words are hashed into
    ``num_features`` features, which bounds the model size without truncating the vocabulary.
    """
    is_rider_post = ~is_official(accounts) & F.isnull("retweet_of_id")
    tokenized, metrics = materialize_measured(
        posts.select(
            "id", is_rider_post.alias("is_rider_post"), _tokenize_post().alias("words")
        ),
        riders=F.count_if(F.expr("is_rider_post AND size(words) > 0")),
    )
    post_words = tokenized.select(
        "id", "is_rider_post", F.explode("words").alias("word")
    )
    vocabulary = materialize(
        post_words.filter("is_rider_post")
        .groupBy("word")
        .count()
        .filter(F.col("count").between(2, metrics["riders"] - 1))
        .select("word", F.log((metrics["riders"] + 1) / F.col("count")).alias("rarity"))
    )
    documents = materialize(
        lookup(post_words, vocabulary, "word")
        .groupBy("id", "is_rider_post")
        .agg(F.collect_list("word").alias("words"))
    )
    assignments = documents.withColumn("theme_id", F.lit(NO_THEME))
    if not vocabulary.isEmpty():
        assignments = _assign_clusters(documents, most_themes, num_features, seed)
    assignments = materialize(assignments)

    post_themes = lookup(
        assignments,
        _extract_theme_keywords(assignments, vocabulary),
        "theme_id",
        "left",
    )
    post_themes = post_themes.selectExpr(
        "id", "theme_id", "theme_words", "size(words) AS recurring_words"
    )
    return (
        tokenized.drop("words")
        .join(post_themes, "id", "left")
        .fillna({"theme_id": NO_THEME, "recurring_words": 0})
        .withColumn("theme_words", F.coalesce("theme_words", F.array()))
    )


def _tokenize_post() -> Column:
    """Return a post's distinct words of three or more letters, excluding stop words."""
    stop_words = [
        word
        for language in _STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    tokens = words(F.regexp_replace(content(), _NOISE_PATTERN, " "))
    filtered_tokens = F.filter(tokens, lambda word: word.rlike(r"\p{L}{3}"))
    return F.array_except(filtered_tokens, F.split(F.lit(" ".join(stop_words)), " "))


def _assign_clusters(
    documents: DataFrame, num_clusters: int, num_features: int, seed: int
) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features, binary=True
    )
    term_frequencies = hashing_tf.transform(documents)
    idf_model = IDF(inputCol="counts").fit(term_frequencies.filter("is_rider_post"))
    # Smoothing keeps every IDF weight positive, so no post ends up with a zero vector.
    smoothed_idf = Vectors.dense(
        np.log((idf_model.numDocs + 2) / (idf_model.numDocs + 1))
        + idf_model.idf.toArray()
    )
    idf_scaler = ElementwiseProduct(
        scalingVec=smoothed_idf, inputCol="counts", outputCol="weights"
    )
    normalizer = Normalizer(inputCol="weights", outputCol="features")
    vectors = normalizer.transform(idf_scaler.transform(term_frequencies))
    kmeans = KMeans(k=num_clusters, seed=seed, distanceMeasure="cosine")
    model = kmeans.fit(vectors.filter("is_rider_post"))

    sizes = model.summary.clusterSizes
    weighted_centroids = [
        centroid * size for centroid, size in zip(model.clusterCenters(), sizes)
    ]
    themes = _merge_similar_clusters(weighted_centroids, sizes)
    theme_by_cluster = {
        cluster: theme_id
        for theme_id, clusters in enumerate(themes)
        for cluster in clusters
    }
    predicted_theme = F.get(
        F.lit([theme_by_cluster[cluster] for cluster in sorted(theme_by_cluster)]),
        "prediction",
    )
    return model.transform(vectors).select(
        *documents.columns, predicted_theme.alias("theme_id")
    )


def _extract_theme_keywords(assignments: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each theme's top words as ``theme_words``, ranked by TF-IDF over its rider posts."""
    weights = (
        assignments.filter("is_rider_post")
        .select(
            "theme_id",
            F.explode("words").alias("word"),
            F.size("words").alias("length"),
        )
        .groupBy("theme_id", "word")
        .agg(F.sum(1 / F.sqrt("length")).alias("uses"))
        .join(vocabulary, "word")
    )
    order = [F.desc(F.round(F.col("uses") * F.col("rarity"), 6)), "word"]
    ranked_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    top_words = top_per_key(weights, ["theme_id"], order, _WORDS_PER_THEME)
    return top_words.groupBy("theme_id").agg(ranked_words.alias("theme_words"))


def _merge_similar_clusters(
    weighted_centroids: list[np.ndarray], sizes: list[int]
) -> list[list[int]]:
    """Merge the most similar pair of groups until no pair meets the similarity threshold.

    Return the groups of cluster IDs, ordered by descending post count.
    """
    groups = [[cluster] for cluster in range(len(weighted_centroids))]
    while len(groups) > 1:
        sums = np.array(
            [sum(weighted_centroids[cluster] for cluster in group) for group in groups]
        )
        unit_vectors = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-12
        )
        similarities = np.triu(unit_vectors @ unit_vectors.T, k=1)
        i, j = np.unravel_index(similarities.argmax(), similarities.shape)
        if similarities[i, j] < _MERGE_SIMILARITY_THRESHOLD:
            break
        groups[i] += groups.pop(j)
    return sorted(groups, key=lambda group: -sum(sizes[cluster] for cluster in group))
