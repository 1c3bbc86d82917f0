"""Topic classifier for datasets, trained on the one portal that provides topic labels."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions.text import empty_to_null, words
from civitide.operators.catalogue.tags import TagRules
from civitide.operators.joins import lookup, tiled_join
from civitide.operators.ranking import first_per_key
from civitide.scratch import materialize


def build_labelled_texts(
    packages: DataFrame, test_from: str, portal: str = TagRules().topic_portal
) -> DataFrame:
    """Return each package's tokens (``words``), optional ``label`` and data split (``role``).

    The label is the first topic of a package from ``portal``. Labelled packages created on or
    after ``test_from`` (compared as strings) are held out as ``test``; the rest are ``train``.
    """
    first_topic = empty_to_null(F.lower(F.trim(F.substring_index("topics", ",", 1))))
    label = F.when(F.lower("site_name").contains(portal), first_topic)
    role = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("metadata_created") >= test_from, "test")
        .otherwise("train")
    )
    text = F.concat_ws(" ", "title", "notes", "excerpt")
    return packages.select(
        "qualified_name",
        role.alias("role"),
        label.alias("label"),
        words(text).alias("words"),
    )


class TopicModel(NamedTuple):
    """Nearest-centroid classifier using TF-IDF vectors and cosine similarity.

    Training vectors and centroids are L2-normalized, so neither long documents nor large topics
    dominate. The model is stored as two DataFrames, so neither the vocabulary nor the topics have
    to fit on a single machine.
    """

    weights: DataFrame
    sizes: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> "TopicModel":
        """Fit the model on rows with ``qualified_name``, ``words`` and ``label`` columns."""
        term_freqs = _sublinear_term_frequencies(examples, "label")
        idf = F.log((examples.count() + 1) / F.count("*")).alias("rarity")
        tf_idf = F.col("emphasis") * F.col("rarity")
        document_norm = F.sqrt(
            F.sum(tf_idf * tf_idf).over(Window.partitionBy("qualified_name"))
        )
        centroids = materialize(
            lookup(term_freqs, term_freqs.groupBy("word").agg(idf), "word")
            .withColumn("share", tf_idf / document_norm)
            .groupBy("label", "word", "rarity")
            .agg(F.sum("share").alias("total"))
        )
        norms = centroids.groupBy("label").agg(
            F.expr("sqrt(sum(total * total)) AS length")
        )
        weights = lookup(centroids, norms, "label").selectExpr(
            "word", "label", "rarity * total / length AS weight"
        )
        return cls(materialize(weights), examples.groupBy("label").count())

    def suggest(self, texts: DataFrame) -> DataFrame:
        """Add ``suggested_topic``, using the majority class for texts with no known words.

        Scores are summed as integers so that summation order cannot affect the result. Identical
        texts therefore always get the same topic.
        """
        predictions = (
            tiled_join(
                self.weights, materialize(_sublinear_term_frequencies(texts)), ["word"]
            )
            .groupBy("qualified_name", "label")
            .agg(F.expr("sum(bigint(emphasis * weight * 1e9)) AS score"))
            .transform(first_per_key, ["qualified_name"], [F.desc("score"), "label"])
            .selectExpr("qualified_name", "label AS suggested_topic")
        )
        return texts.join(predictions, "qualified_name", "left").withColumn(
            "suggested_topic",
            F.coalesce("suggested_topic", _majority_label(self.sizes)),
        )


def suggest_topics(packages: DataFrame, test_from: str) -> DataFrame:
    """Fit on the training split and return each package's role, label and suggested topic."""
    texts = materialize(build_labelled_texts(packages, test_from))
    return TopicModel.fit(texts.filter("role = 'train'")).suggest(texts).drop("words")


def evaluate_suggestions(suggestions: DataFrame) -> DataFrame:
    """Return one row comparing the test accuracy with a majority-class baseline."""
    training = suggestions.filter("role = 'train'")
    baseline = _majority_label(training.groupBy("label").count())
    return (
        suggestions.filter("role = 'test'")
        .withColumn("baseline", baseline)
        .selectExpr(
            "count(*) AS packages",
            "avg(int(label <=> suggested_topic)) AS accuracy",
            "avg(int(label <=> baseline)) AS baseline_accuracy",
        )
    )


def _sublinear_term_frequencies(texts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per text and word, with the square root of its count as ``emphasis``."""
    return (
        texts.select("qualified_name", *columns, F.explode("words").alias("word"))
        .groupBy("qualified_name", *columns, "word")
        .agg(F.sqrt(F.count("*")).alias("emphasis"))
    )


def _majority_label(label_counts: DataFrame) -> Column:
    return label_counts.selectExpr("min_by(label, struct(-count, label))").scalar()
