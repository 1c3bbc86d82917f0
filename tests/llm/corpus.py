"""Helpers for building small synthetic test corpora from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = [
    "row",
    "id",
    "salt",
    "node",
    "size",
    "doc",
    "version",
    "data",
    "copy",
    "a.b",
]


def words(
    rng: random.Random, count: int, syllables: str = "ka lo mi nu pe ré si tö vu"
) -> list:
    """Generate ``count`` random words of two to four syllables each."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, **options) -> str:
    return " ".join(words(rng, count, **options))


def split_words(text: str | None) -> list[str]:
    """Tokenize text into lowercase words with a regular expression."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_COLUMNS])


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(frame(spark, schema, rows)).repartition(3)
