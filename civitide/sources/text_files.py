"""Inspect CSV files to determine their read options."""

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from civitide.files import escape_glob

# Matches a line that ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)


class Layout(NamedTuple):
    """A file's header line, and whether any quoted field contains a line break."""

    header: str
    multi_line: bool


def group_by_layout(spark: SparkSession, path: str) -> dict[Layout, list[str]]:
    """Group the non-empty files under ``path`` by layout.

    Executors scan all splits in parallel without parsing fields. The driver collects only the
    file listing, which Spark keeps in memory for any scan anyway.
    """
    first_line = F.first(
        F.expr("IF(_metadata.file_block_start = 0, value, NULL)"), True
    )
    file_layouts = (
        spark.read.text(path)
        .groupBy(F.col("_metadata.file_path"))
        .agg(
            F.regexp_replace(first_line, "\\A\ufeff", ""),
            F.bool_or(
                F.col("value").contains('"')
                & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
            ),
        )
    )
    paths_by_layout: dict[Layout, list[str]] = {}
    for file, *layout in sorted(file_layouts.collect()):
        paths_by_layout.setdefault(Layout(*layout), []).append(
            escape_glob(unquote(file))
        )
    return paths_by_layout
