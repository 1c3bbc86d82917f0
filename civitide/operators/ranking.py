"""Top-N selection and deduplication by key.

Spark rewrites a ``row_number`` filter with a small constant as a group limit applied both before
and after the shuffle. A skewed group therefore shuffles only a few rows per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions import ColumnOrName, column


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    position: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1.

    Null keys form their own group. Column names in ``order`` sort ascending with nulls last.
    """
    ordering = [F.asc_nulls_last(col) if isinstance(col, str) else col for col in order]
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*ordering))
    return rows.withColumn(position, row_number).filter(F.col(position) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, keeping all columns."""
    return top_per_key(rows, keys, order, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, treating null as oldest."""
    return first_per_key(rows, keys, [column(col).desc_nulls_last() for col in version])
