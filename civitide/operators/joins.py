"""Joins that preserve parallelism when join keys are skewed.

The only broadcast this library forces is the fixed-size bitmap in :func:`bloom_prefilter`.
Spark broadcasts other inputs if they are below the session's threshold and shuffles them otherwise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions.times import time_bucket_index
from civitide.operators.fence import fence

# Target number of rows per key and task in a many-to-many join.
TILE_ROWS = 512

# Number of salt buckets per key, before adaptive query execution (AQE) splits them further.
_NUM_SALTS = 64

# Maximum Bloom filter size in 64-bit words: 16 MB, enough for tens of millions of keys.
_BLOOM_FILTER_WORDS = 2**21

# Number of time buckets spanning the tolerance of an as-of join.
_NUM_BUCKETS = 6


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` that was just aggregated by the join key.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and the next
    operator doesn't rely on the join's output partitioning. An aggregated table is already
    partitioned by its key, so it would not be shuffled. Fencing the key before and after the join
    meets both conditions and adds no cost if the table is broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return fence(rows.join(fence(table, *keys), keys, how), *keys)


def salt(*columns: str) -> Column:
    """Build the ``salt`` for :func:`salted_group_totals` from columns that vary within a group."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS)).cast("int").alias("salt")


def salted_group_totals(rows: DataFrame, key: str, /, **aggs: Column) -> DataFrame:
    """Aggregate by ``key`` and replicate the result for each ``salt`` present in that key's rows.

    Joining the result back on key and salt replaces a window partitioned by key. Hot keys are
    aggregated map-side and joined across many tasks, while rare keys are not replicated.
    """
    salt_bitmask = F.expr("bit_or(shiftleft(1L, salt))").alias("salts")
    lowest_set_bit = "bit_count((salts - 1) & ~salts)"
    salt_values = F.expr(
        f"""IF(salts > 0 AND bit_count(salts) = 1, array({lowest_set_bit}),
               filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1))"""
    )
    grouped = rows.groupBy(key).agg(
        salt_bitmask, *[aggs[name].alias(name) for name in aggs]
    )
    return grouped.select(key, F.explode_outer(salt_values).alias("salt"), *aggs)


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str, spread_by: str
) -> DataFrame:
    """Perform an inner :func:`lookup` salted on ``spread_by``, a column that varies within a key.

    AQE detects skew from compressed byte sizes, so it misses skew in narrow rows. ``rows`` is
    read twice.
    """
    salted = rows.select("*", salt(spread_by))
    return salted.join(
        salted_group_totals(salted, on).join(table, on), [on, "salt"]
    ).drop("salt")


def bloom_prefilter(
    rows: DataFrame, values: DataFrame, words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Drop most rows that have no match in ``values``, without shuffling ``rows``.

    Use this before joining a large table to a key set that may be too big to broadcast. Each key
    sets one bit in a Bloom filter of at most ``words`` rows, regardless of the key count. There
    are no false negatives, but the false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*values.columns)
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(words))
    bit = key_hash.bitwiseAND(63).cast("int")
    bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    cast_values = values.to(rows.select(*values.columns).schema.toNullable())
    bitmap = cast_values.groupBy(word.alias("_word")).agg(bitmask.alias("_marks"))
    might_match = (word == F.col("_word")) & (F.bit_get("_marks", bit) == 1)
    return rows.join(F.broadcast(bitmap), might_match, "left_semi")


def sieve_sql(
    rows: str,
    values: str,
    columns: Sequence[str],
    words: int = _BLOOM_FILTER_WORDS,
    how: str = "SEMI",
) -> str:
    """Build view SQL for :func:`bloom_prefilter` on ``columns`` of queries ``rows`` and ``values``.

    With ``how="ANTI"``, the query returns exactly the rows that the filter would otherwise drop.
    """
    key_hash = f"xxhash64({', '.join(columns)})"
    word = f"pmod(shiftright({key_hash}, 6), {words})"
    bit = f"int({key_hash} & 63)"
    return f"""
        SELECT /*+ BROADCAST(bitmap) */ * FROM ({rows})
        LEFT {how} JOIN (
            SELECT {word} AS _word, bit_or(shiftleft(1L, {bit})) AS _marks
            FROM ({values}) GROUP BY ALL
        ) bitmap ON {word} = _word AND bit_get(_marks, {bit}) = 1
    """


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join on keys that may be skewed on both sides.

    Such keys have small inputs but very large outputs, so AQE doesn't detect the skew. Each key's
    right rows are salted into tiles of about ``tile_rows`` rows, and its left rows are replicated
    to every tile. Keys with few rows get a single tile and are not replicated.
    """
    keys = list(keys)
    tile_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    all_tiles = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_tiles") - 1))
    hashed_tile = F.pmod(F.xxhash64(*right.columns), "_tiles")
    # An explicit partition count stops AQE from coalescing tiles that are small in bytes.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, tile: Column) -> DataFrame:
        tiled = lookup(df, tile_counts, keys).withColumn("_tile", tile).drop("_tiles")
        return tiled.repartition(num_partitions, *keys, "_tile")

    return (
        assign_tiles(left, all_tiles)
        .join(assign_tiles(right, hashed_tile), [*keys, "_tile"])
        .drop("_tile")
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    tolerance_seconds: int,
    how: str = "left",
) -> DataFrame:
    """Join each row to its key's latest ``history`` row that is at most ``tolerance_seconds`` old.

    ``at`` and ``since`` are the timestamp columns of ``rows`` and ``history``, respectively.
    ``history`` must be unique by key and timestamp. Both tolerance bounds are inclusive.

    The join key includes a time bucket, and each history row is replicated to the few buckets where
    it can be the latest. Rows match only within their own bucket, so hot keys are split by time.
    """
    width = max(math.ceil(tolerance_seconds / _NUM_BUCKETS), 1)
    buckets = F.sequence(
        time_bucket_index(since, width), time_bucket_index(since, width) + _NUM_BUCKETS
    )
    valid_until = F.lead(since).over(
        Window.partitionBy(*keys, "_bucket").orderBy(since)
    )
    intervals = (
        history.withColumn("_bucket", F.explode(buckets))
        .withColumn("_until", valid_until)
        .filter(
            F.col("_until").isNull()
            | (time_bucket_index("_until", width) >= F.col("_bucket"))
        )
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    age_micros = F.try_subtract(F.unix_micros(at), F.unix_micros(since))
    conditions = [F.col(key) == F.col(f"_{key}") for key in keys] + [
        time_bucket_index(at, width) == F.col("_bucket"),
        age_micros.between(0, tolerance_seconds * 1_000_000),
        F.col("_until").isNull() | (F.col(at) < F.col("_until")),
    ]
    join_keys = ["_bucket", *[f"_{key}" for key in keys]]
    return rows.join(fence(intervals, *join_keys), conditions, how).drop(
        "_until", *join_keys
    )
