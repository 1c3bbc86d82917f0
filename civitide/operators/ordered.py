"""Running values along ordered groups, without putting a whole group in one task.

A window partitioned by author, trip or vehicle sorts each of them in a single task, however many
rows it has. :func:`scan` cuts every group into blocks along its order instead:

1. each block is reduced to one summary row, with map-side aggregation;
2. a window over a group's summaries works out what enters each block from either side;
3. that is placed as an extra row at the block's edge, and a window runs inside each block.

So the rows are shuffled once, by group and block, and a whole group is seen only as summaries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitide.functions import ColumnOrName, column
from civitide.operators.fence import fence

_AGGREGATE_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


class RunningAggregate(NamedTuple):
    """A fold of ``value`` over the rows strictly before, or strictly after, each row."""

    value: ColumnOrName
    fold: str
    after: bool = False


def last_non_null_before(value: ColumnOrName) -> RunningAggregate:
    """The nearest non-null value on an earlier row."""
    return RunningAggregate(value, "nearest")


def following(value: ColumnOrName) -> RunningAggregate:
    """The nearest non-null value on a later row."""
    return RunningAggregate(value, "nearest", after=True)


def min_before(value: ColumnOrName) -> RunningAggregate:
    """The smallest value on the earlier rows."""
    return RunningAggregate(value, "min")


def max_before(value: ColumnOrName) -> RunningAggregate:
    """The greatest value on the earlier rows."""
    return RunningAggregate(value, "max")


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """The sum over the earlier rows, 0 if there are none."""
    return RunningAggregate(value, "sum")


def count_before() -> RunningAggregate:
    """The number of earlier rows: a position counted from 0."""
    return RunningAggregate(F.lit(1), "sum")


def count_after() -> RunningAggregate:
    """The number of later rows."""
    return RunningAggregate(F.lit(1), "sum", after=True)


def quantile_block(rows: DataFrame, number: str) -> Column:
    """A block for :func:`scan` along any numbers, however sparse or bunched: 4,096 of like size.

    The numbers are cut at 64 quantiles, and evenly between each two of these.
    """
    shares = [index / 64 for index in range(65)]
    (found,) = rows.select(
        F.percentile_approx(F.col(number).cast("double"), shares, 1000)
    ).first()
    cuts = F.lit(sorted(set(found or [0.0])))
    below = F.size(F.filter(cuts, lambda cut: cut <= F.col(number)))
    within = F.width_bucket(number, F.get(cuts, below - 1), F.get(cuts, below), 64)
    return below * 65 + F.coalesce(within, F.lit(0))


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **outputs: RunningAggregate,
) -> DataFrame:
    """Add one column per entry of ``outputs``, computed along ``order`` within ``keys``.

    ``order`` is ascending with nulls first. ``block`` must never decrease along it, as the hour
    of a time does not; it decides how the work is split and has no effect on the result.
    ``rows`` is read twice, so materialize it first if it is costly.
    """
    marked = rows.withColumns(
        {"_block": block, "_edge": F.lit(0)}
        | {f"_{name}": column(running.value) for name, running in outputs.items()}
    )
    summaries = marked.groupBy(*keys, "_block").agg(
        *[
            _aggregate_block(f"_{name}", running, order)
            for name, running in outputs.items()
        ]
    )
    entering = summaries.withColumns(
        {
            f"_{name}": _aggregate_over_window(f"_{name}", each, keys, ["_block"])
            for name, each in outputs.items()
        }
    )
    # A row sees both edge rows of its block, but in each direction only the one on that side.
    sides = sorted({1 if running.after else -1 for running in outputs.values()})
    edges = entering.withColumn("_edge", F.explode(F.lit(sides))).transform(
        fence, *keys
    )

    within = ([*keys, "_block"], ["_edge", *order])
    return (
        marked.unionByName(edges, allowMissingColumns=True)
        .withColumns(
            {
                name: _aggregate_over_window(f"_{name}", each, *within)
                for name, each in outputs.items()
            }
        )
        .filter("_edge = 0")
        .drop("_block", "_edge", *[f"_{name}" for name in outputs])
    )


def collect_ordered_list(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **item: Column,
) -> DataFrame:
    """One row per group with a list of its items in order, named by the keyword argument.

    Blocks are gathered and sorted in parallel and then only concatenated. The finished list is
    still a single value, so this is for results that have to be lists; stored tables and
    intermediate steps keep one row per item.
    """
    ((name, value),) = item.items()

    def in_order(*fields: ColumnOrName) -> Column:
        return F.sort_array(F.collect_list(F.struct(*fields)))[name]

    blocks = rows.groupBy(*keys, block.alias("_block")).agg(
        in_order(*order, value.alias(name)).alias(name)
    )
    return blocks.groupBy(*keys).agg(F.flatten(in_order("_block", name)).alias(name))


def _aggregate_block(
    name: str, running: RunningAggregate, order: Sequence[str]
) -> Column:
    """What one block hands on to the next in the direction of ``running``."""
    if running.fold in _AGGREGATE_FUNCTIONS:
        return _AGGREGATE_FUNCTIONS[running.fold](name).alias(name)
    place = F.when(F.col(name).isNotNull(), F.struct(*order))
    return (F.min_by if running.after else F.max_by)(name, place).alias(name)


def _aggregate_over_window(
    value: ColumnOrName,
    running: RunningAggregate,
    keys: Sequence[str],
    order: Sequence[str],
) -> Column:
    # Looking ahead is looking back in reverse order: a frame that ends at the last row would be
    # evaluated afresh for every row.
    ordering = [F.desc(term) if running.after else F.asc(term) for term in order]
    frame = (
        Window.partitionBy(*keys)
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if running.fold not in _AGGREGATE_FUNCTIONS:
        return F.last(value, ignorenulls=True).over(frame)
    folded = _AGGREGATE_FUNCTIONS[running.fold](value).over(frame)
    return F.coalesce(folded, F.lit(0)) if running.fold == "sum" else folded
