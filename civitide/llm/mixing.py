"""Mix sources to target weights by upsampling or downsampling their documents.

Implemented entirely in Spark SQL. Document sizes are summed per source with map-side aggregation,
then documents are joined to their source's sampling rate. If the rates table is too large to
broadcast, it is joined on salted keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.llm.frames import quoted_col, steps, text_or_empty, unwrap_rows, wrap
from civitide.operators.joins import salted_group_totals, salt
from civitide.operators.ordered import count_before, scan, sum_before
from civitide.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def explicit_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightFn:
    """Assign weights by source name. Unlisted and null sources get ``default_weight``."""
    names = F.lit(list(weights))
    values = F.lit([float(value) for value in weights.values()])
    explicit_weight = F.try_element_at(
        F.map_from_arrays(names.cast("array<string>"), values), "source"
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(explicit_weight, F.lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("unnamed", F.isnull("source"))
        block_key = F.struct("unnamed", F.substring("source", 1, 8))
        ranked_df = scan(
            flagged_df, [], ["unnamed", "source"], block_key, place=count_before()
        )
        weight = F.lit([float(value) for value in weights])[
            F.col("place") % len(weights)
        ]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFn,
    fraction: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
    trials: int = 32,
    size: Column | None = None,
    keep_unused: bool = False,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents so that source sizes match their target weights.

    The budget is ``fraction`` of the total corpus ``size`` (words by default), allocated to sources
    by weight. Each target is capped at ``max_rate`` times the source's size, and the excess is
    redistributed by weight. A source's ``rate`` is its target divided by its size. Each document
    gets ``floor(rate)`` copies, plus one more with probability ``rate % 1``. The extra copy is
    sampled by a seeded hash of the document id, so reruns and task retries are deterministic.

    A few long documents can push a small source far from its target, so ``trials`` seeds are
    derived from ``seed`` and each source uses the one with the smallest error. This biases the
    sampling probability of documents that dominate their source; a single trial is unbiased.

    Input columns are preserved. Adds ``size``, ``source_size``, ``target``, ``rate``, ``copies``
    and ``copy`` (1-based), overwriting any columns with those names. With ``keep_unused``, each
    unsampled document appears once with a null ``copy``.

    Null is treated as its own source. Null or empty text has size 0, and a source of size 0 has
    rate 0. Duplicate rows are all counted; rows with equal or null ids share one random draw.
    Empty input gives empty output.
    """
    if trials < 1:
        raise ValueError("There must be at least one trial.")
    wrapped_df = wrap(
        docs,
        id=quoted_col(id_column),
        origin=F.array(quoted_col(source_column).cast("string")),
        size=(
            word_count() if size is None else F.coalesce(size.cast("bigint"), F.lit(0))
        ),
    ).select("*", salt("id"))
    with steps(docs.sparkSession) as persist:
        doc_sizes = persist(wrapped_df.drop("row"))
        salted_totals = persist(
            salted_group_totals(doc_sizes, "origin", source_size=F.sum("size"))
        )
        sources = salted_totals.selectExpr(
            "origin", "origin[0] AS source", "source_size"
        ).distinct()
        targets = compute_source_targets(
            persist(weight_fn(sources)), fraction, max_rate
        )
        rates = persist(
            salted_totals.join(targets.select("origin", "target", "rate"), "origin")
        )
        best_trials = _select_best_trials(
            doc_sizes.join(rates, ["origin", "salt"]), seed, trials
        )
        rates = materialize(rates.join(best_trials, "origin"))

    explode = F.explode_outer if keep_unused else F.explode
    mixed_df = (
        wrapped_df.join(rates, ["origin", "salt"])
        .withColumn("copies", _sample_copy_count(seed, F.col("trial")))
        .withColumn(
            "copy", explode(F.expr("IF(copies > 0, sequence(1, copies), NULL)"))
        )
    )
    added_cols = ("size", "source_size", "target", "rate", "copies", "copy")
    return unwrap_rows(mixed_df, **{name: F.col(name) for name in added_cols})


def _sample_copy_count(seed: int, trial: Column) -> Column:
    """Return the integer part of ``rate`` plus a Bernoulli sample for its fractional part."""
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), trial, "id"), 11) / 2.0**53
    )
    return F.floor("rate").cast("int") + (uniform_draw < F.col("rate") % 1).cast("int")


def _select_best_trials(
    docs_with_rates: DataFrame, seed: int, trials: int
) -> DataFrame:
    """Select the first ``trial`` per ``origin`` whose sampled size is closest to ``target``."""

    def evaluate_trial(trial: Column) -> Column:
        sampled_size = F.sum(F.col("size") * _sample_copy_count(seed, trial))
        return F.struct(
            F.abs(sampled_size - F.col("target")).alias("miss"), trial.alias("trial")
        )

    best_result = F.array_min(
        F.array(*[evaluate_trial(F.lit(trial)) for trial in range(trials)])
    )
    return (
        docs_with_rates.groupBy("origin", "target")
        .agg(best_result["trial"].alias("trial"))
        .drop("target")
    )


def compute_source_targets(
    sources: DataFrame, fraction: float, max_rate: float
) -> DataFrame:
    """Add ``target`` and ``rate``, given one row per source with ``source_size`` and ``weight``.

    Uses water-filling: redistributing the excess until no target exceeds its cap converges to
    ``min(cap, level * weight)`` for one shared level. Sources saturate in ``cap / weight`` order,
    so the level is the maximum, over all capped prefixes of that order, of the remaining budget
    divided by the remaining weight.
    """
    cap = F.col("source_size") * float(max_rate)
    weighted_df = sources.filter("weight > 0").withColumn(
        "full_at", cap / F.col("weight")
    )
    running_totals = scan(
        weighted_df,
        [],
        ["full_at", "source"],
        F.floor(F.log1p("full_at") * 64),
        capped=sum_before(cap),
        later_weight=sum_before("weight")._replace(after=True),
    )
    (total_size,) = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()
    candidate_level = (fraction * total_size - F.col("capped")) / (
        F.col("weight") + F.col("later_weight")
    )
    (level,) = running_totals.agg(
        F.coalesce(F.max(candidate_level), F.lit(0.0))
    ).first()

    target = F.least(cap, level * F.greatest("weight", F.lit(0.0)))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": F.least(rate, F.lit(float(max_rate)))}
    )
