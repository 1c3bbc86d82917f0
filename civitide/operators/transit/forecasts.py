"""Measure the error of early predictions against the final one, and fit a correction model."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import MINUTE, local_hour
from civitide.operators.joins import lookup
from civitide.operators.transit.delays import ARRIVAL_KEY, get_final_predictions
from civitide.scratch import materialize

# Maximum lead time, in minutes, for a final prediction to be treated as ground truth ("settled").
SETTLED_MINUTES = 3

# Lower bounds, in minutes, of the forecast horizon buckets used for evaluation.
HORIZONS = (0, 3, 6, 10, 20, 40)

# Drift model features, in the order their effects are fitted.
_FEATURE_COLUMNS = ("horizon_minutes", "local_hour", "route_short_name")

# Shrinkage strength: an effect estimated from this many samples is weighted by 0.5.
_SHRINKAGE_PRIOR_COUNT = 30


def judged_predictions(matched: DataFrame) -> DataFrame:
    """Label earlier predictions of settled arrivals with the ``shift_millis`` to the final one."""
    matched = materialize(
        matched.select(
            *ARRIVAL_KEY,
            "message_id",
            "route_short_name",
            "predicted_at",
            "published_at",
            "arriving_in_minutes",
            "arriving_in_seconds",
        )
    )
    ground_truth = (
        get_final_predictions(matched)
        .filter(F.col("arriving_in_minutes") <= SETTLED_MINUTES)
        .selectExpr(
            *ARRIVAL_KEY, "predicted_at AS observed_at", "published_at AS settled_at"
        )
    )
    lower_bounds = [
        F.when(F.col("arriving_in_minutes") >= bound, bound) for bound in HORIZONS[1:]
    ]
    return (
        lookup(matched, ground_truth, ARRIVAL_KEY)
        .filter("published_at < settled_at")
        .withColumn(
            "shift_millis", F.unix_millis("observed_at") - F.unix_millis("predicted_at")
        )
        .withColumn("horizon_minutes", F.greatest(F.lit(HORIZONS[0]), *lower_bounds))
        .drop("observed_at", "settled_at")
    )


def prediction_accuracy(labeled: DataFrame) -> DataFrame:
    """Aggregate errors per route and horizon. A negative error means a prediction was too early."""
    abs_error = F.abs("shift_millis")
    return labeled.groupBy("route_short_name", "horizon_minutes").agg(
        F.count("*").alias("predictions"),
        (F.avg(-F.col("shift_millis")) / 1000).alias("mean_error_seconds"),
        (F.avg(abs_error) / 1000).alias("mean_abs_error_seconds"),
        F.avg((abs_error <= MINUTE * 1000).cast("int")).alias("within_minute_share"),
    )


class DriftModel(NamedTuple):
    """Additive model of prediction drift. Drift is proportional to lead time, at a rate equal to
    the sum of one effect per feature: horizon bucket, hour of day and route.

    The effects are DataFrames, fitted by aggregation and applied by joins, so the model scales
    with the network. Feature values not seen in training have no effect.
    """

    effects: dict[str, DataFrame]
    zone: str = TIMEZONE

    @classmethod
    def fit(cls, labeled: DataFrame, zone: str = TIMEZONE) -> "DriftModel":
        """Fit each feature sequentially to the residuals of the previous ones.

        An effect is the median rate weighted by lead time, which minimizes the absolute error in
        seconds and is robust to outliers. Rates are clipped and rounded to three decimals, so a
        group's aggregation state has at most 2,001 entries.
        """
        residual = F.col("shift_millis") / 1000 / _lead_seconds() - F.col("drift")
        rate = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), residual)), 3)
        shrinkage_weight = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_COUNT)
        effect = (F.percentile(rate, 0.5, _lead_seconds()) * shrinkage_weight).alias(
            "effect"
        )
        model = cls({}, zone)
        for feature in _FEATURE_COLUMNS:
            fitted = materialize(
                model._with_drift(labeled).groupBy(feature).agg(effect)
            )
            model = cls(model.effects | {feature: fitted}, zone)
        return model

    def correct(self, predictions: DataFrame) -> DataFrame:
        """Add ``predicted_shift_seconds``: the estimated actual minus predicted arrival time."""
        shift = F.col("drift") * _lead_seconds()
        estimated = self._with_drift(predictions).withColumn(
            "predicted_shift_seconds", shift
        )
        return estimated.select(*predictions.columns, "predicted_shift_seconds")

    def _with_drift(self, predictions: DataFrame) -> DataFrame:
        df = predictions.withColumns(
            {"local_hour": local_hour("predicted_at", self.zone), "drift": F.lit(0.0)}
        )
        for feature, effects in self.effects.items():
            df = df.join(effects, feature, "left")
            df = df.withColumn("drift", F.expr("drift + coalesce(effect, 0)")).drop(
                "effect"
            )
        return df


def correct_predictions(
    labeled: DataFrame, test_start: date, zone: str = TIMEZONE
) -> DataFrame:
    """Train on service dates before ``test_start`` and predict shifts for the remaining dates."""
    labeled = materialize(labeled)
    is_test = F.col("service_date") >= F.lit(test_start)
    model = DriftModel.fit(labeled.filter(~is_test), zone)
    return model.correct(labeled.filter(is_test)).select(
        "message_id",
        "service_date",
        (F.col("shift_millis") / 1000).alias("actual_shift_seconds"),
        "predicted_shift_seconds",
    )


def evaluate_correction(corrected: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error in seconds, with and without the correction."""
    return corrected.selectExpr(
        "count(*) AS predictions",
        "avg(abs(actual_shift_seconds - predicted_shift_seconds)) AS corrected_error",
        "avg(abs(actual_shift_seconds)) AS uncorrected_error",
    )


def _lead_seconds() -> Column:
    return F.greatest("arriving_in_seconds", F.lit(1)).cast("bigint")
