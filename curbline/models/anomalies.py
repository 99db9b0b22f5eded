"""Anomaly detection for high-volume trips, based on distance, duration, fare and driver pay.

The four measures are strongly correlated in log space. The anomaly score is the Mahalanobis distance from
their joint distribution, so a trip that is simply long scores low, while twenty miles in two minutes scores
high. Each fitting pass is a single aggregation, and scoring is a projection.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.plausibility import (
    is_plausible_duration,
    is_plausible_fare,
    is_plausible_distance,
)
from curbline.functions.values import finite_or_null, is_finite

MEASURES = ("trip_miles", "trip_time", "base_passenger_fare", "driver_pay")

# Values are clipped to this minimum before the log transform, so zeros and negatives remain extreme outliers.
_MIN_VALUE = 0.01

# 99.9% of a four-dimensional normal distribution lies within this Mahalanobis distance.
_MAX_INLIER_DISTANCE = 4.3

_MEASURE_INDICES = range(len(MEASURES))


@dataclass(frozen=True)
class TripAnomalyModel:
    """Mean and covariance of the log-transformed ``MEASURES``."""

    mean: np.ndarray
    covariance: np.ndarray

    def precisions(self) -> np.ndarray:
        """Return the inverse covariance of each subset of measures, indexed by bitmask. Excluded entries are zero."""
        precisions = np.zeros((1 << len(_MEASURE_INDICES), *self.covariance.shape))
        for mask in range(1, len(precisions)):
            indices = [i for i in _MEASURE_INDICES if mask >> i & 1]
            block = np.ix_(indices, indices)
            precisions[mask][block] = np.linalg.inv(self.covariance[block])
        return precisions


def fit_anomaly_model(trips: DataFrame, trimming_passes: int = 2) -> TripAnomalyModel:
    """Fit on trips that pass basic range checks, then refit without outliers so they cannot inflate the covariance.

    Falls back to the standard normal distribution if there are no valid trips.
    """
    is_plausible = (
        is_plausible_distance()
        & is_plausible_duration()
        & is_plausible_fare()
        & (finite_or_null("driver_pay") > 0)
    )
    training_trips = _with_log_measures(trips.filter(is_plausible))
    model = _estimate_moments(training_trips, F.lit(1))
    for _ in range(trimming_passes):
        # Give outliers zero weight. A filter would be pushed below the projections and recompute the logs per term.
        model = _estimate_moments(
            _with_distance(training_trips, model),
            (F.col("anomaly_score") <= _MAX_INLIER_DISTANCE).cast("int"),
        )
    return model


def score_trips(trips: DataFrame, model: TripAnomalyModel) -> DataFrame:
    """Add ``anomaly_score``, ``suspect_measure`` and ``measures_used`` columns to every trip.

    ``anomaly_score`` is about 2 for a typical trip and rarely above 5 for a valid one. ``suspect_measure`` is the
    measure worst predicted by the others. Only finite measures are scored, and ``measures_used`` is their count.
    """
    suspect_index = (
        F.array_position("_surprises", F.array_max("_surprises")).cast("int") - 1
    )
    return _with_distance(_with_log_measures(trips), model).select(
        *trips.columns,
        "anomaly_score",
        F.get(F.lit(list(MEASURES)), suspect_index).alias("suspect_measure"),
        F.bit_count("_known").alias("measures_used"),
    )


def _with_log_measures(trips: DataFrame) -> DataFrame:
    values = [F.col(measure).cast("double") for measure in MEASURES]
    log_values = [
        F.when(is_finite(value), F.ln(F.greatest(value, F.lit(_MIN_VALUE))))
        for value in values
    ]
    return trips.withColumns({f"_log_{i}": log_values[i] for i in _MEASURE_INDICES})


def _with_distance(trips: DataFrame, model: TripAnomalyModel) -> DataFrame:
    """Add ``anomaly_score`` and ``_surprises``, each measure's squared standardized residual given the others."""
    precisions = model.precisions()

    def build_precision_sql(i: int, j: int) -> str:
        return f"array({', '.join(f'{entry!r}D' for entry in precisions[:, i, j].tolist())})[_known]"

    observed_mask = " + ".join(
        f"if(_log_{i} IS NULL, 0, {1 << i})" for i in _MEASURE_INDICES
    )
    deviations = [
        f"coalesce(_log_{i} - {mean!r}D, 0) AS _offset_{i}"
        for i, mean in enumerate(model.mean.tolist())
    ]
    weighted_deviations = [
        " + ".join(
            f"{build_precision_sql(i, j)} * _offset_{j}" for j in _MEASURE_INDICES
        )
        + f" AS _pull_{i}"
        for i in _MEASURE_INDICES
    ]
    squared_distance = " + ".join(f"_offset_{i} * _pull_{i}" for i in _MEASURE_INDICES)
    squared_residuals = ", ".join(
        f"try_divide(_pull_{i} * _pull_{i}, {build_precision_sql(i, i)})"
        for i in _MEASURE_INDICES
    )
    return (
        trips.selectExpr("*", f"{observed_mask} AS _known", *deviations)
        .selectExpr("*", *weighted_deviations)
        .selectExpr(
            "*",
            f"sqrt(abs({squared_distance})) AS anomaly_score",
            f"array({squared_residuals}) AS _surprises",
        )
    )


def _estimate_moments(trips: DataFrame, weight: Column) -> TripAnomalyModel:
    terms = ["1", *(f"_log_{i}" for i in _MEASURE_INDICES)]
    sum_exprs = [
        f"sum(_weight * {left} * {right})" for left in terms for right in terms
    ]
    sums = trips.withColumn("_weight", weight).selectExpr(*sum_exprs).first()
    identity = np.eye(len(_MEASURE_INDICES))
    if not sums[0]:
        return TripAnomalyModel(np.zeros(len(_MEASURE_INDICES)), identity)
    moments = np.reshape(sums, (len(terms), len(terms))) / sums[0]
    mean = moments[0, 1:]
    return TripAnomalyModel(
        mean, moments[1:, 1:] - np.outer(mean, mean) + 1e-6 * identity
    )
