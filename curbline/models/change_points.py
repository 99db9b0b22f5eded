"""Detect level and trend change points in each service's daily trip counts.

Spark counts trips per day, excludes outlier dates and outages, and removes weekly and yearly seasonality. The
resulting series has one point per active day and is split into linear segments in one task per service, using
penalised optimal partitioning (Jackson et al., "An algorithm for optimal partitioning of data on an interval").
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.windows import moving_sum
from curbline.operators.daily import count_per_day

# Pickle this module's functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES_SCHEMA = """service string, change_date date, kind string, level_before double, level_after double,
    slope_before double, slope_after double, strength double"""

# A date gap is treated as an outage rather than low demand if at least this many trips were expected during it.
_OUTAGE_TRIP_THRESHOLD = 7

# A day is active if both its count and the mean of its neighbouring days reach this fraction of the typical volume.
_MIN_ACTIVE_FRACTION = 0.01
_ACTIVE_WINDOW_RADIUS = 45

# A median over fewer years cannot distinguish seasonality from a one-off change.
_MIN_SEASONAL_YEARS = 3
_MIN_ADJUSTMENT_FACTOR = 0.25

# Minimum error assumed for a linear segment, as a fraction of its level, regardless of trip volume.
_MODEL_ERROR = 0.05


def find_change_points(
    days: DataFrame, min_days: int = 28, penalty: float = 40.0
) -> DataFrame:
    """Return one row per change point, with the fitted daily trip count and slope before and after it.

    ``kind`` is ``level`` if the level shift is at least the slope change accumulated over 91 days, else ``trend``.
    ``strength`` is the reduction in chi-square, which must reach ``penalty``. Change points are at least
    ``min_days`` apart. Outlier dates, outages and single-day spikes are not reported as changes.
    """
    series = adjust_for_seasonality(
        filter_to_active_period(count_per_day(days, keys=["service"]))
    ).groupBy("service")
    return series.applyInPandas(
        lambda key, pdf: _detect_series_changes(key[0], pdf, min_days, penalty),
        CHANGES_SCHEMA,
    )


def filter_to_active_period(counts: DataFrame) -> DataFrame:
    """Filter daily counts to the range from each service's first to its last active day.

    Faulty clocks produce isolated trips in other decades, or many trips on one default date. Both cases are
    recognised by the lack of activity on neighbouring days.
    """
    by_service = Window.partitionBy("service")
    trips = F.col("trip_count")
    rolling_sum = moving_sum(
        trips,
        by_service.orderBy(F.unix_date("pickup")),
        _ACTIVE_WINDOW_RADIUS,
        _ACTIVE_WINDOW_RADIUS,
    )
    threshold = (
        _MIN_ACTIVE_FRACTION
        * F.sum(trips * F.col("company")).over(by_service)
        / F.sum(trips).over(by_service)
    )
    return (
        counts.withColumn(
            "company", (rolling_sum - trips) / (2 * _ACTIVE_WINDOW_RADIUS)
        )
        .withColumn(
            "running", F.when(F.least(trips, "company") >= threshold, F.col("pickup"))
        )
        .withColumn(
            "inside",
            F.col("pickup").between(
                F.min("running").over(by_service), F.max("running").over(by_service)
            ),
        )
        .where("inside")
        .select(*counts.columns)
    )


def adjust_for_seasonality(counts: DataFrame) -> DataFrame:
    """Add ``adjusted``: each service's daily ``trip_count`` with weekly and yearly seasonality removed.

    A day's seasonal factor is the median, across years, of the ratio of its centred three-week moving average to
    its centred one-year moving average. Low-demand gaps are zero-filled, while outage days stay missing.
    """
    by_service = Window.partitionBy("service")
    by_day = by_service.orderBy(F.unix_date("pickup"))

    gap_days = F.datediff(F.lead("pickup").over(by_day), "pickup") - 1
    is_low_demand = (
        gap_days * moving_sum("trip_count", by_day, 27, 0) / 28 < _OUTAGE_TRIP_THRESHOLD
    )
    filled = (
        counts.withColumn("quiet_days", F.when(is_low_demand, gap_days).otherwise(0))
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .selectExpr(
            "service",
            "date_add(pickup, later) AS pickup",
            "if(later = 0, trip_count, 0) AS trip_count",
        )
    )

    by_weekday = Window.partitionBy("service", F.dayofweek("pickup"))
    by_day_of_year = Window.partitionBy(
        "service", F.least(F.dayofyear("pickup"), F.lit(365))
    )
    weekday_factor = F.avg("trip_count").over(by_weekday) / F.avg("trip_count").over(
        by_service
    )
    three_week_avg, yearly_avg = (
        moving_sum("adjusted", by_day, radius, radius)
        / moving_sum(F.lit(1), by_day, radius, radius)
        for radius in (10, 182)
    )
    has_full_year = F.col("pickup").between(
        F.min("pickup").over(by_service) + 182, F.max("pickup").over(by_service) - 182
    )
    seasonal_factor = F.when(
        F.count("swing").over(by_day_of_year) >= _MIN_SEASONAL_YEARS,
        F.median("swing").over(by_day_of_year),
    )
    return (
        filled.withColumn(
            "adjusted",
            F.col("trip_count")
            / F.greatest(weekday_factor, F.lit(_MIN_ADJUSTMENT_FACTOR)),
        )
        .withColumn(
            "swing", F.when(has_full_year, F.try_divide(three_week_avg, yearly_avg))
        )
        .withColumn(
            "adjusted",
            F.col("adjusted")
            / F.greatest(seasonal_factor.otherwise(1), F.lit(_MIN_ADJUSTMENT_FACTOR)),
        )
        .drop("swing")
    )


def _detect_series_changes(
    service: str, series: pd.DataFrame, min_days: int, penalty: float
) -> pd.DataFrame:
    series = series.sort_values("pickup", ignore_index=True)
    day_offsets = np.array(
        [(pickup - series["pickup"][0]).days for pickup in series["pickup"]], float
    )
    regression = _SegmentRegression(day_offsets, *_clip_and_weight(series["adjusted"]))
    boundaries = regression.best_cuts(min_days, penalty)
    changes = []
    for start, split, end in zip(boundaries, boundaries[1:], boundaries[2:]):
        *left_coefs, left_error = regression.fit(start, split)
        *right_coefs, right_error = regression.fit(split, end)
        level_before, level_after = (
            max(np.polyval(coefs, day_offsets[split]), 0.0)
            for coefs in (left_coefs, right_coefs)
        )
        kind = (
            "level"
            if abs(level_after - level_before)
            >= abs(right_coefs[0] - left_coefs[0]) * 91
            else "trend"
        )
        strength = regression.fit(start, end)[2] - left_error - right_error
        changes.append(
            (
                service,
                series["pickup"][split],
                kind,
                level_before,
                level_after,
                left_coefs[0],
                right_coefs[0],
                strength,
            )
        )
    return pd.DataFrame(changes)


def _clip_and_weight(trips: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Return the series with outliers clipped, and an inverse-variance weight for each day."""

    def centred_window(values: pd.Series, days: int):
        return values.rolling(days, center=True, min_periods=1)

    rolling_median = centred_window(trips, 15).median()
    rolling_mean = centred_window(trips, 29).mean()
    min_variance = rolling_mean.clip(lower=0.25) + (_MODEL_ERROR * rolling_mean) ** 2
    variance = np.maximum(
        (1.4826 * centred_window((trips - rolling_median).abs(), 91).median()) ** 2,
        min_variance,
    )
    max_deviation = 4 * np.sqrt(variance)
    return (
        trips.clip(
            rolling_median - max_deviation, rolling_median + max_deviation
        ).to_numpy(),
        1 / variance.to_numpy(),
    )


class _SegmentRegression:
    """Weighted least-squares regression that fits any segment of a series in constant time using prefix sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray):
        moments = weights * np.array([np.ones_like(x), x, y, x * x, x * y, y * y])
        self._sums = np.pad(moments.cumsum(axis=1), ((0, 0), (1, 0)))

    def fit(self, start: int | slice, end: int) -> tuple:
        """Return the slope, intercept and squared error over ``[start, end)``. ``start`` may be an index or a slice."""
        n, x, y, xx, xy, yy = (sums[end] - sums[start] for sums in self._sums)
        slope = (xy - x * y / n) / (xx - x * x / n)
        return slope, (y - slope * x) / n, yy - y * y / n - slope * (xy - x * y / n)

    def best_cuts(self, min_length: int, penalty: float) -> list[int]:
        """Return the segment boundaries, endpoints included, that minimise total error plus ``penalty`` per segment."""
        size = self._sums.shape[1] - 1
        best_cost = np.r_[0.0, np.full(size, np.inf)]
        prev_boundary = np.zeros(size + 1, int)
        for end in range(min_length, size + 1):
            starts = slice(end - min_length + 1)
            costs = best_cost[starts] + self.fit(starts, end)[2]
            prev_boundary[end], best_cost[end] = costs.argmin(), costs.min() + penalty
        boundaries = [size]
        while boundaries[0] > 0:
            boundaries.insert(0, int(prev_boundary[boundaries[0]]))
        return boundaries
