"""Revenue and service metrics for operators, riders and bases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.times import month_start
from curbline.functions.values import (
    normalize_base_number,
    decode,
    finite_or_null,
    flag_is_set,
    is_finite,
    ratio_of_totals,
)
from curbline.layouts import PAYMENT_TYPES
from curbline.operators.frames import drop_null_rows
from curbline.operators.routes import ROUTE
from curbline.sources.workspace import materialize


def operator_earnings(trips: DataFrame) -> DataFrame:
    """Aggregate fares, tips and driver pay per high-volume operator and month, ignoring non-finite amounts."""
    total_columns = {
        "fare_total": "base_passenger_fare",
        "tip_total": "tips",
        "driver_pay_total": "driver_pay",
    }
    return (
        drop_null_rows(trips, "pickup_datetime")
        .groupBy(
            "hvfhs_license_num",
            month_start(F.col("pickup_datetime")).alias("pickup_month"),
        )
        .agg(
            F.count("*").alias("trip_count"),
            *[
                F.coalesce(F.sum(finite_or_null(column)), F.lit(0.0)).alias(name)
                for name, column in total_columns.items()
            ],
            _share_of_fares("driver_pay", "base_passenger_fare").alias("driver_share"),
        )
    )


def payment_mix(trips: DataFrame) -> DataFrame:
    """Return the yellow-taxi trip count, share of trips and tip rate per source year and payment type."""
    payment = F.coalesce(decode(F.col("payment_type"), PAYMENT_TYPES), F.lit("other"))
    share = F.col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("source_year")
    )
    return (
        trips.groupBy("source_year", payment.alias("payment"))
        .agg(
            F.count("*").alias("trip_count"),
            _share_of_fares("tip_amount", "fare_amount").alias("tip_rate"),
        )
        .select(
            "source_year", "payment", "trip_count", share.alias("share"), "tip_rate"
        )
    )


def _share_of_fares(amount_col: str, fare_col: str) -> Column:
    """Aggregate the ratio of total amount to total fare over trips where both are finite and the fare is positive."""
    return ratio_of_totals(
        F.col(amount_col),
        F.col(fare_col),
        is_finite(amount_col) & (finite_or_null(fare_col) > 0),
    )


def fulfilment_rates(trips: DataFrame) -> DataFrame:
    """Return match rates for shared-ride and wheelchair-accessible (wav) requests per operator and source year."""
    aggregations = [F.count("*").alias("trip_count")]
    for request_type in ("shared", "wav"):
        is_requested = flag_is_set(f"{request_type}_request_flag")
        is_matched = flag_is_set(f"{request_type}_match_flag")
        aggregations += [
            F.count_if(is_requested).alias(f"{request_type}_requests"),
            F.try_divide(
                F.count_if(is_requested & is_matched), F.count_if(is_requested)
            ).alias(f"{request_type}_match_rate"),
        ]
    return trips.groupBy("hvfhs_license_num", "source_year").agg(*aggregations)


def base_retention(trips: DataFrame) -> DataFrame:
    """Return yearly retention and trip counts for cohorts of for-hire bases, grouped by first reporting year."""
    base_years = (
        drop_null_rows(
            trips.withColumn("base", normalize_base_number("dispatching_base_num")),
            "base",
        )
        .groupBy("base", "source_year")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("sr_flag") == 1).alias("shared"),
        )
        .withColumn(
            "cohort_year", F.min("source_year").over(Window.partitionBy("base"))
        )
    )
    cohort_size = F.first("active_bases").over(
        Window.partitionBy("cohort_year").orderBy("source_year")
    )
    return (
        base_years.groupBy("cohort_year", "source_year")
        .agg(
            F.count("*").alias("active_bases"),
            F.sum("trips").alias("trip_count"),
            F.sum("shared").alias("shared_count"),
        )
        .withColumn("retention", F.col("active_bases") / cohort_size)
        .select(
            "cohort_year",
            "source_year",
            "active_bases",
            "retention",
            "trip_count",
            "shared_count",
        )
    )


def price_indexes(trips: DataFrame) -> DataFrame:
    """Compute monthly Paasche indexes of fares and driver pay, with the earliest source year as the base (100).

    Each trip is compared with its route's base-year mean, which controls for changes in route mix. Trips on routes
    without a base-year price count towards ``trip_count`` but not ``matched_count``. The input is scanned once.
    """
    amount_columns = {"fare": "base_passenger_fare", "pay": "driver_pay"}
    route_totals = (
        drop_null_rows(trips, "pickup_datetime", *ROUTE)
        .filter(
            (finite_or_null(amount_columns["fare"]) > 0)
            & (finite_or_null(amount_columns["pay"]) > 0)
        )
        .groupBy(
            "source_year",
            *ROUTE,
            month_start(F.col("pickup_datetime")).alias("pickup_month"),
        )
        .agg(
            F.count("*").alias("trips"),
            *[F.sum(column).alias(name) for name, column in amount_columns.items()],
        )
    )
    route_totals = materialize(route_totals, "route-months")
    base_year_prices = (
        route_totals.filter(
            F.col("source_year") == route_totals.select(F.min("source_year")).scalar()
        )
        .groupBy(*ROUTE)
        .agg(
            *[
                (F.sum(name) / F.sum("trips")).alias(f"old_{name}")
                for name in amount_columns
            ]
        )
    )
    is_matched = F.col("old_fare").isNotNull()
    indexes = {
        name: 100
        * ratio_of_totals(
            F.col(name), F.col("trips") * F.col(f"old_{name}"), is_matched
        )
        for name in amount_columns
    }
    return (
        route_totals.join(base_year_prices, list(ROUTE), "left")
        .groupBy("pickup_month")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(is_matched, F.col("trips")).otherwise(0)).alias(
                "matched_count"
            ),
            *[index.alias(f"{name}_index") for name, index in indexes.items()],
        )
    )
