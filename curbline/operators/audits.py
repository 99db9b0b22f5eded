"""Data quality audits of trip records against their data dictionaries and plausibility rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.functions.times import seconds_between
from curbline.functions.values import normalize_base_number, finite_or_null, is_finite
from curbline.layouts import (
    PAYMENT_TYPES,
    RATE_CODES,
    STORE_AND_FORWARD_FLAGS,
    VENDOR_CODES,
)
from curbline.operators.frames import drop_null_rows
from curbline.operators.spatial import WORLD_BOUNDS, TRIP_ENDS, BoundingBox
from curbline.sources.workspace import materialize

YELLOW_DOMAINS = {
    "vendorid": VENDOR_CODES,
    "ratecodeid": RATE_CODES,
    "store_and_fwd_flag": STORE_AND_FORWARD_FLAGS,
    "payment_type": tuple(PAYMENT_TYPES),
}
FARE_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "airport_fee",
)
AIRPORT_FEE = 1.25
HALF_CENT = 0.005


def find_domain_violations(
    trips: DataFrame, domains: Mapping[str, Sequence] = YELLOW_DOMAINS
) -> DataFrame:
    """Return each invalid value of a coded column, with its row count and year range. Nulls are not reported."""
    stack_args = [
        arg
        for column, allowed in domains.items()
        for arg in (
            F.lit(column),
            F.when(~F.col(column).isin(*allowed), F.col(column).cast("string")),
        )
    ]
    return (
        trips.select(
            "source_year",
            F.stack(F.lit(len(domains)), *stack_args).alias("column_name", "bad_value"),
        )
        .filter(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("source_year").alias("first_year"),
            F.max("source_year").alias("last_year"),
        )
    )


def reconcile_totals(
    trips: DataFrame, components: Sequence[str] = FARE_COMPONENTS
) -> DataFrame:
    """Count totals that differ from the sum of their components by over half a cent, per year and meter vendor.

    Trips without a finite total are skipped; null and non-finite components count as zero.
    """
    abs_diff = F.abs(
        F.col("total_amount")
        - sum(F.coalesce(finite_or_null(name), F.lit(0.0)) for name in components)
    )
    is_mismatch = F.col("gap") > HALF_CENT
    return (
        trips.filter(is_finite("total_amount"))
        .withColumn("gap", abs_diff)
        .groupBy("source_year", "vendorid")
        .agg(
            F.count("*").alias("checked_count"),
            F.count_if(is_mismatch).alias("mismatch_count"),
            F.sum(F.when(is_mismatch, F.col("gap")).otherwise(0.0)).alias("gap_total"),
        )
    )


def audit_airport_fees(
    trips: DataFrame, zones: DataFrame, fee: float = AIRPORT_FEE
) -> DataFrame:
    """Count airport and non-airport pickups per year by airport fee status: correct, under, over or unreported.

    Trips are classified for both cases and pre-aggregated by zone, so only the counts are joined to the zone lookup.
    """
    airports = zones.select(
        F.col("location_id").alias("pulocationid"),
        (F.col("service_zone") == "Airport").alias("at_airport"),
    )
    fee_status = F.when(F.col("at_airport"), F.col("if_airport")).otherwise(
        F.col("if_elsewhere")
    )
    return (
        trips.withColumns(
            {"if_airport": _classify_fee(fee), "if_elsewhere": _classify_fee(0.0)}
        )
        .groupBy("source_year", "pulocationid", "if_airport", "if_elsewhere")
        .count()
        .join(airports, "pulocationid", "left")
        .fillna({"at_airport": False})
        .groupBy("source_year", "at_airport", fee_status.alias("verdict"))
        .agg(F.sum("count").alias("trip_count"))
    )


def _classify_fee(expected_fee: float) -> Column:
    fee_diff = finite_or_null("airport_fee") - expected_fee
    return (
        F.when(fee_diff.isNull(), "unreported")
        .when(F.abs(fee_diff) <= HALF_CENT, "correct")
        .when(fee_diff < 0, "under")
        .otherwise("over")
    )


def audit_timelines(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Count trips whose timestamps are out of order or contradict ``trip_time``, per high-volume operator and year.

    Such trips put requests and drop-offs on the wrong date in the daily report. Null timestamps are not violations.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    checks = {
        "requested_after_pickup": F.col("request_datetime") > pickup,
        "arrived_after_pickup": F.col("on_scene_datetime") > pickup,
        "ended_too_early": dropoff <= pickup,
        "lasted_over_a_day": F.col("seconds") > 24 * 3600,
        "wrong_trip_time": F.abs(F.col("seconds") - F.col("trip_time"))
        > tolerance_seconds,
    }
    return (
        trips.withColumn("seconds", seconds_between(pickup, dropoff))
        .groupBy("hvfhs_license_num", "source_year")
        .agg(
            F.count("*").alias("trip_count"),
            *[F.count_if(check).alias(name) for name, check in checks.items()]
        )
    )


def find_overflagging_bases(
    trips: DataFrame, min_rate_ratio: float = 3.0, min_sigmas: float = 5.0
) -> DataFrame:
    """Return the for-hire bases that flag trips as shared at a much higher rate than all other bases combined.

    A base that also flags unmatched requests inflates the shared ride count. To be reported, its rate must be at
    least ``min_rate_ratio`` times the other bases' rate and more than ``min_sigmas`` standard errors above it.
    """
    bases = (
        drop_null_rows(
            trips.withColumn("base", normalize_base_number("dispatching_base_num")),
            "base",
        )
        .groupBy("base")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col("sr_flag") == 1).alias("shared_count"),
        )
    )
    bases = materialize(bases, "bases")
    others_shared, others_total = (
        bases.select(F.sum(name)).scalar() - F.col(name)
        for name in ("shared_count", "trip_count")
    )
    rate = F.col("shared_rate")
    others_rate = F.col("others_rate")
    std_error = F.sqrt(others_rate * (1 - others_rate) / F.col("trip_count"))
    return bases.withColumns(
        {
            "shared_rate": F.col("shared_count") / F.col("trip_count"),
            "others_rate": F.try_divide(others_shared, others_total),
        }
    ).filter(
        (rate >= others_rate * min_rate_ratio)
        & (rate > others_rate + std_error * min_sigmas)
    )


def audit_coordinates(trips: DataFrame, city: BoundingBox) -> DataFrame:
    """Count the coordinates of normalised yellow trips by year, trip end and validation status."""
    stack_args = [
        arg
        for lon, lat in TRIP_ENDS.values()
        for arg in (
            F.lit(lon.removesuffix("_longitude")),
            _classify_point(F.col(lon), F.col(lat), city),
        )
    ]
    return (
        trips.select(
            "source_year",
            F.stack(F.lit(len(TRIP_ENDS)), *stack_args).alias("trip_end", "verdict"),
        )
        .groupBy("source_year", "trip_end", "verdict")
        .agg(F.count("*").alias("point_count"))
    )


def _classify_point(lon: Column, lat: Column, city: BoundingBox) -> Column:
    return (
        F.when(finite_or_null(lon).isNull() | finite_or_null(lat).isNull(), "missing")
        .when((lon == 0) & (lat == 0), "zero")
        .when(city.contains(lon, lat), "in_city")
        .when(city.contains(lat, lon), "swapped")
        .when(WORLD_BOUNDS.contains(lon, lat), "elsewhere")
        .otherwise("off_globe")
    )
