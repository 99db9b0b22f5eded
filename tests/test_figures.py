"""Test trends, market metrics and audits against hand-computed results at their documented boundaries."""

from datetime import date, timedelta

import pytest

from curbline.layouts import FHV_TRIPS, HV_TRIPS, NORMALIZED_YELLOW_SCHEMA, YELLOW_TRIPS
from curbline.operators import audits, market, trends
from curbline.operators.spatial import BoundingBox
from tests.support import INF, NAN, assert_rows_equal, create_df

MONDAY = date(2024, 1, 1)


def days(spark, trip_counts: dict[int, int], service: str = "A"):
    """Create a DataFrame with one row per trip from trip counts keyed by day offset from ``MONDAY``."""
    rows = [
        (service, 2024, MONDAY + timedelta(offset))
        for offset, count in trip_counts.items()
        for _ in range(count)
    ]
    return create_df(spark, "service string, source_year int, pickup date", rows)


def test_yoy_growth_requires_same_month_in_prior_year(spark):
    trips = days(spark, {-365: 2, -300: 5, 0: 3, 31: 1}).union(
        days(spark, {30: 1}, "B")
    )
    assert_rows_equal(
        trends.monthly_shares(trips).filter("year(pickup_month) = 2024"),
        [
            ("A", MONDAY, 3, 0.75, 0.5),
            ("B", MONDAY, 1, 0.25, None),
            ("A", date(2024, 2, 1), 1, 1.0, None),
        ],
    )


def test_rolling_means_include_window_start_and_ytd_total_resets(spark):
    trend = trends.rolling_trend(days(spark, {-28: 50, -27: 4, -7: 10, -6: 5, 0: 9}))
    assert_rows_equal(
        trend.filter(trend.pickup == MONDAY), [("A", MONDAY, 9, 2.0, 1.0, 9)]
    )


def test_busiest_days_breaks_ties_by_earliest_date(spark):
    top_days = trends.busiest_days(days(spark, {0: 2, 1: 3, 2: 2}), top=2)
    assert_rows_equal(
        top_days.select("day_rank", "week", "trip_count"),
        [(1, "Tuesday", 3), (2, "Monday", 2)],
    )


@pytest.mark.parametrize(
    ("trips", "neighbours", "direction"),
    [(15, 4, None), (16, 4, "high"), (5, 4, None), (4, 4, "low"), (16, 3, None)],
)
def test_daily_anomaly_requires_threshold_breach_and_four_baseline_days(
    spark, trips, neighbours, direction
):
    result = trends.unusual_days(
        days(spark, dict.fromkeys([-28, -7, 7, 28][:neighbours], 10) | {0: trips})
    )
    assert_rows_equal(result, [(MONDAY, trips, 10.0, direction)] if direction else [])


def test_outlier_trips_are_excluded_from_speed_but_counted_in_demand(spark):
    rows = [
        ("2024-01-01 08:00", 100.0, 10_800),
        ("2024-01-01 08:59", 100.5, 60),
        ("2024-01-08 09:00", 1.0, 0),
    ]
    trips = create_df(
        spark,
        "pickup_datetime timestamp_ntz, trip_miles double, trip_time bigint",
        rows,
    )
    assert_rows_equal(
        trends.demand_by_hour_of_week(trips),
        [(2, 8, 2, 1.0, 100 / 3), (2, 9, 1, 0.5, None)],
    )


def test_driver_share_includes_only_positive_fares_with_finite_pay(spark):
    amounts = [(10.0, 6.0), (30.0, NAN), (0.0, 3.0), (INF, 1.0)]
    rows = [
        {
            "pickup_datetime": "2024-01-31",
            "base_passenger_fare": fare,
            "driver_pay": pay,
        }
        for fare, pay in amounts
    ]
    assert_rows_equal(
        market.operator_earnings(create_df(spark, HV_TRIPS.schema, rows)),
        [(None, MONDAY, 4, 40.0, 0.0, 10.0, 0.6)],
    )


def test_unknown_payment_codes_map_to_other(spark):
    tips = {1: 2.0, 0: None, 7: None, None: None}
    rows = [
        {"payment_type": code, "fare_amount": 10.0, "tip_amount": tip}
        for code, tip in tips.items()
    ]
    result = market.payment_mix(create_df(spark, YELLOW_TRIPS.schema, rows))
    assert_rows_equal(
        result.drop("source_year"), [("card", 1, 0.25, 0.2), ("other", 3, 0.75, None)]
    )


def test_fulfilment_rate_counts_only_requested_matches(spark):
    flags = [(" y", "Y"), ("Y", None), ("N", "Y")]
    rows = [
        {"shared_request_flag": requested, "shared_match_flag": matched}
        for requested, matched in flags
    ]
    assert_rows_equal(
        market.fulfilment_rates(create_df(spark, HV_TRIPS.schema, rows)),
        [(None, None, 3, 2, 0.5, 0, None)],
    )


def test_reactivated_base_stays_in_original_cohort(spark):
    years = {"K1": 2015, "K2": 2015, " k1": 2017}
    rows = [
        {"dispatching_base_num": base, "source_year": year}
        for base, year in years.items()
    ]
    retention = market.base_retention(create_df(spark, FHV_TRIPS.schema, rows))
    assert_rows_equal(
        retention, [(2015, 2015, 2, 1.0, 2, 0), (2015, 2017, 1, 0.5, 1, 0)]
    )


def test_price_indexes_are_unaffected_by_route_mix(spark):
    schema = """source_year int, pickup_datetime timestamp_ntz, pulocationid bigint, dolocationid bigint,
        base_passenger_fare double, driver_pay double"""
    base_year_rows = [
        (2023, "2023-01-01", 1, 1, 10.0, 5.0),
        (2023, "2023-01-01", 1, 2, 50.0, 20.0),
    ]
    next_year_rows = [(2024, "2024-01-09", 1, 2, 50.0, 30.0)] * 2 + [
        (2024, "2024-02-01", 2, 1, 7.0, 7.0)
    ]
    assert_rows_equal(
        market.price_indexes(
            create_df(
                spark,
                schema,
                [
                    *base_year_rows,
                    *next_year_rows,
                    (2022, "2022-01-01", 1, 1, 0.0, 1.0),
                ],
            )
        ),
        [
            (date(2023, 1, 1), 2, 2, 100.0, 100.0),
            (MONDAY, 2, 2, 100.0, 150.0),
            (date(2024, 2, 1), 1, 0, None, None),
        ],
    )


def test_domain_check_requires_exact_match_and_allows_nulls(spark):
    rows = [
        {"source_year": 2019, "ratecodeid": 6, "store_and_fwd_flag": "y"},
        {"source_year": 2021, "ratecodeid": 7},
    ]
    assert_rows_equal(
        audits.find_domain_violations(create_df(spark, YELLOW_TRIPS.schema, rows)),
        [
            ("store_and_fwd_flag", "y", 1, 2019, 2019),
            ("ratecodeid", "7", 1, 2021, 2021),
        ],
    )


def test_reconcile_totals_allows_half_cent_tolerance(spark):
    rows = [
        {"total_amount": total, "extra": NAN} for total in (0.005, -0.006, NAN, None)
    ]
    assert_rows_equal(
        audits.reconcile_totals(create_df(spark, YELLOW_TRIPS.schema, rows)),
        [(None, None, 2, 1, 0.006)],
    )


def test_airport_fee_applies_only_to_airport_pickups(spark):
    fees = [(1, 1.254), (1, 1.24), (1, NAN), (2, 0.005), (None, 1.25)]
    trips = create_df(
        spark,
        YELLOW_TRIPS.schema,
        [{"pulocationid": zone, "airport_fee": fee} for zone, fee in fees],
    )
    zones = create_df(
        spark, "location_id bigint, service_zone string", [(1, "Airport"), (2, None)]
    )
    assert_rows_equal(
        audits.audit_airport_fees(trips, zones).select("at_airport", "verdict"),
        [
            (True, "correct"),
            (True, "under"),
            (True, "unreported"),
            (False, "correct"),
            (False, "over"),
        ],
    )


def test_timeline_audit_mismatch_and_duration_thresholds_are_exclusive(spark):
    cases = [
        ("2024-01-01", 60),
        ("2024-01-02", 86_400 - 61),
        ("2024-01-02 00:00:01", None),
        (None, 5),
    ]
    base_row = {"pickup_datetime": "2024-01-01", "request_datetime": "2024-01-01"}
    rows = [
        base_row | {"dropoff_datetime": dropoff, "trip_time": duration}
        for dropoff, duration in cases
    ]
    assert_rows_equal(
        audits.audit_timelines(create_df(spark, HV_TRIPS.schema, rows)),
        [(None, None, 4, 0, 0, 1, 1, 1)],
    )


@pytest.mark.parametrize(
    ("trips", "shared", "listed"), [(100, 75, True), (100, 74, False), (4, 4, False)]
)
def test_overflagging_requires_triple_peer_rate_and_minimum_trip_count(
    spark, trips, shared, listed
):
    rows = [("K1", int(i < shared)) for i in range(trips)] + [
        ("K2", int(i < 25)) for i in range(100)
    ]
    result = audits.find_overflagging_bases(
        create_df(spark, "dispatching_base_num string, sr_flag int", rows)
    )
    assert_rows_equal(result, [("K1", 100, 75, 0.75, 0.25)] if listed else [])


def test_coordinate_audit_applies_first_matching_rule(spark):
    points = {
        "missing": (NAN, 40.5),
        "zero": (0, 0),
        "in_city": (-74, 41),
        "swapped": (40.5, -73.5),
    }
    points |= {"elsewhere": (180, 90), "off_globe": (180.5, 0)}
    rows = [
        {"pickup_longitude": lon, "pickup_latitude": lat}
        for lon, lat in points.values()
    ]
    trips = create_df(spark, f"{NORMALIZED_YELLOW_SCHEMA}, source_year int", rows)
    result = audits.audit_coordinates(
        trips, BoundingBox(-74.0, -73.0, 40.0, 41.0)
    ).drop("source_year")
    assert_rows_equal(
        result,
        [("dropoff", "missing", 6), *[("pickup", verdict, 1) for verdict in points]],
    )
