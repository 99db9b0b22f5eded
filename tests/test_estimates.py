"""Test sketches, percentiles and samples against exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.jobs.profiling import save_route_sketches
from curbline.operators.percentiles import exact_percentiles
from curbline.operators.sampling import stratified_sample
from curbline.plans import estimates
from tests.support import assert_rows_equal, create_df, collect_rows, read_table_rows


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "one": [4.0],
        "far apart": [-1e12, 1e-9],
        "mostly equal": [0.0] * 500 + [-0.0, 1.0, 2.0],
        "close together": [300 + rng.random() for _ in range(700)],
        None: [rng.choice([-1, 1]) * rng.lognormvariate(0, 4) for _ in range(1001)],
    }
    df = create_df(
        spark,
        "key string, x double",
        [(key, x) for key, group in groups.items() for x in group],
    )
    quantiles = {
        "least": 0.0,
        "third": 1 / 3,
        "median": 0.5,
        "high": 0.99,
        "greatest": 1.0,
    }
    assert_rows_equal(
        exact_percentiles(df, ["key"], "x", quantiles),
        [
            (
                key,
                len(group),
                math.fsum(group) / len(group),
                *np.quantile(group, list(quantiles.values())).tolist(),
            )
            for key, group in groups.items()
        ],
    )


def test_approx_distinct_routes_are_within_tolerance(spark, data_dir):
    routes = defaultdict(list)
    for trip in read_table_rows(data_dir, "hv_trips"):
        base = (trip["dispatching_base_num"] or "").strip(" ").upper()
        route = trip["pulocationid"], trip["dolocationid"]
        if base and None not in route:
            routes[base, trip["source_year"]].append(route)
            routes[base, None].append(route)

    result = collect_rows(estimates.approx_distinct_routes(spark, data_dir))

    assert Counter(row[:3] for row in result) == Counter(
        (*key, len(trips)) for key, trips in routes.items()
    )
    for base, year, _, estimate in result:
        assert estimate == pytest.approx(len(set(routes[base, year])), rel=0.05, abs=2)


def test_new_year_merges_with_stored_sketches(spark, tmp_path):
    for year, first_route in ((2019, 0), (2020, 20_000)):
        trips = spark.range(first_route, first_route + 40_000).selectExpr(
            "' straße' AS dispatching_base_num",
            "id DIV 260 AS pulocationid",
            "id % 260 AS dolocationid",
        )
        result = save_route_sketches(
            trips.withColumn("source_year", F.lit(year)), str(tmp_path)
        )
    assert {row[:3]: row[3] for row in collect_rows(result)} == pytest.approx(
        {
            ("STRASSE", 2019, 40_000): 40_000,
            ("STRASSE", 2020, 40_000): 40_000,
            ("STRASSE", None, 80_000): 60_000,
        },
        rel=0.05,
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for trip in read_table_rows(data_dir, "hv_trips"):
        for measure in ("trip_miles", "trip_time", "base_passenger_fare"):
            if trip[measure] is not None and math.isfinite(trip[measure]):
                values[trip["source_year"], measure].append(trip[measure])

    result = sorted(collect_rows(estimates.approx_trip_quantiles(spark, data_dir)))

    percentiles = (1, 25, 50, 75, 95, 99)
    assert [row[:4] for row in result] == [
        (*key, p, len(values[key])) for key in sorted(values) for p in percentiles
    ]
    for year, measure, percentile, count, estimate in result:
        sorted_values = sorted(values[year, measure])
        tolerance = 0.001 * count + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


def test_stratified_sample_has_expected_rows_sizes_and_distribution(spark, data_dir):
    def group_by_stratum(trips):
        strata = defaultdict(list)
        for trip in trips:
            strata[trip["source_year"], trip["hvfhs_license_num"]].append(trip)
        return strata

    def compute_pickup_cdf(trips, timestamps):
        pickups = sorted(filter(None, (trip["pickup_datetime"] for trip in trips)))
        return np.array(
            [bisect_left(pickups, timestamp) / len(trips) for timestamp in timestamps]
        )

    population = group_by_stratum(read_table_rows(data_dir, "hv_trips"))
    sample = group_by_stratum(
        estimates.stratified_trip_sample(spark, data_dir).toArrow().to_pylist()
    )

    assert sample.keys() == population.keys()
    for stratum, sampled_trips in sample.items():
        trips = population[stratum]
        assert len(sampled_trips) == min(200, len(trips))
        assert {trip.pop("weight") for trip in sampled_trips} == {
            len(trips) / len(sampled_trips)
        }
        assert Counter(map(repr, sampled_trips)) <= Counter(map(repr, trips))
        timestamps = [
            trip["pickup_datetime"] for trip in trips if trip["pickup_datetime"]
        ]
        assert (
            abs(
                compute_pickup_cdf(sampled_trips, timestamps)
                - compute_pickup_cdf(trips, timestamps)
            )
            <= 0.2
        ).all()


def test_sample_depends_on_seed_but_not_order_partitions_or_buckets(spark):
    df = spark.range(5000).selectExpr("id % 2 AS stratum", "id DIV 4 AS value")
    baseline = sorted(collect_rows(stratified_sample(df, ["stratum"], 50, seed=1)))
    reordered = df.orderBy(F.desc("value")).repartition(7)
    assert (
        sorted(
            collect_rows(
                stratified_sample(reordered, ["stratum"], 50, seed=1, bucket_bits=3)
            )
        )
        == baseline
    )
    assert (
        sorted(collect_rows(stratified_sample(df, ["stratum"], 50, seed=2))) != baseline
    )


def test_sampling_probability_is_uniform_with_duplicate_rows(spark):
    num_strata = 4000
    df = spark.range(num_strata * 10).selectExpr(
        "id DIV 10 AS stratum", "least(id % 10, 4) AS value"
    )
    sample_counts = dict(
        collect_rows(stratified_sample(df, ["stratum"], 3).groupBy("value").count())
    )
    assert sample_counts == pytest.approx(
        {value: num_strata * 0.3 * (6 if value == 4 else 1) for value in range(5)},
        rel=0.1,
    )
