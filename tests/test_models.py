"""Test models on held-out trips, against their invariants, and on synthetic data with known results."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbline.jobs.training import score_with_saved_model, train_and_score
from curbline.layouts import HV_TRIPS
from curbline.models import anomalies, clustering, predictors
from curbline.models.change_points import find_change_points
from curbline.models.forecast import forecast_pickups
from curbline.operators.spatial import BoundingBox
from curbline.plans import estimates
from curbline.sources.tables import read_trips, read_zones
from tests.support import NAN, assert_rows_equal, create_df, collect_rows, run_sql

VALID_DURATION_FILTER = "pickup_datetime IS NOT NULL AND trip_miles > 0 AND trip_miles <= 100 AND trip_time BETWEEN 60 AND 10800"
VALID_FARE_FILTER = f"{VALID_DURATION_FILTER} AND base_passenger_fare > 0 AND base_passenger_fare <= 500"
VALID_TIP_FILTER = "pickup_datetime IS NOT NULL AND isfinite(tips) AND isfinite(base_passenger_fare) AND base_passenger_fare > 0"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


@pytest.mark.parametrize(
    ("query", "eligible", "target", "limit"),
    [
        (estimates.trip_time_model, VALID_DURATION_FILTER, "trip_time", 0.65),
        (estimates.fare_model, VALID_FARE_FILTER, "base_passenger_fare", 0.6),
    ],
    ids=["duration", "fare"],
)
def test_regressions_beat_per_mile_baseline_on_holdout(
    spark, sample_dir, query, eligible, target, limit
):
    rate_sql = f"SELECT sum({target}) / sum(trip_miles) FROM hv_trips WHERE {eligible} AND source_year < 2024"
    ((rate,),) = collect_rows(run_sql(sample_dir, rate_sql))
    trips = to_pandas(query(spark, sample_dir))
    mae, baseline_mae = (
        (pred - trips[target]).abs().mean()
        for pred in (trips.iloc[:, -1], trips.trip_miles * rate)
    )
    assert mae <= limit * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout(spark, sample_dir):
    trips = to_pandas(estimates.tip_model(spark, sample_dir))
    assert compute_roc_auc(trips.tip_probability, trips.tipped) >= 0.64
    assert trips.tip_probability.mean() == pytest.approx(trips.tipped.mean(), abs=0.04)


@pytest.mark.parametrize(
    ("predictor", "eligible", "outcome"),
    [
        (predictors.DURATION, VALID_DURATION_FILTER, "trip_time"),
        (predictors.FARE, VALID_FARE_FILTER, "base_passenger_fare"),
        (predictors.TIP_PREDICTOR, VALID_TIP_FILTER, "tips"),
    ],
    ids=["duration", "fare", "tip"],
)
def test_scores_all_holdout_trips_without_target_leakage(
    spark, awkward_dir, tmp_path, predictor, eligible, outcome
):
    trips = read_trips(spark, awkward_dir, HV_TRIPS)
    zones = read_zones(spark, awkward_dir)
    holdout_filter = f"{eligible} AND source_year >= 2024"
    expected_sql = f"SELECT {', '.join(predictor.shown)} FROM (SELECT *, tips > 0 AS tipped FROM hv_trips) WHERE {holdout_filter}"

    scored = train_and_score(predictor, trips, zones, 2024, str(tmp_path))

    assert_rows_equal(
        scored.drop(predictor.prediction),
        collect_rows(run_sql(awkward_dir, expected_sql)),
    )
    predictions = collect_rows(scored.select(predictor.prediction))
    assert all(0 < value < 1e6 for (value,) in predictions)
    relabeled = predictor.eligible(trips.where("source_year >= 2024"), zones).select(
        *trips.columns
    )
    relabeled = score_with_saved_model(
        predictor, relabeled.withColumn(outcome, F.lit(77)), zones, str(tmp_path)
    )
    assert_rows_equal(relabeled.select(predictor.prediction), predictions)


@pytest.mark.parametrize(
    "predictor", predictors.PREDICTORS.values(), ids=predictors.PREDICTORS
)
def test_model_trained_on_one_trip_scores_unseen_values(
    spark, awkward_dir, tmp_path, predictor
):
    base_trip = {"trip_time": 60, "base_passenger_fare": 1.0, "tips": 0.0}
    train_trip = base_trip | {
        "source_year": 2023,
        "pickup_datetime": "2023-05-05",
        "trip_miles": 1.0,
    }
    holdout_trip = base_trip | {
        "source_year": 2024,
        "pickup_datetime": "2088-01-01",
        "trip_miles": 1e-300,
    }
    trips = create_df(
        spark,
        HV_TRIPS.schema,
        [train_trip, holdout_trip | {"hvfhs_license_num": "new", "pulocationid": 1}],
    )
    ((*_, prediction),) = collect_rows(
        train_and_score(
            predictor, trips, read_zones(spark, awkward_dir), 2024, str(tmp_path)
        )
    )
    assert prediction == pytest.approx(
        {"duration": 60, "fare": 1, "tip": 0}[predictor.name]
    )


def test_fare_model_generalizes_to_rare_operators_and_long_trips(
    spark, awkward_dir, tmp_path
):
    def make_trip(year, operator, miles):
        fare = (3 + 2 * miles) * (2 if operator == 149 else 1)
        measures = {
            "trip_miles": float(miles),
            "trip_time": 120 * miles,
            "base_passenger_fare": float(fare),
        }
        return measures | {
            "source_year": year,
            "pickup_datetime": f"{year}-05-05",
            "hvfhs_license_num": f"H{operator}",
        }

    train_rows = [
        make_trip(2023, operator, miles)
        for operator in range(149)
        for miles in (1, 2, 4, 8, 12)
    ] + [make_trip(2023, 149, 4)]
    holdout_rows = [
        make_trip(2024, 0, 4),
        make_trip(2024, 149, 4),
        make_trip(2024, 0, 25),
        make_trip(2024, 0, 60),
    ]
    trips = create_df(spark, HV_TRIPS.schema, train_rows + holdout_rows)
    zones = read_zones(spark, awkward_dir)
    scored = to_pandas(
        train_and_score(predictors.FARE, trips, zones, 2024, str(tmp_path))
    )
    assert list(scored.predicted_fare) == pytest.approx([11, 22, 53, 123], rel=0.3)


def test_forecast_beats_last_week_average_baseline(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        """SELECT pulocationid, day::DATE AS forecast_day, count(*) FILTER (pickup = day) AS actual_count,
            count(*) FILTER (pickup BETWEEN '2024-10-25' AND '2024-10-31') / 7 AS last_week
        FROM (SELECT pulocationid, pickup_datetime::DATE AS pickup FROM hv_trips WHERE pulocationid IS NOT NULL),
            generate_series(DATE '2024-11-01', DATE '2024-11-28', INTERVAL 1 DAY) AS days(day)
        GROUP BY ALL HAVING bool_or(pickup BETWEEN '2019-02-01' AND '2024-10-31')""",
    ).to_pandas()
    forecast = to_pandas(estimates.daily_demand_forecast(spark, sample_dir))
    joined = forecast.merge(expected)
    assert len(joined) == len(forecast) == len(expected)
    assert joined.forecast_count.between(0, 1e6).all()
    assert ((joined.forecast_count - joined.actual_count) ** 2).sum() < (
        (joined.last_week - joined.actual_count) ** 2
    ).sum()


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    days = pd.date_range("2024-06-01", "2024-11-28")
    counts = np.where(days.dayofweek == 5, 30, 10) * np.where(
        (days == "2024-10-19") | (days > "2024-10-31"), 5, 1
    )
    pickups = [(1, day) for day in days.repeat(counts).to_pydatetime()]
    trips = create_df(
        spark, "pulocationid bigint, pickup_datetime timestamp_ntz", pickups
    )
    forecast = to_pandas(forecast_pickups(trips, date(2019, 2, 1), date(2024, 10, 31)))
    assert forecast.forecast_count.sum() == pytest.approx(4 * 90)
    assert list(forecast.forecast_count) == pytest.approx(
        list(forecast.actual_count / 5), rel=0.15
    )


def test_zone_clusters_converge_with_low_inertia(spark, data_dir):
    hours = (
        run_sql(
            data_dir, "SELECT pulocationid, hour(pickup_datetime) AS hour FROM hv_trips"
        )
        .to_pandas()
        .dropna()
    )
    counts = pd.crosstab(hours.pulocationid, hours.hour).loc[
        lambda zones: zones.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    zones = to_pandas(estimates.zone_demand_clusters(spark, data_dir)).sort_values(
        "pulocationid"
    )

    assert list(zones.pulocationid) == list(counts.index)
    assert list(zones.trip_count) == list(counts.sum(axis=1))
    assert list(zones.peak_hour) == list(counts.idxmax(axis=1))
    assert set(zones.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[zones.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(zones.cluster_id) == list(distances.argmin(axis=1))
    assert list(zones.distance) == pytest.approx(list(distances.min(axis=1)))
    assert (zones.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_pickup_clusters_converge_with_low_inertia(spark, data_dir):
    points = run_sql(
        data_dir,
        """WITH corners AS (SELECT unnest(boundary, recursive := true) FROM taxi_zones)
        SELECT x, y FROM (
            SELECT start_lon AS x, start_lat AS y FROM yellow_trips_2009
            UNION ALL SELECT pickup_longitude, pickup_latitude FROM yellow_trips_2010)
        JOIN (
            SELECT min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
            FROM corners WHERE isfinite(lon) AND isfinite(lat))
        ON x BETWEEN west AND east AND y BETWEEN south AND north""",
    )
    points = points.to_pandas().to_numpy()

    stands = to_pandas(estimates.pickup_centres(spark, data_dir)).sort_values(
        ["centre_lon", "centre_lat"]
    )

    assert list(stands.centre_id) == list(range(20))
    centroids = stands[["centre_lon", "centre_lat"]].to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    nearest = squared_distances.argmin(axis=1)
    assert list(stands.pickup_count) == list(np.bincount(nearest))
    assert all(
        np.linalg.norm(points[nearest == stand].mean(axis=0) - centroids[stand])
        <= 0.001
        for stand in range(20)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.08 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize(("distinct_points", "stands"), [(1, 1), (3, 3), (7, 5)])
def test_stand_count_is_min_of_k_and_distinct_points(spark, distinct_points, stands):
    points = create_df(
        spark,
        "lon double, lat double",
        [(0.1 + 1e-7 * step, 0.7) for step in range(distinct_points)] * 3,
    )
    centroids = to_pandas(
        clustering.place_stands(points, BoundingBox(0.0, 1.0, 0.0, 1.0), k=5)
    )
    assert sorted(centroids.centre_id) == list(range(stands))
    assert centroids.pickup_count.sum() == 3 * distinct_points


@pytest.mark.parametrize("measure", anomalies.MEASURES)
def test_anomaly_scores_identify_distorted_measure_on_holdout(
    spark, sample_dir, measure
):
    trips = read_trips(spark, sample_dir, HV_TRIPS)
    model = anomalies.fit_anomaly_model(trips.where("source_year < 2024"))
    # Inject anomalies: multiply the measure by five for about 5% of trips.
    holdout = trips.where(f"source_year >= 2024 AND {VALID_FARE_FILTER}").withColumn(
        "distorted", F.second("pickup_datetime") < 3
    )
    holdout = holdout.withColumn(
        measure, F.col(measure) * F.when(F.col("distorted"), 5).otherwise(1)
    )

    scored = to_pandas(anomalies.score_trips(holdout, model))

    assert compute_roc_auc(scored.anomaly_score, scored.distorted) > 0.97
    assert (scored.suspect_measure[scored.distorted] == measure).mean() > 0.9


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    scored = to_pandas(estimates.trip_anomaly_scores(spark, data_dir))
    assert [(len(scored),)] == collect_rows(
        run_sql(data_dir, "SELECT count(*) FROM hv_trips")
    )
    assert np.isfinite(scored.anomaly_score).all()
    assert list(scored.measures_used) == list(
        np.isfinite(scored[list(anomalies.MEASURES)]).sum(axis=1)
    )


def test_anomaly_score_ignores_missing_measures(spark):
    model = anomalies.TripAnomalyModel(np.zeros(4), np.full((4, 4), 3.0) + np.eye(4))
    schema = ", ".join(f"{measure} double" for measure in anomalies.MEASURES)
    trips = create_df(
        spark, schema, [(None, NAN, float(np.exp(6)), None), (None, None, None, None)]
    )
    assert_rows_equal(
        anomalies.score_trips(trips, model).drop(*anomalies.MEASURES),
        [(3.0, "base_passenger_fare", 1), (0.0, None, 0)],
    )


def test_change_points_detect_shifts_and_ignore_seasonality_spikes_and_outages(spark):
    days = pd.date_range("2019-01-01", "2024-12-31")
    multiplier = np.where(days.dayofweek >= 5, 1.3, 0.88) * (
        1 + 0.15 * np.sin(4 * np.pi * days.dayofyear / 365.25)
    )
    multiplier = (
        multiplier
        * np.where(days == "2021-07-04", 4, 1)
        * np.where(days.to_period("M") == "2022-09", 0, 1)
    )
    levels = {
        "HighVolume": np.where(days < "2020-03-20", 200, 80),
        "GreenTaxi": 100
        + 0.25 * np.maximum((days - pd.Timestamp("2023-01-01")).days, 0),
        "YellowTaxi": 150,
    }
    rng = np.random.default_rng(11)
    counts = [
        (service, day.date(), int(count))
        for service, level in levels.items()
        for day, count in zip(days, rng.poisson(level * multiplier))
    ]
    trips = create_df(spark, "service string, pickup date, trips int", counts).select(
        "service", F.explode(F.array_repeat("pickup", "trips")).alias("pickup")
    )

    trend_change, level_shift = sorted(find_change_points(trips).collect())

    assert (level_shift.service, level_shift.kind, level_shift.change_date) == (
        "HighVolume",
        "level",
        date(2020, 3, 20),
    )
    assert (level_shift.level_before, level_shift.level_after) == pytest.approx(
        (200, 80), rel=0.05
    )
    assert (trend_change.service, trend_change.kind) == ("GreenTaxi", "trend")
    assert abs((trend_change.change_date - date(2023, 1, 1)).days) <= 45
    assert (trend_change.slope_before, trend_change.slope_after) == pytest.approx(
        (0, 0.25), abs=0.02
    )


def test_change_points_detect_recent_shift_and_ignore_outlier_dates(spark):
    days = pd.date_range("2015-01-01", "2035-12-31")
    level = np.select(
        [days < "2024-01-01", days < "2025-06-01", days < "2026-01-01"],
        [0.3, 300, 150],
        0.3,
    )
    counts = [
        (day.date(), int(count))
        for day, count in zip(days, np.random.default_rng(4).poisson(level))
    ]
    trips = create_df(
        spark,
        "pickup date, trips int",
        [*counts, (date(1970, 1, 1), 900), (date(2088, 1, 1), 40)],
    )
    trips = trips.select(
        F.lit("Ferry").alias("service"),
        F.explode(F.array_repeat("pickup", "trips")).alias("pickup"),
    )
    assert_rows_equal(
        find_change_points(trips).select("change_date", "kind"),
        [(date(2025, 6, 1), "level")],
    )


def test_strongest_level_shift_matches_raw_counts(spark, sample_dir):
    changes = estimates.demand_change_points(spark, sample_dir).where(
        "service = 'HighVolume' AND kind = 'level'"
    )
    strongest = changes.orderBy(F.desc("strength")).first()
    ((mean_before, mean_after),) = collect_rows(
        run_sql(
            sample_dir,
            f"""SELECT count(*) FILTER (later BETWEEN -28 AND -1) / 28, count(*) FILTER (later BETWEEN 0 AND 27) / 28
            FROM (SELECT pickup_datetime::DATE - DATE '{strongest.change_date}' AS later FROM hv_trips)""",
        )
    )
    assert mean_after - mean_before == pytest.approx(
        strongest.level_after - strongest.level_before, rel=0.3
    )
