"""Sketches, samples and models: approximate results that are evaluated by accuracy rather than exact match."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.profiling import save_route_sketches
from curbline.jobs.training import train_and_score
from curbline.layouts import COORDINATE_LAYOUTS, HV_TRIPS, ZONE_LAYOUTS
from curbline.models import anomalies, clustering, predictors
from curbline.models.change_points import find_change_points
from curbline.models.forecast import forecast_pickups
from curbline.operators import routes, sketches, spatial
from curbline.operators.roles import trip_days
from curbline.operators.sampling import stratified_sample
from curbline.plans import sql_parts as sql
from curbline.sources.tables import read_layouts, read_trips, read_zones
from curbline.sources.workspace import new_folder

FIRST_SCORED_YEAR = 2024


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each base's distinct route count, per year and overall, from persisted yearly sketches."""
    return save_route_sketches(
        read_trips(spark, data_dir, HV_TRIPS), new_folder(spark, "sketches")
    )


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of distance, duration and fare, which are more robust to outliers than means."""
    return sketches.approximate_quantiles(read_trips(spark, data_dir, HV_TRIPS))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of trips across all services."""
    return routes.frequent_routes(read_layouts(spark, data_dir, ZONE_LAYOUTS))


FREQUENT_ROUTES_SQL = f"""
    SELECT pulocationid, dolocationid, count(*) AS trip_estimate, (sum(count(*)) OVER ())::BIGINT AS total_trips
    FROM ({sql.TRIP_ROUTES}) WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid QUALIFY trip_estimate * 1000 >= total_trips"""


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted sample of 200 high-volume trips per year and operator."""
    return stratified_sample(
        read_trips(spark, data_dir, HV_TRIPS),
        ["source_year", "hvfhs_license_num"],
        200,
        seed,
    )


def _held_out_predictions(
    spark: SparkSession, data_dir: str, predictor: predictors.Predictor
) -> DataFrame:
    trips = read_trips(spark, data_dir, HV_TRIPS)
    zones = read_zones(spark, data_dir)
    return train_and_score(
        predictor, trips, zones, FIRST_SCORED_YEAR, new_folder(spark, "models")
    )


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of recent trips with a model trained on earlier years."""
    return _held_out_predictions(spark, data_dir, predictors.DURATION)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the base fare of recent trips with a model trained on earlier years."""
    return _held_out_predictions(spark, data_dir, predictors.FARE)


def tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the tip probability of recent trips with a model trained on earlier years."""
    return _held_out_predictions(spark, data_dir, predictors.TIP_PREDICTOR)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, history_end: date = date(2024, 10, 31)
) -> DataFrame:
    """Forecast four weeks of daily pickups for every zone and return them alongside the actuals."""
    return forecast_pickups(
        read_trips(spark, data_dir, HV_TRIPS), date(2019, 2, 1), history_end
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four groups by intraday demand profile, such as residential, office and nightlife areas."""
    return clustering.cluster_zones(read_trips(spark, data_dir, HV_TRIPS))


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickup coordinates to find twenty candidate taxi stand locations."""
    points = spatial.pickup_points(read_layouts(spark, data_dir, COORDINATE_LAYOUTS))
    return clustering.place_stands(
        points, spatial.city_bounding_box(read_zones(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every high-volume trip from its distance, duration, fare and driver pay."""
    trips = read_trips(spark, data_dir, HV_TRIPS).select(
        "source_year",
        "source_file",
        "hvfhs_license_num",
        "pickup_datetime",
        *routes.ROUTE,
        *anomalies.MEASURES,
    )
    return anomalies.score_trips(trips, anomalies.fit_anomaly_model(trips))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates on which each service's daily trip count changes level or trend."""
    return find_change_points(trip_days(read_layouts(spark, data_dir)))
