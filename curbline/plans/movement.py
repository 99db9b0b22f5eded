"""Trip movement queries: routes, wait times, concurrency and zone graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import COORDINATE_LAYOUTS, HV_TRIPS, ZONE_LAYOUTS
from curbline.operators import fleet, routes, spatial, zone_network
from curbline.plans import sql_parts as sql
from curbline.sources.tables import read_layouts, read_trips, read_zones


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 high-volume routes by trip count, with zone names and mean miles."""
    return routes.top_routes(
        read_trips(spark, data_dir, HV_TRIPS), read_zones(spark, data_dir)
    )


TOP_ROUTES_SQL = f"""
    SELECT source_year,
        (row_number() OVER (PARTITION BY source_year ORDER BY count(*) DESC, pulocationid, dolocationid))::INT
            AS route_rank,
        pulocationid, dolocationid, min(pickup.zone_name) AS pickup_name, min(dropoff.zone_name) AS dropoff_name,
        count(*) AS trip_count, avg({sql.finite("trip_miles")}) AS average_miles
    FROM hv_trips
        LEFT JOIN taxi_zones pickup ON pulocationid = pickup.location_id
        LEFT JOIN taxi_zones dropoff ON dolocationid = dropoff.location_id
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY source_year, pulocationid, dolocationid QUALIFY route_rank <= 20"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination borough for each service and year."""
    return routes.borough_flows(
        read_layouts(spark, data_dir, ZONE_LAYOUTS), read_zones(spark, data_dir)
    )


BOROUGH_FLOWS_SQL = f"""
    SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY service, source_year, from_borough) AS share FROM (
        SELECT service, source_year, coalesce(pickup.borough, 'Unknown') AS from_borough,
            coalesce(dropoff.borough, 'Unknown') AS to_borough, count(*) AS trip_count
        FROM ({sql.TRIP_ROUTES})
            LEFT JOIN taxi_zones pickup ON pulocationid = pickup.location_id
            LEFT JOIN taxi_zones dropoff ON dolocationid = dropoff.location_id
        GROUP BY ALL)"""


def route_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-volume trips that took more than three times the median duration for their route."""
    return routes.slow_trips(read_trips(spark, data_dir, HV_TRIPS))


ROUTE_TIME_OUTLIERS_SQL = """
    SELECT pulocationid, dolocationid, pickup_datetime, trip_time, count(*) OVER route AS route_trips,
        median(trip_time::DOUBLE) OVER route AS route_median
    FROM hv_trips WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND trip_time > 0
    WINDOW route AS (PARTITION BY pulocationid, dolocationid)
    QUALIFY route_trips >= 5 AND trip_time > 3 * route_median"""


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of request-to-pickup wait time per year and pickup zone."""
    return fleet.wait_percentiles(read_trips(spark, data_dir, HV_TRIPS))


WAIT_TIME_PERCENTILES_SQL = """
    SELECT source_year, pulocationid, count(*) AS trip_count, avg(wait) AS mean_wait,
        quantile_cont(wait, 0.5) AS p50_wait, quantile_cont(wait, 0.9) AS p90_wait,
        quantile_cont(wait, 0.99) AS p99_wait
    FROM (SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait FROM hv_trips)
    WHERE wait >= 0 GROUP BY ALL"""


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly arrivals minus departures per zone to show vehicle surpluses and shortages."""
    return fleet.net_flow(read_trips(spark, data_dir, HV_TRIPS))


ZONE_NET_FLOW_SQL = """
    WITH moves AS (
        SELECT dolocationid AS location_id, date_trunc('hour', dropoff_datetime) AS hour_start, 1 AS step FROM hv_trips
        UNION ALL SELECT pulocationid, date_trunc('hour', pickup_datetime), -1 FROM hv_trips)
    SELECT location_id, hour_start, count(*) FILTER (step = 1) AS arrivals, count(*) FILTER (step = -1) AS departures,
        sum(step)::BIGINT AS net_flow,
        (sum(sum(step)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
    FROM moves WHERE location_id IS NOT NULL AND hour_start IS NOT NULL GROUP BY location_id, hour_start"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak of concurrent high-volume trips, a measure of the required fleet size."""
    return fleet.peak_concurrency(read_trips(spark, data_dir, HV_TRIPS))


PEAK_CONCURRENT_TRIPS_SQL = """
    WITH trips AS (
        SELECT * FROM hv_trips
        WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS),
    levels AS (
        SELECT instant, step, sum(step) OVER (ORDER BY instant) AS under_way FROM (
            SELECT pickup_datetime AS instant, 1 AS step FROM trips UNION ALL SELECT dropoff_datetime, -1 FROM trips))
    SELECT instant::DATE AS pickup, under_way::BIGINT AS peak_trips, instant AS peak_at FROM levels WHERE step = 1
    QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1"""


def dropoff_to_next_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate idle time as the gap between a drop-off and the same operator's next pickup in that zone."""
    return fleet.idle_gaps(read_trips(spark, data_dir, HV_TRIPS))


DROPOFF_TO_NEXT_PICKUP_SQL = """
    SELECT hvfhs_license_num, location_id, count(*) AS dropoff_count, count(*) FILTER (gap <= 3600) AS followed_count,
        avg(gap) FILTER (gap <= 3600) AS mean_gap_seconds
    FROM (
        SELECT ended.hvfhs_license_num, ended.dolocationid AS location_id, ended.dropoff_datetime,
            (epoch_us(later.pickup_datetime) - epoch_us(ended.dropoff_datetime)) / 1e6 AS gap
        FROM hv_trips ended ASOF LEFT JOIN hv_trips later
            ON later.hvfhs_license_num = ended.hvfhs_license_num AND later.pulocationid = ended.dolocationid
            AND later.pickup_datetime > ended.dropoff_datetime)
    WHERE hvfhs_license_num IS NOT NULL AND location_id IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY ALL"""


def shared_ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group matched shared rides into chains of overlapping time intervals."""
    return fleet.pooled_chains(read_trips(spark, data_dir, HV_TRIPS))


SHARED_RIDE_CHAINS_SQL = f"""
    WITH pooled AS (
        SELECT {sql.BASE} AS base, pulocationid, pickup_datetime, dropoff_datetime FROM hv_trips
        WHERE {sql.is_set("shared_match_flag")} AND dropoff_datetime > pickup_datetime),
    openers AS (
        SELECT DISTINCT base, pulocationid, pickup_datetime AS chain_start FROM pooled trip
        WHERE NOT EXISTS (
            SELECT 1 FROM pooled other
            WHERE other.base = trip.base AND other.pulocationid = trip.pulocationid
                AND other.pickup_datetime < trip.pickup_datetime AND trip.pickup_datetime < other.dropoff_datetime))
    SELECT pooled.base, pooled.pulocationid, chain_start, max(dropoff_datetime) AS chain_end, count(*) AS trip_count
    FROM pooled ASOF JOIN openers
        ON pooled.base = openers.base AND pooled.pulocationid = openers.pulocationid AND pickup_datetime >= chain_start
    GROUP BY ALL"""


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones per year by their centrality in the directed graph of high-volume trips."""
    return zone_network.rank_zones(read_trips(spark, data_dir, HV_TRIPS))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest travel times between zones per year, including pairs with no direct trips."""
    return zone_network.travel_times(read_trips(spark, data_dir, HV_TRIPS))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components per year after linking each zone to the neighbour it shares the most trips with."""
    return zone_network.travel_regions(read_trips(spark, data_dir, HV_TRIPS))


ZONE_COMMUNITIES_SQL = """
    WITH RECURSIVE ends AS (
        SELECT source_year, pulocationid AS a, dolocationid AS b FROM hv_trips
        UNION ALL SELECT source_year, dolocationid, pulocationid FROM hv_trips),
    strongest AS (
        SELECT source_year, a, b FROM ends WHERE a <> b GROUP BY source_year, a, b
        QUALIFY row_number() OVER (PARTITION BY source_year, a ORDER BY count(*) DESC, b) = 1),
    links AS (SELECT * FROM strongest UNION SELECT source_year, b, a FROM strongest),
    reached(source_year, location_id, a) AS (
        SELECT source_year, a, a FROM strongest
        UNION SELECT source_year, location_id, b FROM reached JOIN links USING (source_year, a))
    SELECT source_year, location_id, min(a) AS community_id, count(*) AS community_size FROM reached GROUP BY ALL"""


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high pickup density, for the years that record coordinates."""
    return spatial.hotspots(
        spatial.pickup_points(read_layouts(spark, data_dir, COORDINATE_LAYOUTS))
    )


PICKUP_HOTSPOTS_SQL = """
    WITH RECURSIVE points AS (
        SELECT * FROM (
            SELECT start_lon AS lon, start_lat AS lat FROM yellow_trips_2009
            UNION ALL SELECT pickup_longitude, pickup_latitude FROM yellow_trips_2010)
        WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)),
    dense AS (
        SELECT floor(lon * 1000)::BIGINT AS x, floor(lat * 1000)::BIGINT AS y, count(*) AS n,
            sum(lon) AS lon_sum, sum(lat) AS lat_sum
        FROM points GROUP BY ALL HAVING n >= 2 AND n * 5000 >= (SELECT count(*) FROM points)),
    touching AS MATERIALIZED (
        SELECT a.x, a.y, b.x AS next_x, b.y AS next_y
        FROM dense a JOIN dense b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1),
    reached(cell_x, cell_y, x, y) AS (
        SELECT x, y, x, y FROM dense
        UNION SELECT cell_x, cell_y, next_x, next_y FROM reached JOIN touching USING (x, y))
    SELECT cell_x, cell_y, count(*) AS cell_count, sum(n)::BIGINT AS pickup_count,
        sum(lon_sum) / sum(n) AS centre_lon, sum(lat_sum) / sum(n) AS centre_lat
    FROM reached JOIN dense USING (x, y) GROUP BY cell_x, cell_y HAVING min([x, y]) = [cell_x, cell_y]"""
