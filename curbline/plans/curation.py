"""Trip curation: schema normalization, validation, deduplication, imputation, zone assignment and compaction."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.jobs import curation
from curbline.jobs.compaction import compact_by_time
from curbline.layouts import COORDINATE_LAYOUTS, FHV_TRIPS, HV_TRIPS, YELLOW_LAYOUTS
from curbline.operators import duplicates
from curbline.plans import sql_parts as sql
from curbline.plans.staging import temporary_lake
from curbline.sources.tables import (
    read_downloads,
    read_layouts,
    read_table,
    read_trips,
    read_zones,
)
from curbline.sources.workspace import new_folder

_HV_COLUMNS = ", ".join(HV_TRIPS.columns)


def normalize_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all years of yellow taxi trips to the declared schema, write them and read them back."""
    with temporary_lake(spark, data_dir, YELLOW_LAYOUTS) as lake:
        return curation.save_normalized_trips(
            spark, lake, None, new_folder(spark, "curated")
        )


NORMALIZE_YELLOW_TRIPS_SQL = """
    SELECT source_year, * EXCLUDE (source_year, source_file),
        NULL::DOUBLE AS congestion_surcharge, NULL::DOUBLE AS airport_fee
    FROM yellow_trips_2010
    UNION ALL
    SELECT source_year, vendor_name, trip_pickup_datetime, trip_dropoff_datetime, passenger_count, trip_distance,
        start_lon, start_lat, rate_code::VARCHAR, store_and_forward, end_lon, end_lat,
        CASE lower(trim(payment_type, ' '))
            WHEN 'credit' THEN 1 WHEN 'cash' THEN 2 WHEN 'no charge' THEN 3 WHEN 'dispute' THEN 4
            ELSE try_cast(regexp_extract(payment_type, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) END,
        fare_amt, surcharge, mta_tax, tip_amt, tolls_amt, total_amt, NULL, NULL
    FROM yellow_trips_2009
    UNION ALL
    SELECT source_year, vendorid::VARCHAR, strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'),
        strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
        CASE WHEN passenger_count = floor(passenger_count) THEN try_cast(passenger_count AS BIGINT) END,
        trip_distance, NULL, NULL, ratecodeid::VARCHAR, store_and_fwd_flag, NULL, NULL, payment_type,
        fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, congestion_surcharge, airport_fee
    FROM yellow_trips"""


def unify_trip_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all services and layouts into one table and write it partitioned by actual pickup year."""
    return curation.save_unified_trips(
        read_layouts(spark, data_dir), new_folder(spark, "curated")
    )


UNIFY_TRIP_SERVICES_SQL = f"""
    SELECT service, source_year, year(pickup_at)::INT AS pickup_year, * EXCLUDE (service, source_year) FROM (
        SELECT 'HighVolume' AS service, source_year, pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at,
            pulocationid AS pickup_zone, dolocationid AS dropoff_zone, trip_miles AS miles,
            base_passenger_fare AS fare FROM hv_trips
        UNION ALL SELECT 'YellowTaxi', source_year, {sql.parse_timestamp("trip_pickup_datetime")},
            {sql.parse_timestamp("trip_dropoff_datetime")}, NULL, NULL, trip_distance, fare_amt FROM yellow_trips_2009
        UNION ALL SELECT 'YellowTaxi', source_year, {sql.parse_timestamp("pickup_datetime")},
            {sql.parse_timestamp("dropoff_datetime")}, NULL, NULL, trip_distance, fare_amount FROM yellow_trips_2010
        UNION ALL SELECT 'YellowTaxi', source_year, tpep_pickup_datetime, tpep_dropoff_datetime,
            pulocationid, dolocationid, trip_distance, fare_amount FROM yellow_trips
        UNION ALL SELECT 'GreenTaxi', source_year, lpep_pickup_datetime, lpep_dropoff_datetime,
            pulocationid, dolocationid, trip_distance, fare_amount FROM green_trips
        UNION ALL SELECT 'For-HireVehicle', source_year, pickup_datetime, dropoff_datetime,
            pulocationid, dolocationid, NULL, NULL FROM fhv_trips)"""


def validate_hv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-volume trips to clean and quarantine tables, then count the written rows by year and verdict."""
    raw_trips = read_table(spark, data_dir, HV_TRIPS.table)
    return curation.save_validated_trips(
        [raw_trips], read_zones(spark, data_dir), new_folder(spark, "curated")
    )


VALIDATE_HV_TRIPS_SQL = """
    SELECT source_year,
        CASE WHEN pickup_datetime IS NULL OR dropoff_datetime IS NULL THEN 'missing_time'
            WHEN dropoff_datetime < pickup_datetime THEN 'time_order'
            WHEN year(pickup_datetime) <> source_year THEN 'wrong_year'
            WHEN trip_miles IS NULL OR NOT isfinite(trip_miles) OR trip_miles < 0 THEN 'bad_miles'
            WHEN pulocationid IN (SELECT location_id FROM taxi_zones)
                AND dolocationid IN (SELECT location_id FROM taxi_zones) THEN 'valid'
            ELSE 'unknown_zone' END AS verdict,
        count(*) AS row_count
    FROM hv_trips GROUP BY source_year, verdict"""


def dedupe_hv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back deduplicated high-volume trips, each with its first source file and occurrence count."""
    return curation.save_deduplicated_trips(
        read_trips(spark, data_dir, HV_TRIPS), new_folder(spark, "curated")
    )


DEDUPE_HV_TRIPS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY {_HV_COLUMNS}) AS copies FROM hv_trips
    QUALIFY row_number() OVER (PARTITION BY {_HV_COLUMNS} ORDER BY source_year, source_file) = 1"""


def reissued_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows in each new version of a monthly file."""
    return duplicates.diff_file_versions(
        read_trips(spark, data_dir, HV_TRIPS), read_downloads(spark, data_dir)
    )


REISSUED_FILE_CHANGES_SQL = f"""
    WITH copies AS (
        SELECT source_year, source_file, version, fetched_at, ({_HV_COLUMNS}) AS trip, count(*) AS n
        FROM (
            SELECT *, dense_rank() OVER (PARTITION BY source_year, source_file ORDER BY fetched_at) AS version
            FROM hv_reissued_trips
            UNION ALL SELECT *, NULL, 0 FROM hv_trips)
        GROUP BY ALL),
    versions AS (
        SELECT new.source_year, new.source_file, new.version, new.fetched_at, sum(new.n) AS total,
            sum(least(new.n, coalesce(old.n, 0))) AS kept
        FROM copies new LEFT JOIN copies old
            ON old.source_year = new.source_year AND old.source_file = new.source_file
            AND old.version = new.version - 1 AND old.trip IS NOT DISTINCT FROM new.trip
        GROUP BY ALL)
    SELECT source_year, source_file, fetched_at, kept::BIGINT AS kept_rows,
        (lag(total, 1, 0) OVER (PARTITION BY source_year, source_file ORDER BY version) - kept)::BIGINT
            AS removed_rows,
        (total - kept)::BIGINT AS added_rows
    FROM versions QUALIFY version > 0"""


def cross_service_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find for-hire records that also appear as high-volume trips and are therefore double-counted in the lake."""
    return duplicates.reported_twice(
        read_trips(spark, data_dir, FHV_TRIPS), read_trips(spark, data_dir, HV_TRIPS)
    )


CROSS_SERVICE_DUPLICATES_SQL = f"""
    WITH fhv AS (SELECT row_number() OVER () AS id, {sql.BASE} AS base, * FROM fhv_trips),
    hv AS (SELECT {sql.BASE} AS base, pulocationid, pickup_datetime AS other_pickup FROM hv_trips),
    pairs AS (
        SELECT *, abs(epoch_us(pickup_datetime) - epoch_us(other_pickup)) / 1e6 AS gap
        FROM fhv JOIN hv USING (base, pulocationid))
    SELECT source_file, base, pickup_datetime, pulocationid, count(*) AS match_count, min(gap) AS nearest_seconds
    FROM pairs WHERE gap <= 60 GROUP BY id, source_file, base, pickup_datetime, pulocationid"""


def locate_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write legacy yellow taxi trips with zone IDs added, then count the written trips by year and zone pair."""
    layouts = read_layouts(spark, data_dir, COORDINATE_LAYOUTS)
    zones = read_zones(spark, data_dir)
    zoned_trips = curation.save_trips_with_zones(
        layouts, zones, new_folder(spark, "curated")
    )
    return zoned_trips.groupBy("source_year", "pulocationid", "dolocationid").agg(
        F.count("*").alias("trip_count")
    )


LOCATE_LEGACY_TRIPS_SQL = """
    WITH trips AS (
        SELECT source_year, start_lon, start_lat, end_lon, end_lat FROM yellow_trips_2009
        UNION ALL SELECT source_year, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
        FROM yellow_trips_2010),
    points AS (SELECT start_lon AS x, start_lat AS y FROM trips UNION SELECT end_lon, end_lat FROM trips),
    edges AS (
        SELECT location_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
        FROM taxi_zones WHERE len(boundary) >= 3),
    sound AS (
        SELECT * FROM edges
        QUALIFY bool_and(coalesce(isfinite(a.lon) AND isfinite(a.lat), false)) OVER (PARTITION BY location_id)),
    inside AS (
        SELECT x, y, location_id
        FROM points JOIN sound ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
        WHERE isfinite(x) AND x < a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)
        GROUP BY ALL HAVING count(*) % 2 = 1),
    located AS (SELECT x, y, min(location_id) AS location_id FROM inside GROUP BY ALL)
    SELECT source_year, pickup.location_id AS pulocationid, dropoff.location_id AS dolocationid,
        count(*) AS trip_count
    FROM trips
        LEFT JOIN located pickup ON pickup.x = start_lon AND pickup.y = start_lat
        LEFT JOIN located dropoff ON dropoff.x = end_lon AND dropoff.y = end_lat
    GROUP BY ALL"""


def repair_trip_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-volume trips with imputed distances; return recorded miles, repaired miles and their source."""
    repaired = curation.save_repaired_trips(
        read_trips(spark, data_dir, HV_TRIPS), new_folder(spark, "curated")
    )
    trip_columns = [
        "source_year",
        "source_file",
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_miles",
    ]
    return repaired.select(*trip_columns, "repaired_miles", "miles_source")


REPAIR_TRIP_MILES_SQL = """
    WITH medians AS (
        SELECT *, median(usable) OVER () AS overall,
            CASE WHEN pulocationid IS NOT NULL THEN median(usable) OVER (PARTITION BY pulocationid) END AS by_zone,
            CASE WHEN pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                THEN median(usable) OVER (PARTITION BY pulocationid, dolocationid) END AS by_route
        FROM (SELECT *, CASE WHEN trip_miles > 0 AND trip_miles <= 100 THEN trip_miles END AS usable FROM hv_trips))
    SELECT source_year, source_file, pickup_datetime, pulocationid, dolocationid, trip_miles,
        coalesce(usable, by_route, by_zone, overall) AS repaired_miles,
        CASE WHEN usable IS NOT NULL THEN 'recorded' WHEN by_route IS NOT NULL THEN 'route'
            WHEN by_zone IS NOT NULL THEN 'zone' WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS miles_source
    FROM medians"""


def compact_trips_by_time(
    spark: SparkSession, data_dir: str, files: int = 32, least_rows: int = 1000
) -> DataFrame:
    """Compact high-volume trips into files of bounded size, sorted by pickup time, and return the file index."""
    trips = read_trips(spark, data_dir, HV_TRIPS)
    rows_per_file = max(math.ceil(trips.count() / files), least_rows)
    return compact_by_time(trips, new_folder(spark, "compacted"), rows_per_file).drop(
        "file_name"
    )
