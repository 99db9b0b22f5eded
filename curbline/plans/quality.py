"""Data quality checks for nulls, date coverage, code values and amounts."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs.profiling import save_null_profiles
from curbline.layouts import (
    COORDINATE_LAYOUTS,
    FHV_TRIPS,
    HV_TRIPS,
    YELLOW_LAYOUTS,
    YELLOW_TRIPS,
    YELLOW_TRIPS_2009,
)
from curbline.operators import audits, coverage, drift, profiles
from curbline.operators.normalize import normalize
from curbline.operators.roles import PICKUP, trip_days
from curbline.operators.spatial import city_bounding_box
from curbline.plans import sql_parts as sql
from curbline.plans.staging import create_persistent_lake, temporary_lake
from curbline.services import YELLOW
from curbline.sources.tables import read_layouts, read_trips, read_zones
from curbline.sources.workspace import new_folder


def hv_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the null count of each high-volume column."""
    return profiles.null_profile(read_trips(spark, data_dir, HV_TRIPS))


HV_NULL_PROFILE_SQL = "SELECT {} FROM hv_trips".format(
    ", ".join(
        f"count(*) FILTER ({column} IS NULL) AS {column}" for column in HV_TRIPS.columns
    )
)


def yellow_null_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV of null counts per yellow taxi year partition and read the results back."""
    with temporary_lake(spark, data_dir, YELLOW_LAYOUTS) as lake_root:
        return save_null_profiles(
            spark, lake_root, YELLOW.years, new_folder(spark, "profiles")
        )


YELLOW_NULL_PROFILE_BY_YEAR_SQL = """
    SELECT source_year, column_name, count(*) FILTER (is_null) AS null_count, count(*) AS row_count
    FROM ({}) WHERE source_year BETWEEN 2009 AND 2024 GROUP BY ALL""".format(
    " UNION ALL ".join(
        f"SELECT source_year, '{column}' AS column_name, {column} IS NULL AS is_null FROM {layout.table}"
        for layout in YELLOW_LAYOUTS
        for column in layout.columns
    )
)


def null_rate_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates across consecutive high-volume files to detect columns that start or stop being populated."""
    return profiles.null_rate_shifts(read_trips(spark, data_dir, HV_TRIPS))


NULL_RATE_SHIFTS_SQL = """
    SELECT source_file, column_name, missing / total AS null_share, lag(missing / total) OVER files AS previous_share,
        coalesce(4 * abs(missing * lag(total) OVER files - total * lag(missing) OVER files)
            > total * lag(total) OVER files, false) AS shifted
    FROM ({}) WINDOW files AS (PARTITION BY column_name ORDER BY source_file)""".format(
    " UNION ALL ".join(
        f"""SELECT source_file, '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS missing,
        count(*) AS total FROM hv_trips GROUP BY source_file"""
        for column in HV_TRIPS.columns
    )
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile distance and monetary columns per year: finite and distinct counts, min, max, mean and stddev."""
    return profiles.numeric_profile(read_trips(spark, data_dir, HV_TRIPS))


COLUMN_PROFILE_SQL = """
    SELECT source_year, column_name, count(amount) AS finite_count, count(*) - count(amount) AS unusable_count,
        count(DISTINCT amount) AS distinct_count, min(amount) AS min_value, max(amount) AS max_value,
        avg(amount) AS mean_value, stddev_samp(amount) AS std_dev
    FROM ({}) GROUP BY ALL""".format(
    " UNION ALL ".join(
        f"SELECT source_year, '{column}' AS column_name, {sql.finite(column)} AS amount FROM hv_trips"
        for column in profiles.HV_MEASURES
    )
)


def pickup_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2009 yellow taxi layout's pickup timestamp strings with their parsed year, month and day."""
    return coverage.date_parts(
        read_trips(spark, data_dir, YELLOW_TRIPS_2009), "trip_pickup_datetime"
    )


PICKUP_DATE_PARTS_SQL = f"""
    SELECT trip_pickup_datetime, year(pickup)::INT AS year, month(pickup)::INT AS month, day(pickup)::INT AS day
    FROM (SELECT trip_pickup_datetime, {sql.parse_date("trip_pickup_datetime")} AS pickup FROM yellow_trips_2009)"""


def calendar_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow taxi trips by month and day of month across all year partitions, with null dates first."""
    layouts = create_persistent_lake(
        spark, data_dir, YELLOW_LAYOUTS, columns=PICKUP
    ).layouts(YELLOW.name)
    return coverage.calendar_histogram(trip_days(layouts))


CALENDAR_HISTOGRAM_SQL = f"""
    SELECT month(pickup)::INT AS month, day(pickup)::INT AS day, count(*) AS count
    FROM ({sql.TRIP_DAYS}) WHERE service = 'YellowTaxi' GROUP BY ALL ORDER BY month NULLS FIRST, day"""


def calendar_histogram_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow taxi trips by month and day of month, excluding null dates."""
    return coverage.calendar_histogram(
        trip_days(read_layouts(spark, data_dir, YELLOW_LAYOUTS)), keep_undated=False
    )


CALENDAR_HISTOGRAM_VALID_SQL = (
    f"SELECT * FROM ({CALENDAR_HISTOGRAM_SQL}) WHERE month IS NOT NULL"
)


def calendar_histogram_preview(
    spark: SparkSession, data_dir: str, lines: int = 20
) -> DataFrame:
    """Return the first rows of the 2009 yellow taxi layout's calendar histogram. Counts cover the whole table."""
    return coverage.calendar_histogram(
        trip_days(read_trips(spark, data_dir, YELLOW_TRIPS_2009))
    ).limit(lines)


CALENDAR_HISTOGRAM_PREVIEW_SQL = f"""
    SELECT month, day, count(*) AS count FROM ({PICKUP_DATE_PARTS_SQL})
    GROUP BY ALL ORDER BY month NULLS FIRST, day LIMIT 20"""


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a service has no trips, for example due to outages or missing downloads."""
    return coverage.find_date_gaps(trip_days(read_layouts(spark, data_dir)))


MISSING_DAY_RUNS_SQL = f"""
    WITH expected AS (
        SELECT service, unnest(generate_series(make_date(first_year, 1, 1), DATE '2024-12-31', INTERVAL 1 DAY))::DATE
            AS pickup
        FROM {sql.SERVICE_YEARS}),
    missing AS (
        SELECT service, pickup, pickup - (row_number() OVER (PARTITION BY service ORDER BY pickup))::INT AS run
        FROM expected ANTI JOIN ({sql.TRIP_DAYS}) USING (service, pickup))
    SELECT service, min(pickup) AS gap_start, max(pickup) AS gap_end, count(*)::INT AS gap_days
    FROM missing GROUP BY service, run"""


def stray_dates_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each monthly file whose pickup date is null or outside the file's month."""
    return coverage.count_date_mismatches_by_file(
        trip_days(read_layouts(spark, data_dir))
    )


STRAY_DATES_BY_FILE_SQL = f"""
    WITH trips AS (
        SELECT *, CASE WHEN ends_with(source_file, '.parquet')
            THEN {sql.parse_date("left(right(source_file, 15), 7) || '-01'")} END AS file_month
        FROM ({sql.TRIP_DAYS}))
    SELECT service, source_year, source_file, count(*) AS row_count, count(*) - count(pickup) AS undated_count,
        CASE WHEN file_month IS NOT NULL THEN count(*) FILTER (pickup < file_month) END AS before_count,
        CASE WHEN file_month IS NOT NULL THEN count(*) FILTER (pickup > last_day(file_month)) END AS after_count,
        min(pickup) AS first_day, max(pickup) AS last_day
    FROM trips GROUP BY service, source_year, source_file, file_month"""


def code_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in categorical yellow taxi columns that the data dictionary does not allow."""
    return audits.find_domain_violations(read_trips(spark, data_dir, YELLOW_TRIPS))


CODE_DOMAIN_AUDIT_SQL = """
    SELECT column_name, bad_value, count(*) AS row_count, min(source_year) AS first_year,
        max(source_year) AS last_year
    FROM (
        SELECT source_year, 'vendorid' AS column_name, vendorid::VARCHAR AS bad_value
            FROM yellow_trips WHERE vendorid NOT IN (1, 2)
        UNION ALL SELECT source_year, 'ratecodeid', ratecodeid::VARCHAR
            FROM yellow_trips WHERE ratecodeid NOT BETWEEN 1 AND 6
        UNION ALL SELECT source_year, 'payment_type', payment_type::VARCHAR
            FROM yellow_trips WHERE payment_type NOT BETWEEN 1 AND 6
        UNION ALL SELECT source_year, 'store_and_fwd_flag', store_and_fwd_flag
            FROM yellow_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N'))
    GROUP BY ALL"""


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yellow taxi fare totals against the sum of their components, per year and meter vendor."""
    return audits.reconcile_totals(read_trips(spark, data_dir, YELLOW_TRIPS))


FARE_TOTAL_RECONCILIATION_SQL = """
    SELECT source_year, vendorid, count(*) AS checked_count, count(*) FILTER (gap > 0.005) AS mismatch_count,
        coalesce(sum(gap) FILTER (gap > 0.005), 0) AS gap_total
    FROM (SELECT source_year, vendorid, abs(total_amount - ({})) AS gap FROM yellow_trips WHERE isfinite(total_amount))
    GROUP BY ALL""".format(
    " + ".join(
        f"coalesce({sql.finite(column)}, 0)" for column in audits.FARE_COMPONENTS
    )
)


def airport_fee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that yellow taxi trips are charged the flat airport fee if and only if the pickup is at an airport."""
    return audits.audit_airport_fees(
        read_trips(spark, data_dir, YELLOW_TRIPS), read_zones(spark, data_dir)
    )


AIRPORT_FEE_AUDIT_SQL = f"""
    WITH trips AS (
        SELECT source_year, coalesce(service_zone = 'Airport', false) AS at_airport,
            {sql.finite("airport_fee")} - CASE WHEN at_airport THEN 1.25 ELSE 0 END AS excess
        FROM yellow_trips LEFT JOIN taxi_zones ON pulocationid = location_id)
    SELECT source_year, at_airport,
        CASE WHEN excess < -0.005 THEN 'under' WHEN excess > 0.005 THEN 'over'
            WHEN excess IS NULL THEN 'unreported' ELSE 'correct' END AS verdict,
        count(*) AS trip_count
    FROM trips GROUP BY ALL"""


def trip_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-volume trips with inconsistent timestamps or reported durations, per operator and year."""
    return audits.audit_timelines(read_trips(spark, data_dir, HV_TRIPS))


TRIP_TIMELINE_AUDIT_SQL = """
    SELECT hvfhs_license_num, source_year, count(*) AS trip_count,
        count(*) FILTER (request_datetime > pickup_datetime) AS requested_after_pickup,
        count(*) FILTER (on_scene_datetime > pickup_datetime) AS arrived_after_pickup,
        count(*) FILTER (seconds <= 0) AS ended_too_early, count(*) FILTER (seconds > 86400) AS lasted_over_a_day,
        count(*) FILTER (trip_time NOT BETWEEN seconds - 60 AND seconds + 60) AS wrong_trip_time
    FROM (SELECT *, (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS seconds FROM hv_trips)
    GROUP BY ALL"""


def shared_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find for-hire bases with an implausibly high rate of trips flagged as shared."""
    return audits.find_overflagging_bases(read_trips(spark, data_dir, FHV_TRIPS))


SHARED_FLAG_AUDIT_SQL = f"""
    WITH bases AS (
        SELECT {sql.BASE} AS base, count(*) AS trip_count, count(*) FILTER (sr_flag = 1) AS shared_count
        FROM fhv_trips WHERE base IS NOT NULL GROUP BY base),
    rates AS (
        SELECT this.*, this.shared_count / this.trip_count AS shared_rate,
            sum(other.shared_count) / sum(other.trip_count) AS others_rate
        FROM bases this JOIN bases other ON this.base <> other.base GROUP BY ALL)
    SELECT * FROM rates
    WHERE shared_rate >= 3 * others_rate
        AND shared_rate - others_rate > 5 * sqrt(others_rate * (1 - others_rate) / trip_count)"""


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coordinates in the legacy yellow taxi layouts by category, such as in-city, zero or swapped."""
    trips = normalize(read_layouts(spark, data_dir, COORDINATE_LAYOUTS))
    return audits.audit_coordinates(
        trips, city_bounding_box(read_zones(spark, data_dir))
    )


COORDINATE_AUDIT_SQL = """
    WITH points(source_year, trip_end, x, y) AS (
        SELECT source_year, 'pickup', start_lon, start_lat FROM yellow_trips_2009
        UNION ALL SELECT source_year, 'dropoff', end_lon, end_lat FROM yellow_trips_2009
        UNION ALL SELECT source_year, 'pickup', pickup_longitude, pickup_latitude FROM yellow_trips_2010
        UNION ALL SELECT source_year, 'dropoff', dropoff_longitude, dropoff_latitude FROM yellow_trips_2010),
    city AS (
        SELECT min(lon) AS west, max(lon) AS east, min(lat) AS south, max(lat) AS north
        FROM (SELECT unnest(boundary, recursive := true) FROM taxi_zones) WHERE isfinite(lon) AND isfinite(lat))
    SELECT source_year, trip_end,
        CASE WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'missing'
            WHEN x = 0 AND y = 0 THEN 'zero'
            WHEN x BETWEEN west AND east AND y BETWEEN south AND north THEN 'in_city'
            WHEN y BETWEEN west AND east AND x BETWEEN south AND north THEN 'swapped'
            WHEN abs(x) > 180 OR abs(y) > 90 THEN 'off_globe' ELSE 'elsewhere' END AS verdict,
        count(*) AS point_count
    FROM points LEFT JOIN city ON true GROUP BY ALL"""


def value_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in distance, duration, fare and pay between consecutive high-volume files."""
    measures = ["trip_miles", "trip_time", "base_passenger_fare", "driver_pay"]
    return drift.drift_between_files(read_trips(spark, data_dir, HV_TRIPS), measures)


VALUE_DRIFT_BY_FILE_SQL = """
    WITH measured AS (
        SELECT * FROM (
            UNPIVOT (
                SELECT source_file, trip_miles, trip_time::DOUBLE AS trip_time, base_passenger_fare, driver_pay
                FROM hv_trips)
            ON trip_miles, trip_time, base_passenger_fare, driver_pay INTO NAME measure VALUE amount)
        WHERE isfinite(amount)),
    files AS (
        SELECT source_file, measure, count(*) AS value_count, lag(source_file) OVER in_order AS previous_file,
            lag(count(*)) OVER in_order AS previous_count
        FROM measured GROUP BY source_file, measure WINDOW in_order AS (PARTITION BY measure ORDER BY source_file)),
    gaps AS (
        SELECT files.*, abs(
            count(*) FILTER (measured.source_file = files.source_file) OVER up_to / value_count
            - count(*) FILTER (measured.source_file = previous_file) OVER up_to / previous_count) AS gap
        FROM files JOIN measured
            ON measured.measure = files.measure AND measured.source_file IN (files.source_file, previous_file)
        WINDOW up_to AS (PARTITION BY files.source_file, files.measure ORDER BY amount))
    SELECT source_file, measure, value_count, previous_file, max(gap) AS drift FROM gaps GROUP BY ALL"""
