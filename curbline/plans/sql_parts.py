"""DuckDB SQL fragments shared across queries."""


def parse_date(column: str) -> str:
    date_expr = f"split_part({column}, ' ', 1)"
    return f"CAST({_strict_strptime(date_expr, '%Y-%m-%d')} AS DATE)"


def parse_timestamp(column: str) -> str:
    return _strict_strptime(column, "%Y-%m-%d %H:%M:%S")


def _strict_strptime(expr: str, pattern: str) -> str:
    """Build SQL that parses a timestamp, yielding NULL unless it round-trips to the original string."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def finite(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def is_set(flag: str) -> str:
    return f"trim({flag}, ' ') IN ('Y', 'y')"


def daily_count(ts_col: str, alias: str) -> str:
    return f"SELECT {ts_col}::DATE AS pickup, count(*) AS {alias} FROM hv_trips WHERE {ts_col} IS NOT NULL GROUP BY ALL"


def daily_report(trip_days_sql: str, *keys: str) -> str:
    """Build the daily report SQL over a query shaped like ``TRIP_DAYS``, using separate aggregates and left joins."""
    keys_sql = "".join(f"{key}, " for key in keys)
    return f"""
        WITH days AS ({trip_days_sql}),
        pickups AS (
            SELECT {keys_sql}pickup, count(*) AS trip_count, avg({finite("miles")}) AS average_miles
            FROM days WHERE pickup IS NOT NULL GROUP BY ALL),
        requests AS (SELECT {keys_sql}request AS pickup, count(*) AS request_count FROM days GROUP BY {keys_sql}request),
        dropoffs AS (SELECT {keys_sql}dropoff AS pickup, count(*) AS drop_count FROM days GROUP BY {keys_sql}dropoff)
        SELECT {keys_sql}dayname(pickup) AS week, CAST(dayofweek(pickup) + 1 AS INT) AS week_number, pickup,
            trip_count, request_count, drop_count, average_miles
        FROM pickups LEFT JOIN requests USING ({keys_sql}pickup) LEFT JOIN dropoffs USING ({keys_sql}pickup)"""


BASE = "upper(nullif(trim(dispatching_base_num, ' '), ''))"

HV_DAYS = """
    SELECT 'HighVolume' AS service, source_year, source_file, pickup_datetime::DATE AS pickup,
        request_datetime::DATE AS request, dropoff_datetime::DATE AS dropoff, trip_miles AS miles
    FROM hv_trips"""

TRIP_DAYS = f"""{HV_DAYS}
    UNION ALL SELECT 'YellowTaxi', source_year, source_file, {parse_date("trip_pickup_datetime")}, NULL,
        {parse_date("trip_dropoff_datetime")}, trip_distance FROM yellow_trips_2009
    UNION ALL SELECT 'YellowTaxi', source_year, source_file, {parse_date("pickup_datetime")}, NULL,
        {parse_date("dropoff_datetime")}, trip_distance FROM yellow_trips_2010
    UNION ALL SELECT 'YellowTaxi', source_year, source_file, tpep_pickup_datetime::DATE, NULL,
        tpep_dropoff_datetime::DATE, trip_distance FROM yellow_trips
    UNION ALL SELECT 'GreenTaxi', source_year, source_file, lpep_pickup_datetime::DATE, NULL,
        lpep_dropoff_datetime::DATE, trip_distance FROM green_trips
    UNION ALL SELECT 'For-HireVehicle', source_year, source_file, pickup_datetime::DATE, NULL,
        dropoff_datetime::DATE, NULL FROM fhv_trips"""

TRIP_ROUTES = """
    SELECT 'HighVolume' AS service, source_year, pulocationid, dolocationid FROM hv_trips
    UNION ALL SELECT 'YellowTaxi', source_year, pulocationid, dolocationid FROM yellow_trips
    UNION ALL SELECT 'GreenTaxi', source_year, pulocationid, dolocationid FROM green_trips
    UNION ALL SELECT 'For-HireVehicle', source_year, pulocationid, dolocationid FROM fhv_trips"""

SERVICE_YEARS = """
    (VALUES ('HighVolume', 2019), ('YellowTaxi', 2009), ('GreenTaxi', 2014), ('For-HireVehicle', 2015))
    AS services(service, first_year)"""
