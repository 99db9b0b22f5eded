"""Data lake scan and inventory queries."""

from pyspark.sql import DataFrame, SparkSession

from curbline.layouts import (
    FHV_TRIPS,
    GREEN_TRIPS,
    TRIP_LAYOUTS,
    YELLOW_LAYOUTS,
    YELLOW_TRIPS,
)
from curbline.operators import inventory
from curbline.operators.roles import PICKUP
from curbline.plans import sql_parts as sql
from curbline.plans.staging import lake_footers, create_persistent_lake
from curbline.services import FOR_HIRE, GREEN, YELLOW
from curbline.sources.lake import scan_years
from curbline.sources.lake_writer import write_monthly_files


def scan_service_year(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Read one year of monthly yellow taxi files, deriving the source metadata columns from the file paths."""
    return create_persistent_lake(
        spark, data_dir, [YELLOW_TRIPS], write=write_monthly_files
    ).scan(YELLOW.name, year)


SCAN_SERVICE_YEAR_SQL = (
    "SELECT 'YellowTaxi' AS service, * FROM yellow_trips WHERE source_year = 2019"
)


def scan_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly green taxi files for all years into one DataFrame."""
    return create_persistent_lake(
        spark, data_dir, [GREEN_TRIPS], write=write_monthly_files
    ).scan(GREEN.name)


SCAN_SERVICE_SQL = "SELECT 'GreenTaxi' AS service, * FROM green_trips"


def scan_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Read one year of monthly for-hire files from a directory of year partitions, independently of other services."""
    lake = create_persistent_lake(
        spark, data_dir, [FHV_TRIPS], write=write_monthly_files
    )
    return scan_years(spark, f"{lake.root}/{FOR_HIRE.name}", year)


SCAN_YEAR_SQL = "SELECT * FROM fhv_trips WHERE source_year = 2019"


def lake_row_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per service and for the whole lake."""
    return inventory.count_rows_by_service(lake_footers(spark, data_dir, TRIP_LAYOUTS))


LAKE_ROW_CENSUS_SQL = f"""
    WITH trips AS ({sql.TRIP_DAYS})
    SELECT service, count(source_year) AS row_count FROM {sql.SERVICE_YEARS} LEFT JOIN trips USING (service)
    GROUP BY service
    UNION ALL SELECT 'Total', count(*) FROM trips"""


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every monthly file in the lake with its row count and file size, in directory order."""
    return inventory.file_inventory(
        lake_footers(spark, data_dir, TRIP_LAYOUTS, write=write_monthly_files)
    )


def monthly_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each service's expected monthly files as ``missing``, ``short`` (possibly truncated) or ``fine``."""
    footers = lake_footers(
        spark, data_dir, TRIP_LAYOUTS, write=write_monthly_files, columns=PICKUP
    )
    return inventory.audit_months(footers)


MONTHLY_FILE_AUDIT_SQL = f"""
    WITH expected AS (
        SELECT service, unnest(generate_series(make_date(first_year, 1, 1), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
            AS file_month
        FROM {sql.SERVICE_YEARS}),
    months AS (
        SELECT expected.service, file_month, count(source_file) AS row_count
        FROM expected LEFT JOIN ({sql.TRIP_DAYS}) trips
            ON trips.service = expected.service AND right(source_file, 15) = strftime(file_month, '%Y-%m.parquet')
        GROUP BY ALL)
    SELECT *,
        median(nullif(row_count, 0)) OVER (
            PARTITION BY service ORDER BY file_month ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS usual_rows,
        CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < usual_rows / 2 THEN 'short' ELSE 'fine' END AS verdict
    FROM months"""


def schema_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored columns and their types for each service and source year."""
    return inventory.schemas_by_year(lake_footers(spark, data_dir, TRIP_LAYOUTS))


SCHEMA_BY_YEAR_SQL = " UNION ".join(
    f"""SELECT '{layout.service}' AS service, source_year, CAST(cid AS INT) AS position, name AS column_name,
        CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(type) END AS data_type
    FROM (SELECT DISTINCT source_year FROM {layout.table})
    JOIN pragma_table_info('{layout.table}') ON name NOT IN ('source_year', 'source_file')"""
    for layout in TRIP_LAYOUTS
)


def schema_drift_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yellow taxi columns that were added, were removed or changed type between consecutive source years."""
    schemas = inventory.schemas_by_year(lake_footers(spark, data_dir, YELLOW_LAYOUTS))
    return inventory.schema_changes(schemas).drop("service")


SCHEMA_DRIFT_CHANGES_SQL = f"""
    WITH fields AS (
        SELECT DISTINCT source_year AS held_in, lower(column_name) AS column_name, data_type
        FROM ({SCHEMA_BY_YEAR_SQL}) WHERE service = 'YellowTaxi'),
    steps AS (
        SELECT held_in AS source_year, lag(held_in) OVER (ORDER BY held_in) AS previous_year
        FROM (SELECT DISTINCT held_in FROM fields) QUALIFY previous_year IS NOT NULL)
    SELECT source_year, previous_year, column_name, data_type,
        CASE WHEN min(held_in) = source_year THEN 'added' ELSE 'removed' END AS change
    FROM steps JOIN fields ON held_in IN (source_year, previous_year)
    GROUP BY source_year, previous_year, column_name, data_type HAVING count(*) = 1"""
