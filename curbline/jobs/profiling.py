"""Save yearly profiles of the trip data. A rerun overwrites only the year partitions that it reads."""

from pyspark.sql import DataFrame, SparkSession

from curbline.operators.profiles import null_counts_by_year
from curbline.operators.sketches import route_estimates, route_sketches
from curbline.services import YELLOW
from curbline.sources.csv_reports import CsvReport
from curbline.sources.lake import Lake, Years
from curbline.sources.tables import overwrite_year_partitions

NULL_PROFILES = CsvReport(
    "null_profiles",
    "source_year int, column_name string, null_count bigint, row_count bigint",
    sorted_by=("column_name",),
    one_per=("source_year",),
)


def save_null_profiles(
    spark: SparkSession,
    lake_root: str,
    years: Years,
    output: str,
    service: str = YELLOW.name,
) -> DataFrame:
    """Save one CSV of null counts per requested year partition, and return all saved profiles."""
    lake = Lake(spark, lake_root)
    source_years = [folder.year for folder in lake.year_folders(service, years)]
    NULL_PROFILES.write(
        null_counts_by_year(lake.layouts(service, source_years)),
        output,
        [(year,) for year in source_years],
    )
    return NULL_PROFILES.read(spark, output)


def save_route_sketches(trips: DataFrame, output: str) -> DataFrame:
    """Save a route sketch per base and year, and estimate distinct route counts from all saved sketches."""
    return route_estimates(
        overwrite_year_partitions(route_sketches(trips), output, "route_sketches")
    )
