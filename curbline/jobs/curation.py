"""Transform raw trips into curated tables. Rerunning a job overwrites its own tables under ``output``."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from curbline.layouts import HV_TRIPS
from curbline.operators.duplicates import distinct_trips
from curbline.operators.normalize import normalize
from curbline.operators.repair import with_repaired_miles
from curbline.operators.roles import unify_trips
from curbline.operators.spatial import with_zones
from curbline.operators.validation import VALID, require_columns, with_hv_verdicts
from curbline.services import YELLOW
from curbline.sources.lake import Lake, Years
from curbline.sources.tables import save_table, overwrite_year_partitions


def save_normalized_trips(
    spark: SparkSession,
    lake_root: str,
    years: Years,
    output: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Save yellow taxi trips in the canonical schema and return the full ``normalized_trips`` table.

    Only the year partitions that were read are overwritten. ``aliases`` maps additional column names to schema fields.
    """
    lake = Lake(spark, lake_root)
    source_years = [folder.year for folder in lake.year_folders(YELLOW.name, years)]
    return overwrite_year_partitions(
        normalize(lake.layouts(YELLOW.name, source_years), aliases),
        output,
        "normalized_trips",
        source_years,
    )


def save_validated_trips(
    trip_dfs: Sequence[DataFrame], zones: DataFrame, output: str
) -> DataFrame:
    """Split high-volume trips into clean and quarantined records, and return row counts by source year and verdict.

    The ``outcome=clean`` and ``outcome=quarantine`` partitions of ``validated_trips`` are written in a single pass.
    A missing column or type mismatch in any input DataFrame fails the job before anything is written.
    """
    for trips in trip_dfs:
        require_columns(trips, HV_TRIPS.schema)
    trips = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), trip_dfs
    )
    outcome = F.when(F.col("verdict") == VALID, "clean").otherwise("quarantine")
    validated_df = with_hv_verdicts(trips, zones).withColumn("outcome", outcome)
    saved_df = save_table(
        validated_df, output, "validated_trips", ["outcome", "source_year"]
    )
    return saved_df.groupBy("source_year", "verdict").agg(
        F.count("*").alias("row_count")
    )


def save_repaired_trips(trips: DataFrame, output: str) -> DataFrame:
    """Save all high-volume trips with ``repaired_miles`` and ``miles_source`` added, and return the table."""
    return save_table(
        with_repaired_miles(trips), output, "repaired_trips", ["source_year"]
    )


def save_deduplicated_trips(trips: DataFrame, output: str) -> DataFrame:
    """Deduplicate trips, save each in the year partition of its first occurrence, and return the table."""
    return save_table(distinct_trips(trips), output, "distinct_trips", ["source_year"])


def save_unified_trips(trip_dfs: Sequence[DataFrame], output: str) -> DataFrame:
    """Save trips from all services as one table, partitioned by service and actual pickup year.

    Trips are scanned once and rebalanced on the partition columns, since every task would otherwise write small files
    for outlier dates. The job fails if the source and target row counts differ.
    """
    partition_cols = ["service", "pickup_year"]
    trips = unify_trips(trip_dfs)
    observation = Observation()
    observed_df = trips.hint("rebalance", *partition_cols).observe(
        observation, F.count("*").alias("rows")
    )
    saved_df = save_table(observed_df, output, "unified_trips", partition_cols)
    # Task retries can inflate the observed row count, so confirm a mismatch with a separate count.
    if (rows_written := saved_df.count()) != observation.get.get(
        "rows"
    ) and rows_written != (rows_read := trips.count()):
        raise RuntimeError(f"read {rows_read} trips but stored {rows_written}")
    return saved_df


def save_trips_with_zones(
    trip_dfs: Sequence[DataFrame], zones: DataFrame, output: str
) -> DataFrame:
    """Normalize coordinate-only yellow taxi trips, add pickup and dropoff zone ids, then save and return the table."""
    trips_with_zones = with_zones(
        normalize(trip_dfs, keep=["source_year", "source_file"]), zones
    )
    return save_table(trips_with_zones, output, "located_trips", ["source_year"])
