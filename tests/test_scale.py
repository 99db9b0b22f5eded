"""Tests for query plan properties that affect scalability on a large cluster."""

import re
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from curbline.layouts import HV_TRIPS
from curbline.operators import duplicates, fleet, market, profiles
from curbline.operators.frames import replicate_rows
from curbline.operators.sampling import stratified_sample
from curbline.operators.time_joins import count_nearby
from curbline.plans.catalog import QUERIES, equivalent_sql
from curbline.sources import workspace
from curbline.sources.tables import read_trips
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    get_physical_plan,
    write_parquet,
)


def get_scanned_columns(plan: str) -> list[set[str]]:
    """Return the columns read by each scan in a plan."""
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_daily_report_uses_single_pruned_scan_without_joins_or_python_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(QUERIES["daily_report"](spark, sample_dir))
    expected_columns = {
        "source_year",
        "request_datetime",
        "pickup_datetime",
        "dropoff_datetime",
        "trip_miles",
    }
    assert get_scanned_columns(plan) == [expected_columns]
    assert not re.search("Join|Python|Arrow", plan)


def test_calendar_queries_scan_only_pickup_time_per_layout(spark, sample_dir):
    scans = get_scanned_columns(
        get_physical_plan(QUERIES["monthly_service_share"](spark, sample_dir))
    )
    assert len(scans) == 6 and all(
        column.endswith("pickup_datetime") for (column,) in scans
    )


@pytest.mark.parametrize(
    ("name", "source", "scans"),
    [
        ("validate_hv_trips", "hv_trips.parquet", 1),
        ("unify_trip_services", "hv_trips.parquet", 1),
        ("daily_series_join", "hv_trips.parquet", 1),
        ("fare_price_index", "hv_trips.parquet", 1),
        ("value_drift_by_file", "hv_trips.parquet", 1),
        ("repair_trip_miles", "hv_trips.parquet", 2),
        ("peak_concurrent_trips", "hv_trips.parquet", 2),
        ("stream_yellow_ingest", "delivery-1", 1),
    ],
)
def test_jobs_avoid_redundant_trip_scans(
    spark, awkward_dir, configure, name, source, scans
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_dir)))
    assert len(re.findall(f"Location: .*/{source}", "".join(plans))) == scans


def test_trip_deduplication_does_not_sort(spark, awkward_dir):
    assert "Sort" not in get_physical_plan(
        duplicates.distinct_trips(read_trips(spark, awkward_dir, HV_TRIPS))
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(QUERIES["route_time_outliers"](spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(pulocationid\).*GreaterThan\(trip_time,0\)", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "validate_hv_trips",
        "locate_legacy_trips",
        "route_time_outliers",
        "cross_service_duplicates",
        "reissued_file_changes",
        "shared_ride_chains",
        "peak_concurrent_trips",
    ],
)
def test_joins_do_not_require_broadcast(spark, awkward_dir, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    result_df = QUERIES[name](spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, awkward_dir, equivalent_sql(name))


def get_shuffle_row_counts(plan) -> list[int]:
    """Return the number of rows written by each exchange in an executed physical plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in get_shuffle_row_counts(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


@pytest.fixture(scope="module")
def one_trip_many_times(spark, tmp_path_factory):
    times = {
        "request_datetime": "2020-01-01",
        "pickup_datetime": "2020-01-01 23:50",
        "dropoff_datetime": "2020-01-02",
    }
    keys = {
        "hvfhs_license_num": "HX1",
        "dispatching_base_num": "K1",
        "pulocationid": 1,
        "dolocationid": 1,
    }
    trip = (
        times
        | keys
        | {
            "trip_miles": 1.0,
            "shared_match_flag": "Y",
            "source_year": 2020,
            "source_file": "a",
        }
    )
    path = tmp_path_factory.mktemp("copies") / "trips.parquet"
    write_parquet(path, f"{HV_TRIPS.schema}, sr_flag int", [trip] * 50_000)
    return spark.read.parquet(str(path))


@pytest.mark.parametrize(
    "operator",
    [
        duplicates.distinct_trips,
        fleet.wait_percentiles,
        fleet.net_flow,
        fleet.peak_concurrency,
        fleet.idle_gaps,
        fleet.pooled_chains,
        market.base_retention,
        profiles.numeric_profile,
        pytest.param(
            lambda df: stratified_sample(df, ["source_year"], 200),
            id="stratified_sample",
        ),
        pytest.param(
            lambda df: count_nearby(df, df, ["pulocationid"], "pickup_datetime", 60),
            id="nearby",
        ),
        pytest.param(lambda df: duplicates.reported_twice(df, df), id="reported_twice"),
    ],
)
def test_duplicate_trips_are_aggregated_before_shuffle(
    one_trip_many_times, configure, operator
):
    configure("spark.sql.adaptive.enabled", "false")
    result_df = operator(one_trip_many_times)
    assert result_df.collect()
    assert (
        0
        < max(get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan()))
        < 20
    )


def test_peak_concurrency_prunes_off_peak_timestamps_before_shuffle(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    pickups = [at("2021-01-01") + timedelta(seconds=10 * i) for i in range(5000)]
    baseline = [(pickup, pickup + timedelta(seconds=25)) for pickup in pickups]
    spike = [("2021-01-01 08:00:05", "2021-01-01 08:02:05")] * 50
    trips_df = create_df(
        spark,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
        baseline + spike,
    )
    result_df = fleet.peak_concurrency(trips_df)
    assert [(row.peak_trips, row.peak_at) for row in result_df.collect()] == [
        (53, at("2021-01-01 08:00:10"))
    ]
    assert (
        max(get_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan())) < 50
    )


def count_shuffled_time_columns(plan) -> list[int]:
    """Return the number of timestamp and interval columns in each exchange of a physical plan."""
    column_count = len(re.findall("timestamp|interval", plan.schema().catalogString()))
    children = plan.children()
    child_counts = [
        count
        for i in range(children.size())
        for count in count_shuffled_time_columns(children.apply(i))
    ]
    return (
        [column_count, *child_counts] if plan.nodeName() == "Exchange" else child_counts
    )


def test_next_pickup_query_does_not_shuffle_derivable_time_columns(
    spark, awkward_dir, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    result_df = QUERIES["dropoff_to_next_pickup"](spark, awkward_dir)
    totals_cols, window_cols, preagg_cols = count_shuffled_time_columns(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert (totals_cols, window_cols, preagg_cols) == (0, 1, 2)


def test_replicate_rows_distributes_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    counts = {"once": 1, "one part": 10, "one more": 11, "hot": 1005}
    df = replicate_rows(
        spark.createDataFrame(counts.items(), "name string, copies long"),
        "copies",
        part_rows=10,
    )
    assert dict(df.groupBy("name").count().collect()) == counts
    assert (
        len(
            {
                partition
                for name, partition in df.select(
                    "name", F.spark_partition_id()
                ).collect()
                if name == "hot"
            }
        )
        > 1
    )


def test_intermediate_tables_are_materialized_in_shared_directory(spark):
    shared_dir = (
        spark.conf.get(workspace.SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = workspace.materialize(spark.range(10), "numbers").inputFiles()
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_directory_config(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.new_folder(session, "report")
