"""Tests for streaming jobs with late-arriving files and failures before or after a commit."""

import os
from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from curbline.layouts import (
    FHV_TRIPS,
    GREEN_TRIPS,
    HV_TRIPS,
    PAGES_SCHEMA,
    YELLOW_TRIPS,
    YELLOW_TRIPS_2009,
)
from curbline.services import GREEN
from curbline.sources.batch_store import BatchStore
from curbline.streaming import activity, ingest, reports
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    list_data_files,
    create_df,
    interrupted_at,
    write_parquet,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, inbox, output):
    return lambda start_query: start_query(spark, str(inbox), output).awaitTermination()


@pytest.fixture(params=["before commit", "after commit"])
def run_with_failure(request, run):
    def fail_then_restart(start_query):
        with interrupted_at(
            BatchStore, "commit", after=request.param == "after commit"
        ):
            run(start_query)
        run(start_query)

    return fail_then_restart


def make_hv_trip(pickup, miles=None, zone=1):
    return {"pickup_datetime": pickup, "trip_miles": miles, "pulocationid": zone}


def make_fhv_trip(base, pickup):
    return {"dispatching_base_num": base, "pickup_datetime": pickup}


def test_late_rows_update_daily_report(spark, inbox, output, run, run_with_failure):
    write_parquet(
        inbox / "2020/a.parquet",
        HV_TRIPS.data_schema,
        [make_hv_trip("2020-01-05", 1.0), make_hv_trip("2088-01-01")],
    )
    run(reports.start_daily_report)
    write_parquet(
        inbox / "2020/b.parquet",
        HV_TRIPS.data_schema,
        [make_hv_trip("2020-01-05", 2.0)],
    )
    run_with_failure(reports.start_daily_report)
    write_parquet(
        inbox / "2020/c.parquet",
        HV_TRIPS.data_schema,
        [make_hv_trip("2020-01-05", 6.0)],
    )
    os.utime(inbox / "2020/c.parquet", (86_400, 86_400))
    run(reports.start_daily_report)

    assert_rows_equal(
        reports.read_daily_report(spark, output).select(
            "source_year", "pickup", "trip_count", "average_miles"
        ),
        [(2020, date(2020, 1, 5), 3, 3.0), (2020, date(2088, 1, 1), 1, None)],
    )


def test_running_totals_use_no_state_store_and_skip_empty_files(
    spark, inbox, output, run
):
    write_parquet(
        inbox / "2020/a.parquet", HV_TRIPS.data_schema, [make_hv_trip("2020-01-05")]
    )
    run(reports.start_daily_report)
    (inbox / "2020/b.parquet").touch()
    query = reports.start_daily_report(spark, str(inbox), output)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert reports.read_daily_report(spark, output).count() == 1


def test_rejects_existing_tables_without_checkpoint(spark, inbox, output):
    inbox.mkdir()
    BatchStore(spark, output, "live_daily_report").commit(0)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        reports.start_daily_report(spark, str(inbox), output)


def test_census_ingests_multiple_layouts_while_running(spark, inbox, output):
    legacy_rows = [{"trip_pickup_datetime": "null", "trip_dropoff_datetime": ""}, {}]
    write_parquet(
        inbox / "YellowTaxi/2009/a.parquet", YELLOW_TRIPS_2009.data_schema, legacy_rows
    )
    (inbox / "notes.txt").write_text("not a trip file")
    query = reports.start_census(spark, str(inbox), output, "1 second")
    try:
        query.processAllAvailable()
        write_parquet(
            inbox / "GreenTaxi/2014/_a",
            GREEN_TRIPS.data_schema,
            [{"lpep_pickup_datetime": "2014-01-01"}],
        )
        (inbox / "GreenTaxi/2014/_a").rename(inbox / "GreenTaxi/2014/a.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        reports.read_census(spark, output),
        [("YellowTaxi", 2009, 2, 1, 1), ("GreenTaxi", 2014, 1, 0, 1)],
    )


def test_every_yellow_row_is_accepted_or_quarantined_exactly_once(
    spark, inbox, output, run_with_failure
):
    def make_yellow_trip(dropoff, zone):
        return {
            "tpep_pickup_datetime": "2020-01-02",
            "tpep_dropoff_datetime": dropoff,
            "pulocationid": zone,
        }

    valid_trips = [
        make_yellow_trip("2020-01-02", 1),
        make_yellow_trip("2020-01-02", 1),
        make_yellow_trip("2020-01-03", 2),
    ]
    invalid_trips = [
        make_yellow_trip(None, 1),
        make_yellow_trip("2020-01-01", 9),
        make_yellow_trip("2020-01-03", 9),
        make_yellow_trip("2020-01-03", None),
    ]
    write_parquet(
        inbox / "2020/a b.parquet",
        YELLOW_TRIPS.data_schema,
        valid_trips + invalid_trips,
    )
    zones_df = create_df(
        spark, "location_id bigint, borough string", [(1, "North"), (2, None)]
    )
    run_with_failure(partial(ingest.start_yellow_ingest, zones=zones_df))

    accepted_df = ingest.read_accepted(spark, output)
    quarantine_df = ingest.read_quarantine(spark, output)
    assert_rows_equal(
        accepted_df.select("source_year", "source_file", "pickup_borough"),
        [(2020, "a b.parquet", borough) for borough in ("North", "North", None)],
    )
    assert quarantine_df.columns == [
        *YELLOW_TRIPS.columns,
        "source_year",
        "source_file",
        "reason",
    ]
    assert_rows_equal(
        quarantine_df.select("pulocationid", "reason"),
        [
            (1, "missing_time"),
            (9, "time_order"),
            (9, "unknown_zone"),
            (None, "unknown_zone"),
        ],
    )


def test_deduplicates_trips_across_restarts(
    spark, inbox, output, run, run_with_failure
):
    first_batch = [
        make_fhv_trip("K1", "2015-01-01"),
        make_fhv_trip("K1", "2015-01-01"),
        make_fhv_trip(None, None),
        make_fhv_trip("K1", "2088-01-01"),
    ]
    write_parquet(inbox / "2015/a.parquet", FHV_TRIPS.data_schema, first_batch)
    run(ingest.start_distinct_trips)
    write_parquet(
        inbox / "2024/b.parquet",
        FHV_TRIPS.data_schema,
        [*first_batch, make_fhv_trip("k1", "2015-01-01")],
    )
    run_with_failure(ingest.start_distinct_trips)

    assert_rows_equal(
        ingest.read_distinct_trips(spark, output).select(
            "dispatching_base_num", "pickup_datetime"
        ),
        [
            ("K1", at("2015-01-01")),
            ("k1", at("2015-01-01")),
            (None, None),
            ("K1", at("2088-01-01")),
        ],
    )


def test_zone_windows_span_files_and_exclude_invalid_rows(
    spark, inbox, output, run, run_with_failure
):
    invalid_trips = [
        make_hv_trip("2088-01-01"),
        make_hv_trip(None),
        make_hv_trip("2020-01-09", zone=None),
    ]
    write_parquet(
        inbox / "2020/trips_2020-01.parquet",
        HV_TRIPS.data_schema,
        [make_hv_trip("2020-01-01 00:00", 4.0), *invalid_trips],
    )
    run(activity.start_zone_demand)
    late_trips = [
        make_hv_trip("2019-12-31 23:30", 2.0),
        make_hv_trip("2019-12-31 23:59", NAN),
    ]
    write_parquet(
        inbox / "2019/trips_2019-12.parquet", HV_TRIPS.data_schema, late_trips
    )
    run_with_failure(activity.start_zone_demand)

    assert_rows_equal(
        activity.read_zone_demand(spark, output),
        [
            (1, at("2019-12-31 23:00"), 2, 2.0),
            (1, at("2019-12-31 23:30"), 3, 3.0),
            (1, at("2020-01-01 00:00"), 1, 4.0),
        ],
    )
    assert activity.read_excluded_trips(spark, output).count() == len(invalid_trips)


def test_late_trip_merges_two_sessions(spark, inbox, output, run, run_with_failure):
    first_batch = [
        make_fhv_trip("K1", "2020-01-01 10:00"),
        make_fhv_trip(" k1", "2020-01-03 10:00"),
        make_fhv_trip("K1", "2020-01-04 10:00:01"),
    ]
    write_parquet(
        inbox / "2020/a.parquet",
        FHV_TRIPS.data_schema,
        [*first_batch, make_fhv_trip(" ", "2020-01-01"), make_fhv_trip("K1", None)],
    )
    run(activity.start_base_sessions)
    assert activity.read_base_sessions(spark, output).count() == 3
    write_parquet(
        inbox / "2020/b.parquet",
        FHV_TRIPS.data_schema,
        [make_fhv_trip("K1", "2020-01-02 10:00")] * 2,
    )
    run_with_failure(activity.start_base_sessions)

    assert_rows_equal(
        activity.read_base_sessions(spark, output),
        [
            ("K1", at("2020-01-01 10:00"), at("2020-01-03 10:00"), 4),
            ("K1", at("2020-01-04 10:00:01"), at("2020-01-04 10:00:01"), 1),
        ],
    )


def test_links_are_queued_once_across_restarts(spark, inbox, output, run):
    for page_id, hrefs in enumerate([["a", "a", ""], ["b", "a"]]):
        links = "".join(
            f'<a title="{GREEN.title}" href="{href}"></a>' for href in hrefs
        )
        page = (
            page_id,
            "https://one.example/",
            "2024-01-01",
            f"<div class=faq-answers id=faq2020>{links}</div>",
        )
        write_parquet(inbox / f"{page_id}.parquet", PAGES_SCHEMA, [page])
        run(ingest.start_download_queue)
    assert_rows_equal(
        ingest.read_download_queue(spark, output),
        [("GreenTaxi", 2020, "a"), ("GreenTaxi", 2020, "b")],
    )


def test_drifted_column_types_are_cast_to_target_schema(spark, inbox, output, run):
    time_fields = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime string"
    trip = "2020-01-02", "2020-01-02 00:10:00"
    write_parquet(
        inbox / "2020/a.parquet",
        f"{time_fields}, PULocationID int, passenger_count bigint",
        [(*trip, 1, 2)],
    )
    write_parquet(
        inbox / "2020/b.parquet",
        f"{time_fields}, pulocationid double, RatecodeID double",
        [(*trip, 1.0, NAN)],
    )
    run(
        partial(
            ingest.start_yellow_ingest,
            zones=create_df(
                spark, "location_id bigint, borough string", [(1, "North")]
            ),
        )
    )
    accepted_df = ingest.read_accepted(spark, output).select(
        "tpep_dropoff_datetime", "passenger_count", "ratecodeid"
    )
    assert_rows_equal(
        accepted_df, [(at(trip[1]), 2.0, None), (at(trip[1]), None, None)]
    )


@pytest.mark.parametrize(
    ("start", "schema", "row", "fault"),
    [
        (reports.start_daily_report, "began timestamp_ntz", {}, "no pickup time"),
        (
            ingest.start_distinct_trips,
            GREEN_TRIPS.data_schema,
            {},
            "lacks pickup_datetime",
        ),
        (
            ingest.start_distinct_trips,
            "pickup_datetime timestamp_ntz, fee double",
            {},
            "no place for fee",
        ),
        (
            ingest.start_distinct_trips,
            "pickup_datetime double",
            {},
            "should be timestamp_ntz but is double",
        ),
        (
            ingest.start_distinct_trips,
            "pickup_datetime timestamp_ntz, sr_flag double",
            {"sr_flag": 1.5},
            "is no int",
        ),
    ],
)
def test_schema_mismatch_raises_error_with_file_name(
    inbox, run, start, schema, row, fault
):
    write_parquet(inbox / "2020/odd.parquet", schema, [row])
    with pytest.raises(Exception, match=f"cannot take .*odd.parquet: .*{fault}"):
        run(start)


def test_deduplication_uses_all_columns_of_selected_service(spark, inbox, output, run):
    write_parquet(
        inbox / "2020/a.parquet",
        GREEN_TRIPS.data_schema,
        [{"fare_amount": fare} for fare in (1.0, 2.0, 2.0)],
    )
    run(partial(ingest.start_distinct_trips, service=GREEN.name))
    assert_rows_equal(
        ingest.read_distinct_trips(spark, output, GREEN.name).select("fare_amount"),
        [(1.0,), (2.0,)],
    )


@pytest.mark.parametrize(
    ("start", "read", "stored_rows"),
    [
        (activity.start_zone_demand, activity.read_zone_demand, 400),
        (activity.start_base_sessions, activity.read_base_sessions, 200),
    ],
    ids=["windows", "sessions"],
)
def test_late_row_rewrites_only_affected_day(
    spark, tmp_path, inbox, output, run, start, read, stored_rows
):
    pickups = [at("2020-01-01 12:00") + timedelta(days=3 * step) for step in range(10)]
    historical_trips = [
        make_hv_trip(pickup, zone=i) | make_fhv_trip(f"K{i}", pickup)
        for pickup in pickups
        for i in range(20)
    ]
    for name, trips in (
        ("a_2020-01", historical_trips),
        ("b_2020-01", historical_trips[50:51]),
    ):
        write_parquet(inbox / f"2020/{name}.parquet", HV_TRIPS.data_schema, trips)
        run(start)
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(tmp_path)
        if "batch=1" in file.parts
    )
    assert (rows_written, read(spark, output).count()) == (
        stored_rows / len(pickups),
        stored_rows,
    )
