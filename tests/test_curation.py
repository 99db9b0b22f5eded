import math
from datetime import date
from itertools import pairwise
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline.jobs import compaction, curation, profiling
from curbline.layouts import HV_TRIPS
from curbline.operators import profiles
from curbline.operators.drift import drift_between_files
from curbline.operators.duplicates import reported_twice
from curbline.operators.normalize import normalize
from curbline.operators.repair import with_repaired_miles
from curbline.sources.tables import read_layouts, read_trips, read_zones, save_table
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    list_data_files,
    create_df,
    collect_rows,
    write_parquet,
)


@pytest.mark.parametrize(
    ("column", "field", "conversions"),
    [
        (
            "Passenger_Count double",
            "passenger_count",
            {2.0: 2, -1.0: -1, 1.5: None, NAN: None, INF: None},
        ),
        (
            "passenger_count double",
            "passenger_count",
            {2.0**63: None, -(2.0**63): -(2**63)},
        ),
        (
            "Payment_Type string",
            "payment_type",
            {" CREDIT ": 1, "No Charge": 3, " 5": 5, "5.0": None, "gift": None},
        ),
        ("RatecodeID double", "rate_code", {1.0: "1", 1.5: "1.5"}),
        ("VendorID bigint", "vendor_id", {2: "2"}),
        ("Trip_Pickup_DateTime string", "pickup_datetime", {"null": "null", "": ""}),
        (
            "tpep_pickup_datetime timestamp_ntz",
            "pickup_datetime",
            {"2021-03-14 02:30:00.75": "2021-03-14 02:30:00"},
        ),
        ("Tip_Amt int", "tip_amount", {3: 3.0}),
    ],
)
def test_normalize_converts_values(spark, column, field, conversions):
    trips = create_df(spark, column, [(value,) for value in conversions])
    assert collect_rows(normalize([trips], keep=()).select(field)) == [
        (value,) for value in conversions.values()
    ]


def test_normalize_accepts_custom_aliases_and_target_schema(spark):
    trips = create_df(spark, "Began string, other int", [("2020-01-02 03:04:05", 1)])
    result = normalize(
        [trips], {"began": "started"}, "started timestamp_ntz, absent double", keep=()
    )
    assert result.dtypes == [("started", "timestamp_ntz"), ("absent", "double")]
    assert collect_rows(result) == [(at("2020-01-02 03:04:05"), None)]


def test_normalize_rejects_ambiguous_columns_and_unknown_alias_targets(spark):
    trips = create_df(spark, "extra double, Surcharge double", [])
    with pytest.raises(ValueError, match="extra.*Surcharge"):
        normalize([trips], keep=())
    with pytest.raises(ValueError, match="surchage"):
        normalize([trips], {"extra": "surchage"}, keep=())


def test_rerun_overwrites_only_selected_year_partitions(spark, tmp_path):
    lake = tmp_path / "lake"
    output_dir = str(tmp_path / "output")
    for years, fares in ((None, [1.0, None]), (2010, [2.0])):
        for year in (2009, 2010):
            write_parquet(
                lake / f"YellowTaxi/{year}/a.parquet",
                "Fare_Amt double",
                [(fare,) for fare in fares],
            )
        trips = curation.save_normalized_trips(spark, str(lake), years, output_dir)
        null_profiles = profiling.save_null_profiles(
            spark, str(lake), years, output_dir
        )
    assert_rows_equal(
        trips.select("source_year", "fare_amount"),
        [(2009, 1.0), (2009, None), (2010, 2.0)],
    )
    assert_rows_equal(
        null_profiles, [(2009, "Fare_Amt", 1, 2), (2010, "Fare_Amt", 0, 1)]
    )
    assert len(list_data_files(tmp_path / "output/null_profiles")) == 2


def test_rerun_clears_year_partition_when_source_is_empty(spark, tmp_path):
    for fares in ([(1.0,)], []):
        write_parquet(
            tmp_path / "lake/YellowTaxi/2009/a.parquet", "fare_amt double", fares
        )
        trips = curation.save_normalized_trips(
            spark, str(tmp_path / "lake"), 2009, str(tmp_path)
        )
        assert collect_rows(trips.select("fare_amount")) == fares


def test_validation_is_idempotent_and_preserves_all_rows(spark, awkward_dir, tmp_path):
    trips = read_trips(spark, awkward_dir, HV_TRIPS)
    zones = read_zones(spark, awkward_dir)
    (tmp_path / "notes.txt").write_text("someone else's file")
    for _ in range(2):
        curation.save_validated_trips([trips], zones, str(tmp_path))
    clean, quarantine = (
        spark.read.parquet(f"{tmp_path}/validated_trips/outcome={outcome}")
        for outcome in ("clean", "quarantine")
    )
    assert_rows_equal(clean.select("verdict").distinct(), [("valid",)])
    assert_rows_equal(
        clean.unionByName(quarantine.filter("verdict != 'valid'")).select(
            *trips.columns
        ),
        collect_rows(trips),
    )
    assert (tmp_path / "notes.txt").exists()


def test_validation_rejects_schema_mismatch_before_writing(
    spark, awkward_dir, tmp_path
):
    trips = (
        read_trips(spark, awkward_dir, HV_TRIPS)
        .drop("tips")
        .withColumn("tolls", F.lit("0"))
    )
    with pytest.raises(
        ValueError,
        match="tolls should be double but is string; tips should be double but is missing",
    ):
        curation.save_validated_trips(
            [trips], read_zones(spark, awkward_dir), str(tmp_path)
        )
    assert not any(tmp_path.iterdir())


def test_deduplication_rerun_overwrites_entire_table(spark, tmp_path):
    schema = "miles double, source_year int, source_file string"
    curation.save_deduplicated_trips(
        create_df(spark, schema, [(1.0, 2018, "a")]), str(tmp_path)
    )
    trips = create_df(
        spark,
        schema,
        [(NAN, 2020, "A"), (NAN, 2019, "é"), (NAN, 2019, "z"), (None, 2020, "A")],
    )
    assert_rows_equal(
        curation.save_deduplicated_trips(trips, str(tmp_path)),
        [(NAN, 2019, "z", 3), (None, 2020, "A", 1)],
    )


def test_detects_cross_service_duplicates_across_midnight(spark):
    schema = "dispatching_base_num string, pulocationid bigint, pickup_datetime timestamp_ntz, source_file string"
    left_rows = [
        ("ß1 ", 5, "2020-01-01 00:00:10", "a"),
        ("k2", 5, "2020-01-01 23:59:30", "a"),
        ("", 5, "2020-01-01", "a"),
    ]
    right_rows = [
        ("SS1", 5, "2019-12-31 23:59:10", "b"),
        ("K2", 5, "2020-01-02 00:00", "b"),
        ("", 5, "2020-01-01", "b"),
    ]
    assert_rows_equal(
        reported_twice(
            create_df(spark, schema, left_rows),
            create_df(spark, schema, right_rows * 2),
        ).drop("pickup_datetime"),
        [("a", "SS1", 5, 2, 60.0), ("a", "K2", 5, 2, 30.0)],
    )


def test_unify_fails_on_row_count_mismatch(spark, awkward_dir, tmp_path):
    def save_with_dropped_rows(trips, *args):
        return save_table(trips.filter("pickup_at IS NOT NULL"), *args)

    with mock.patch.object(
        curation, "save_table", save_with_dropped_rows
    ), pytest.raises(RuntimeError, match="stored"):
        curation.save_unified_trips(read_layouts(spark, awkward_dir), str(tmp_path))


def test_null_rate_shift_threshold_is_exclusive(spark):
    null_counts = {"a": 6, "b": 11, "c": 5}
    rows = [
        (None if i < null_count else NAN, file_name)
        for file_name, null_count in null_counts.items()
        for i in range(20)
    ]
    assert_rows_equal(
        profiles.null_rate_shifts(
            create_df(spark, "fee double, source_file string", rows)
        ),
        [
            ("a", "fee", 0.3, None, False),
            ("b", "fee", 0.55, 0.3, False),
            ("c", "fee", 0.25, 0.55, True),
        ],
    )


def test_imputes_miles_from_most_specific_available_group(spark):
    schema = "pulocationid bigint, dolocationid bigint, trip_miles double"
    recorded = [(1, 2, 1.0), (1, 2, 2.0), (1, None, 9.0), (None, 2, 100.0)]
    imputed = [(1, 2, 100.5, 1.5, "route"), (1, None, NAN, 2.0, "zone")]
    imputed += [(1, 3, 0.0, 2.0, "zone"), (None, 2, None, 5.5, "overall")]
    trips = create_df(spark, schema, recorded + [trip[:3] for trip in imputed])
    assert_rows_equal(
        with_repaired_miles(trips),
        [(*trip, trip[2], "recorded") for trip in recorded] + imputed,
    )
    assert_rows_equal(
        with_repaired_miles(create_df(spark, schema, [(1, 2, -1.0)])),
        [(1, 2, -1.0, None, "none")],
    )


def test_drift_ignores_sample_size_and_skips_files_without_finite_values(spark):
    fares = {
        "a": [0.0, 1.0, 1.001],
        "b": [-0.0, 1.0, 1.001] * 3,
        "c": [NAN, None],
        "d": [1.001, INF],
        "é": [-5.0],
    }
    rows = [
        (file_name, fare, None)
        for file_name, values in fares.items()
        for fare in values
    ]
    trips = create_df(
        spark,
        "source_file string, fare double, time bigint",
        [*rows, ("a", None, 2**62), ("b", None, 2**62 + 1)],
    )
    assert_rows_equal(
        drift_between_files(trips, ["fare", "time"]),
        [
            *[
                ("a", "fare", 3, None, None),
                ("b", "fare", 9, "a", 0.0),
                ("d", "fare", 1, "b", 2 / 3),
            ],
            *[
                ("é", "fare", 1, "d", 1.0),
                ("a", "time", 1, None, None),
                ("b", "time", 1, "a", 1.0),
            ],
        ],
    )


def test_compaction_writes_sorted_indexed_files_within_row_limit(
    spark, data_dir, tmp_path
):
    trips = read_trips(spark, data_dir, HV_TRIPS)
    max_rows = math.ceil(trips.count() / 9)
    index = sorted(compaction.compact_by_time(trips, str(tmp_path), max_rows).collect())
    dated_files = [file for file in index if file.first_pickup]

    assert [file.file_number for file in index] == list(range(len(index))) and len(
        index
    ) <= 15
    assert index[: len(dated_files)] == dated_files and all(
        prev.last_pickup <= curr.first_pickup for prev, curr in pairwise(dated_files)
    )
    for file in index:
        path = tmp_path / "trips_by_time" / file.file_name
        pickups = pq.ParquetFile(path).read()["pickup_datetime"].to_pylist()
        assert (
            file[1:5] == (pickups[0], pickups[-1], len(pickups), path.stat().st_size)
            and len(pickups) <= max_rows
        )
        assert pickups == (
            sorted(pickups) if file in dated_files else [None] * len(pickups)
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "trips_by_time")).select(*trips.columns),
        collect_rows(trips),
    )

    start_date = date(2021, 3, 13)
    end_date = date(2021, 3, 14)
    result = compaction.read_date_range(spark, str(tmp_path), start_date, end_date)
    assert_rows_equal(
        result,
        collect_rows(
            trips.filter(
                F.col("pickup_datetime").cast("date").between(start_date, end_date)
            )
        ),
    )
    assert 0 < len(result.inputFiles()) < len(dated_files)
