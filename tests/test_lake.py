import uuid
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbline.layouts import FHV_TRIPS, TRIP_LAYOUTS
from curbline.operators import inventory
from curbline.operators.roles import trip_days
from curbline.plans.lake import file_inventory
from curbline.services import Service
from curbline.sources.lake import Lake, LakeLocation, scan_years
from curbline.sources.lake_writer import write_monthly_files, write_year_folders
from curbline.sources.tables import read_layouts
from tests.support import (
    assert_rows_equal,
    at,
    list_data_files,
    create_df,
    collect_rows,
    read_table_rows,
    write_parquet,
)

TRIPS_WITH_SOURCE_SCHEMA = (
    "service string, miles double, source_year int, source_file string"
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a laké [1] 100%"


@pytest.fixture(params=["local", "mounted"])
def lake_root(request, spark, tmp_path, root) -> str:
    """Return the lake root as a local path or as a Hadoop ViewFS URI, which Arrow cannot open."""
    if request.param == "local":
        return str(root)
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./shared", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/shared/{root.name}"


@pytest.fixture
def lake(spark, root, lake_root):
    write_parquet(
        root / "YellowTaxi/2009/jan.parquet",
        "Code string, Riders int",
        [("a", 1), ("b", 2)],
    )
    write_parquet(
        root / "YellowTaxi/2010/jan.parquet", "code bigint, riders bigint", [(3, 3)]
    )
    write_parquet(
        root / "YellowTaxi/2010/feb.parquet",
        "code bigint, riders double, fee double",
        [(4, 4.5, None)],
    )
    write_parquet(root / "GreenTaxi/2014/none.parquet", "other date", [])
    return Lake(spark, lake_root)


def test_scan_matches_columns_by_name_under_schema_drift(lake):
    assert_rows_equal(
        lake.scan("YellowTaxi").select(
            "service", "source_year", "source_file", "code", "riders", "fee"
        ),
        [
            ("YellowTaxi", 2009, "jan.parquet", "a", 1.0, None),
            ("YellowTaxi", 2009, "jan.parquet", "b", 2.0, None),
            ("YellowTaxi", 2010, "jan.parquet", "3", 3.0, None),
            ("YellowTaxi", 2010, "feb.parquet", "4", 4.5, None),
        ],
    )


@pytest.mark.parametrize(
    ("years", "found"), [(2009, {2009}), (range(2010, 2030), {2010}), (1999, set())]
)
def test_scan_accepts_single_year_or_range(lake, years, found):
    assert {
        row.source_year for row in lake.scan("YellowTaxi", years).collect()
    } == found


@pytest.mark.parametrize(
    ("condition", "rows"),
    [("source_year = 2009", 2), ("source_file = 'jan.parquet'", 3)],
)
def test_filter_on_source_columns_prunes_files(lake, root, condition, rows):
    trips = lake.scan("YellowTaxi")
    pruned_file = root / "YellowTaxi/2010/feb.parquet"
    # Deliberately corrupted for the test: opening this file would fail the scan.
    pruned_file.write_bytes(bytes(pruned_file.stat().st_size))
    assert len(trips.filter(condition).collect()) == rows
    with pytest.raises(Exception, match="feb.parquet"):
        trips.collect()


def test_inventory_includes_zero_row_files(lake, root):
    inventory_rows = collect_rows(inventory.file_inventory(lake.footers()))
    assert [row[:4] for row in inventory_rows] == [
        ("GreenTaxi", 2014, "none.parquet", 0),
        ("YellowTaxi", 2009, "jan.parquet", 2),
        ("YellowTaxi", 2010, "feb.parquet", 1),
        ("YellowTaxi", 2010, "jan.parquet", 1),
    ]
    assert [row[4] for row in inventory_rows] == [
        file.stat().st_size for file in list_data_files(root)
    ]


def test_count_rows_by_service_handles_any_schema(lake):
    assert_rows_equal(
        inventory.count_rows_by_service(lake.footers()),
        [
            ("HighVolume", 0),
            ("YellowTaxi", 4),
            ("GreenTaxi", 0),
            ("For-HireVehicle", 0),
            ("Total", 4),
        ],
    )


@pytest.mark.parametrize("content", [b"", b"<html>503</html>"])
def test_count_rows_by_service_raises_on_unreadable_file(lake, root, content):
    # Deliberately corrupted to simulate a failed download.
    (root / "YellowTaxi/2010/mar.parquet").write_bytes(content)
    with pytest.raises(Exception, match="unreadable Parquet file .*mar.parquet"):
        inventory.count_rows_by_service(lake.footers()).collect()


def test_missing_root_or_service_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path / "nowhere")).footers()
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path)).scan("YelowTaxi")


def test_scan_years_reads_year_folders_without_service_folder(spark, tmp_path):
    for year in (2019, 2020):
        write_parquet(
            tmp_path / f"data/{year}/a.parquet", "miles double", [(year / 1000,)]
        )
    assert collect_rows(scan_years(spark, str(tmp_path / "data"), 2020)) == [
        (2.02, 2020, "a.parquet")
    ]


def test_audit_flags_truncated_and_missing_months_but_not_sustained_drop(spark):
    row_counts = {
        1: 100,
        2: 90,
        3: 10,
        4: 110,
        5: 0,
        7: 100,
        8: 100,
        9: 20,
        10: 20,
        11: 20,
        12: 20,
    }
    footers = create_df(
        spark,
        "service string, file_name string, row_count bigint",
        [
            ("FerryTrips", f"ferry_2020-{month:02}.parquet", count)
            for month, count in row_counts.items()
        ],
    )
    audit = inventory.audit_months(
        footers, [Service("Ferry Trips", 2020, 2020)]
    ).filter("verdict != 'fine'")
    assert_rows_equal(
        audit.select(F.month("file_month"), "verdict"),
        [(3, "short"), (5, "missing"), (6, "missing")],
    )


def test_schema_changes_ignore_case_and_cover_all_schemas_in_a_year(lake):
    assert_rows_equal(
        inventory.schema_changes(inventory.schemas_by_year(lake.footers())).drop(
            "service"
        ),
        [
            (2010, 2009, "code", "string", "removed"),
            (2010, 2009, "code", "bigint", "added"),
            (2010, 2009, "riders", "int", "removed"),
            (2010, 2009, "riders", "bigint", "added"),
            (2010, 2009, "riders", "double", "added"),
            (2010, 2009, "fee", "double", "added"),
        ],
    )


def test_scan_reads_types_from_other_parquet_writers(spark, root):
    timestamp = at("2021-03-14 02:30")
    table = pa.table(
        {
            "Pickup_DateTime": pa.array([timestamp], pa.timestamp("ms")),
            "dropOff_datetime": pa.nulls(1),
            "base.number": pa.array(["K1"], pa.large_string()).dictionary_encode(),
            "riders": pa.array([200], pa.uint8()),
        }
    )
    (folder := root / "For-HireVehicle/2021").mkdir(parents=True)
    pq.write_table(table, folder / "new.parquet")
    pq.write_table(table, folder / "old.parquet", use_deprecated_int96_timestamps=True)

    trips = Lake(spark, str(root)).scan("For-HireVehicle")

    assert_rows_equal(
        trips.drop("service", "source_year", "source_file"),
        [(timestamp, None, "K1", 200)] * 2,
    )
    assert_rows_equal(
        trip_days(trips).select("pickup", "dropoff"), [(timestamp.date(), None)] * 2
    )


def test_scan_reads_mixed_nanosecond_and_microsecond_timestamps(spark, root, lake_root):
    timestamps = [
        at("2021-03-14 02:30:00.000001"),
        at("1969-12-31 23:59:59.999999"),
        None,
    ]
    write_parquet(
        root / "For-HireVehicle/2021/micros.parquet",
        "pickup_datetime timestamp_ntz",
        [(ts,) for ts in timestamps],
    )
    nanos = pc.add(
        pa.array(timestamps, pa.timestamp("ns")), pa.scalar(999, pa.duration("ns"))
    )
    pq.write_table(
        pa.table({"Pickup_DateTime": nanos}),
        root / "For-HireVehicle/2021/nanos.parquet",
    )
    trips = Lake(spark, lake_root).scan("For-HireVehicle")
    assert_rows_equal(trips.select("pickup_datetime"), [(ts,) for ts in timestamps * 2])


def test_timestamp_column_keeps_type_when_all_null_in_one_file(spark, root):
    write_parquet(
        root / "For-HireVehicle/2015/a.parquet", "dropOff_datetime int", [(None,)]
    )
    write_parquet(
        root / "For-HireVehicle/2018/a.parquet",
        "dropoff_datetime timestamp_ntz",
        [("2018-03-11 02:30",)],
    )
    trips = Lake(spark, str(root)).scan("For-HireVehicle")
    assert_rows_equal(
        trips.select("dropoff_datetime"), [(None,), (at("2018-03-11 02:30"),)]
    )


@pytest.mark.parametrize(
    "name",
    [
        "a b.parquet",
        "a%20b.parquet",
        "a.parquet?rev=1&dl=1",
        "~a.parquet",
        "é[1].parquet",
    ],
)
def test_read_preserves_special_characters_in_file_names(spark, root, name):
    write_parquet(root / "GreenTaxi/2014" / name, "miles double", [(1.0,)])
    lake = Lake(spark, str(root))
    (trips,) = lake.layouts_in(lake.monthly_files())
    assert collect_rows(trips) == [("GreenTaxi", 1.0, 2014, name)]


def test_monthly_files_are_plain_parquet_files_with_only_data_columns(spark, root):
    trips = create_df(
        spark,
        TRIPS_WITH_SOURCE_SCHEMA,
        [("GreenTaxi", 1.0, 2014, "a.parquet"), ("GreenTaxi", 2.0, 2015, "b.parquet")]
        * 5,
    )
    write_monthly_files(Lake(spark, str(root)), [trips])
    assert [path.name for path in root.iterdir()] == ["GreenTaxi"]
    assert list_data_files(root) == [
        root / "GreenTaxi/2014/a.parquet",
        root / "GreenTaxi/2015/b.parquet",
    ]
    assert pq.read_table(list_data_files(root)[0]).to_pydict() == {"miles": [1.0] * 5}


def test_round_trip_preserves_rows_and_unusual_file_names(
    spark, lake_root, awkward_dir
):
    (trips,) = read_layouts(spark, awkward_dir, [FHV_TRIPS])
    lake = Lake(spark, lake_root)
    write_monthly_files(lake, [trips])
    assert_rows_equal(lake.scan(FHV_TRIPS.service), collect_rows(trips))
    assert set(lake.monthly_files()) == {
        LakeLocation(row[0], *row[-2:]) for row in collect_rows(trips)
    }


def test_large_month_is_written_as_part_files_but_listed_as_one_file(
    spark, root, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    source_columns = {
        "service": F.lit("GreenTaxi"),
        "source_year": F.lit(2014),
        "source_file": F.lit("big.parquet"),
    }
    lake = Lake(spark, str(root))
    write_monthly_files(
        lake, [spark.range(0, 50_000, 1, 4).withColumns(source_columns)]
    )
    assert len(list_data_files(root / "GreenTaxi/2014/big.parquet")) > 1
    assert_rows_equal(
        lake.scan("GreenTaxi").groupBy("source_file").count(), [("big.parquet", 50_000)]
    )
    assert_rows_equal(
        inventory.file_inventory(lake.footers()).select("file_name", "row_count"),
        [("big.parquet", 50_000)],
    )


@pytest.mark.parametrize("write", [write_monthly_files, write_year_folders])
def test_write_does_not_overwrite_existing_data(spark, lake, write):
    with pytest.raises(FileExistsError):
        write(
            lake,
            [
                create_df(
                    spark,
                    TRIPS_WITH_SOURCE_SCHEMA,
                    [("YellowTaxi", 1.0, 2009, "jan.parquet")],
                )
            ],
        )
    assert lake.scan("YellowTaxi", 2009).count() == 2


def test_file_inventory_is_complete_and_sorted(spark, data_dir):
    expected_counts = Counter(
        (layout.service, trip["source_year"], trip["source_file"])
        for layout in TRIP_LAYOUTS
        for trip in read_table_rows(data_dir, layout.table)
    )
    inventory_rows = collect_rows(file_inventory(spark, data_dir))
    assert [(row[:3], row[3]) for row in inventory_rows] == sorted(
        expected_counts.items()
    )
    assert all(size > 0 for *_, size in inventory_rows)
