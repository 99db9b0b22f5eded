from datetime import date

import pytest

from curbline.jobs import daily_reports
from curbline.operators import daily
from curbline.operators.roles import trip_days
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    list_data_files,
    create_df,
    collect_rows,
    write_parquet,
)

TRIPS_SCHEMA = """request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz,
    trip_miles double"""
TRIPS = {
    2019: [
        ("2019-12-31 23:45", "2019-12-31 23:55", "2020-01-01 00:15", 1.0),
        ("2019-01-31 23:58", "2019-02-01 00:02", "2019-02-01 00:20", 2.0),
        ("2019-02-01 23:40", "2019-02-01 23:50", "2019-02-02 00:10", 4.0),
        (None, "2019-02-03 10:00", "2019-02-03 10:30", None),
        ("2019-02-08 08:00", "2019-02-08 08:05", None, 9.0),
        ("2019-02-01 12:00", None, "2019-02-01 12:30", 100.0),
    ],
    2020: [
        ("2020-01-01 09:00", "2020-01-01 09:05", "2020-01-01 09:30", 5.0),
        (None, "2019-12-31 23:59", "2020-01-01 00:09", 7.0),
    ],
}
EXPECTED_REPORT = [
    (2019, "Friday", 6, date(2019, 2, 1), 2, 2, 2, 3.0),
    (2019, "Sunday", 1, date(2019, 2, 3), 1, None, 1, None),
    (2019, "Friday", 6, date(2019, 2, 8), 1, 1, None, 9.0),
    (2019, "Tuesday", 3, date(2019, 12, 31), 1, 1, None, 1.0),
    (2020, "Tuesday", 3, date(2019, 12, 31), 1, None, None, 7.0),
    (2020, "Wednesday", 4, date(2020, 1, 1), 1, 1, 2, 5.0),
]
CSV_HEADER = "week,week_number,pickup,trip_count,request_count,drop_count,average_miles"


@pytest.fixture
def days(spark):
    rows = [(*trip, year) for year, trips in TRIPS.items() for trip in trips]
    return trip_days(create_df(spark, f"{TRIPS_SCHEMA}, source_year int", rows))


@pytest.fixture
def lake(tmp_path):
    for year, trips in TRIPS.items():
        write_parquet(
            tmp_path / f"lake/HighVolume/{year}/trips.parquet", TRIPS_SCHEMA, trips
        )
    return tmp_path / "lake"


def read_output_lines(output_dir) -> list[str]:
    (file,) = list_data_files(output_dir)
    return file.read_text().splitlines()


def test_report_groups_by_source_year_and_excludes_days_without_pickups(days):
    assert_rows_equal(daily.daily_report(days, ["source_year"]), EXPECTED_REPORT)


def test_overall_report_aggregates_across_source_years(days):
    assert_rows_equal(
        daily.daily_report(days).filter("pickup >= '2019-12-31'"),
        [
            ("Tuesday", 3, date(2019, 12, 31), 2, 1, None, 4.0),
            ("Wednesday", 4, date(2020, 1, 1), 1, 1, 3, 5.0),
        ],
    )


def test_merged_batch_totals_match_full_report(days):
    first_totals, second_totals = (
        daily.day_totals(
            days.filter(f"pmod(hash(miles), 2) = {bucket}"), ["source_year"]
        )
        for bucket in (0, 1)
    )
    totals = daily.merge_day_totals(first_totals.union(second_totals), ["source_year"])
    assert_rows_equal(
        daily.report_from_totals(totals, ["source_year"]), EXPECTED_REPORT
    )


def test_joined_daily_series_match_report(days):
    keys = ["source_year"]
    series = [
        daily.count_per_day(days, event, f"{event}s", keys)
        for event in ("pickup", "request", "dropoff")
    ]
    assert_rows_equal(
        daily.join_daily_series(*series, keys=keys),
        [(row[0], *row[3:7]) for row in EXPECTED_REPORT],
    )


def test_average_miles_includes_outliers_and_excludes_non_finite_values(spark):
    trips = create_df(
        spark,
        TRIPS_SCHEMA,
        [
            (None, "2021-03-14 02:30", None, miles)
            for miles in (-2.0, 0.0, 9002.0, NAN, INF)
        ],
    )
    assert_rows_equal(
        daily.daily_report(trip_days(trips)),
        [("Sunday", 1, date(2021, 3, 14), 5, None, None, 3000.0)],
    )


def test_null_pickup_group_has_average_miles_and_zero_count(days):
    assert_rows_equal(
        daily.miles_per_day(days).filter("pickup IS NULL"), [(None, 0, 100.0)]
    )


def test_weekday_means_are_not_weighted_by_trip_count(days):
    assert_rows_equal(
        daily.weekday_means(daily.daily_report(days)),
        [
            ("Sunday", 0, 1.0, None),
            ("Tuesday", 2, 2.0, 4.0),
            ("Wednesday", 3, 1.0, 5.0),
            ("Friday", 5, 1.5, 6.0),
        ],
        ordered=True,
    )


def test_weekday_is_correct_for_date_skipped_by_session_timezone(spark, configure):
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    trips = create_df(spark, TRIPS_SCHEMA, [(None, "2011-12-30 12:00", None, 1.0)])
    assert_rows_equal(
        daily.daily_report(trip_days(trips)),
        [("Friday", 6, date(2011, 12, 30), 1, None, None, 1.0)],
    )


def test_writes_one_sorted_csv_per_year_with_nulls_as_empty_fields(
    spark, lake, tmp_path
):
    assert_rows_equal(
        daily_reports.save_yearly_reports(spark, str(lake), None, str(tmp_path)),
        EXPECTED_REPORT,
    )
    assert read_output_lines(tmp_path / "daily_by_year/source_year=2019") == [
        CSV_HEADER,
        "Friday,6,2019-02-01,2,2,2,3.0",
        "Sunday,1,2019-02-03,1,,1,",
        "Friday,6,2019-02-08,1,1,,9.0",
        "Tuesday,3,2019-12-31,1,1,,1.0",
    ]


def test_yearly_totals_use_saved_reports_and_earliest_pickup_year(
    spark, lake, tmp_path
):
    daily_reports.save_yearly_reports(spark, str(lake), None, str(tmp_path))
    write_parquet(lake / "HighVolume/2019/trips.parquet", TRIPS_SCHEMA, [])
    assert collect_rows(daily_reports.sum_saved_reports(spark, str(tmp_path))) == [
        (2019, 2019, 5),
        (2020, 2019, 2),
    ]


@pytest.mark.parametrize(
    ("trips", "lines"),
    [(TRIPS[2020][:1], ["Wednesday,4,2020-01-01,1,1,1,5.0"]), ([], [])],
)
def test_rerun_reads_and_overwrites_only_selected_year(
    spark, lake, tmp_path, trips, lines
):
    daily_reports.save_yearly_reports(
        spark, str(lake), range(2019, 2025), str(tmp_path)
    )
    other_year_files = list_data_files(tmp_path / "daily_by_year/source_year=2019")
    write_parquet(lake / "HighVolume/2020/trips.parquet", TRIPS_SCHEMA, trips)
    # Deliberately corrupt this file so the job fails if it reads it.
    (lake / "HighVolume/2019/trips.parquet").write_text("not parquet")

    daily_reports.save_yearly_reports(spark, str(lake), 2020, str(tmp_path))

    assert read_output_lines(tmp_path / "daily_by_year/source_year=2020") == [
        CSV_HEADER,
        *lines,
    ]
    assert (
        list_data_files(tmp_path / "daily_by_year/source_year=2019") == other_year_files
    )


def test_overall_report_is_single_sorted_csv_after_rerun(spark, lake, tmp_path):
    for _ in range(2):
        daily_reports.save_overall_report(spark, str(lake), str(tmp_path))
    header, *lines = read_output_lines(tmp_path / "daily_overall")
    assert header == CSV_HEADER
    assert [line.split(",")[2] for line in lines] == sorted(
        {str(row[3]) for row in EXPECTED_REPORT}
    )


def test_yearly_totals_fail_on_malformed_csv(spark, tmp_path):
    partition_dir = tmp_path / "daily_by_year/source_year=2019"
    partition_dir.mkdir(parents=True)
    # Deliberately malformed trip_count: the job must fail rather than undercount.
    (partition_dir / "report.csv").write_text(
        f"{CSV_HEADER}\nFriday,6,2019-02-01,many,2,2,3.0\n"
    )
    with pytest.raises(Exception, match="report.csv"):
        daily_reports.sum_saved_reports(spark, str(tmp_path)).collect()
