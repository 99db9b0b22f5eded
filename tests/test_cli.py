import shutil

import pytest

from curbline import cli
from curbline.layouts import HV_TRIPS
from curbline.plans import curation, quality, reports, sql_parts
from curbline.plans.lake import LAKE_ROW_CENSUS_SQL, SCHEMA_BY_YEAR_SQL
from curbline.plans.pages import pending_downloads
from curbline.plans.streams import (
    STREAM_BASE_SESSIONS_SQL,
    STREAM_LAKE_CENSUS_SQL,
    STREAM_YELLOW_INGEST_SQL,
)
from curbline.services import SERVICE_NAMES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    write_parquet,
)


@pytest.fixture(scope="module")
def lake(spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    cli.main(["lay-out", awkward_dir, str(root)])
    return root


@pytest.fixture
def run(spark, awkward_dir, lake, tmp_path):
    def run_command(command: str):
        args = command.format(
            lake=lake, tables=awkward_dir, out=tmp_path / "output"
        ).split()
        cli.main([*args, "--save", str(tmp_path / "result")])
        return spark.read.parquet(str(tmp_path / "result"))

    return run_command


COMMANDS_WITH_SQL = {
    "query hv_null_profile {tables}": quality.HV_NULL_PROFILE_SQL,
    "census {lake}": LAKE_ROW_CENSUS_SQL,
    "schemas {lake}": SCHEMA_BY_YEAR_SQL,
    "daily-report {lake} {out} --years 2019-2024": reports.DAILY_REPORT_BY_YEAR_SQL,
    "weekday-profile {lake} {out}": reports.WEEKDAY_PROFILE_SQL,
    "backfill {lake} {out}": reports.REPORT_BACKFILL_RESUME_SQL,
    "update-report {lake} {out}": reports.OVERALL_REPORT_SQL,
    "null-profile {lake} {out} --years 2009-2024": quality.YELLOW_NULL_PROFILE_BY_YEAR_SQL,
    "calendar {lake}": quality.CALENDAR_HISTOGRAM_SQL,
    "normalize {lake} {out} --aliases charge=fare_amount": curation.NORMALIZE_YELLOW_TRIPS_SQL,
    "unify {lake} {out}": curation.UNIFY_TRIP_SERVICES_SQL,
    "validate {lake} {tables}/taxi_zones.parquet {out}": curation.VALIDATE_HV_TRIPS_SQL,
    "dedupe {lake} {out}": curation.DEDUPE_HV_TRIPS_SQL,
    "watch base-sessions {lake}/For-HireVehicle {out}": STREAM_BASE_SESSIONS_SQL,
    "watch census {lake} {out}": STREAM_LAKE_CENSUS_SQL,
} | {
    f"watch daily-report {{lake}}/{service} {{out}}": sql_parts.daily_report(
        f"SELECT * FROM ({sql_parts.TRIP_DAYS}) WHERE service = '{service}'",
        "source_year",
    )
    for service in SERVICE_NAMES
}


@pytest.mark.parametrize("command", COMMANDS_WITH_SQL)
def test_command_output_matches_reference_sql(run, awkward_dir, command):
    assert_matches_sql(run(command), awkward_dir, COMMANDS_WITH_SQL[command])


@pytest.mark.parametrize(
    ("command", "last_column"),
    [
        ("scan {lake} GreenTaxi --years 2019", "source_file"),
        ("files {lake} --services GreenTaxi", "size_bytes"),
        ("repair {lake} {out}", "miles_source"),
        ("compact {lake} {out} --rows-per-file 500", "file_name"),
        ("manifest {tables}/index_pages.parquet {out}", "target_path"),
        ("link-catalog {tables}/index_pages.parquet {out}", "page_count"),
        ("train fare {lake} {tables}/taxi_zones.parquet 2024 {out}", "predicted_fare"),
    ],
)
def test_command_returns_rows_with_expected_last_column(run, command, last_column):
    result = run(command)
    assert result.columns[-1] == last_column and not result.isEmpty()


def test_validate_fails_if_any_file_has_schema_mismatch(spark, awkward_dir, tmp_path):
    write_parquet(
        tmp_path / "lake/HighVolume/2020/good.parquet", HV_TRIPS.data_schema, [{}]
    )
    write_parquet(
        tmp_path / "lake/HighVolume/2020/poor.parquet",
        "pickup_datetime timestamp_ntz, trip_miles int",
        [{}],
    )
    with pytest.raises(ValueError, match="trip_miles should be double but is int"):
        cli.main(
            [
                "validate",
                str(tmp_path / "lake"),
                f"{awkward_dir}/taxi_zones.parquet",
                str(tmp_path / "output"),
            ]
        )
    assert not (tmp_path / "output").exists()


def test_daily_report_supports_custom_service_directory(run, tmp_path):
    write_parquet(
        tmp_path / "data/2019/a.parquet",
        "pickup_datetime timestamp_ntz",
        [("2019-02-01",)] * 2,
    )
    assert_rows_equal(
        run(f"daily-report {tmp_path} {{out}} --service data").select(
            "source_year", "trip_count"
        ),
        [(2019, 2)],
    )


def test_manifest_filters_by_title_and_year(spark, awkward_dir, tmp_path):
    pages_path = f"{awkward_dir}/index_pages.parquet"
    cli.main(
        [
            "manifest",
            pages_path,
            str(tmp_path),
            "--wanted",
            "Green Taxi Trip Records=2013-2019",
        ]
    )
    result = (
        spark.read.parquet(str(tmp_path / "manifest"))
        .select("service", "year")
        .distinct()
    )
    assert_rows_equal(result, [("GreenTaxi", 2013), ("GreenTaxi", 2019)])


def test_pending_command_matches_pending_downloads_query(spark, run, awkward_dir):
    expected = collect_rows(pending_downloads(spark, awkward_dir))
    assert_rows_equal(
        run("pending {tables}/index_pages.parquet {lake} {out}"), expected
    )


def test_reissue_reports_only_affected_years(run, lake, awkward_dir, tmp_path):
    lake_copy = shutil.copytree(lake, tmp_path / "copy")
    expected_sql = f"""SELECT * FROM ({reports.APPLY_REISSUED_FILES_SQL})
        WHERE source_year IN (SELECT source_year FROM hv_reissued_trips)"""
    assert_matches_sql(
        run(f"reissue {lake_copy} {{tables}}/hv_reissued_trips.parquet {{out}}"),
        awkward_dir,
        expected_sql,
    )


def test_ingest_accepted_rows_match_reference_sql(run, awkward_dir, tmp_path):
    (landing_dir := tmp_path / "inbox").mkdir()
    shutil.copy(f"{awkward_dir}/yellow_trips.parquet", landing_dir)
    expected = run_sql(awkward_dir, STREAM_YELLOW_INGEST_SQL)
    accepted = run(f"ingest-yellow {landing_dir} {{tables}}/taxi_zones.parquet {{out}}")
    assert_rows_equal(accepted.select(*expected.schema.names), collect_rows(expected))


def test_results_are_printed_by_default(lake, tmp_path, capsys):
    cli.main(
        ["daily-report", str(lake), str(tmp_path), "--years", "2021", "--rows", "0"]
    )
    cli.main(["yearly-totals", str(tmp_path)])
    assert "|2021       |1969|" in capsys.readouterr().out
