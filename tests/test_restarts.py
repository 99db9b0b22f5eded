"""Test that batch jobs recover when restarted after failing at critical points."""

import os
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from curbline.jobs import backfill, incremental_report
from curbline.jobs.crawl_lists import upsert_link_catalog
from curbline.jobs.reissues import ReissueJob
from curbline.layouts import HV_TRIPS, PAGES_SCHEMA, PLACE_SCHEMA
from curbline.plans.reports import OVERALL_REPORT_SQL
from curbline.plans.staging import temporary_lake
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.csv_reports import CsvReport
from curbline.sources.filesystem import FileSystem
from curbline.sources.lake import Lake
from curbline.sources.lake_writer import write_monthly_files
from curbline.sources.tables import read_pages
from tests.plain_pages import load_snapshots
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_data_files,
    create_df,
    interrupted_at,
    write_parquet,
)

SERVICE = "HighVolume"
TRIPS_SCHEMA = (
    "request_datetime timestamp_ntz, pickup_datetime timestamp_ntz, trip_miles double"
)
TRIPS_BY_FILE = {
    "2019/nov.parquet": [
        ("2019-11-30 08:00", "2019-11-30 08:05", 1.0),
        ("2019-12-31 23:59", None, 50.0),
    ],
    "2019/dec.parquet": [
        (None, "2019-11-30 09:00", 3.0),
        (None, "2019-11-30 10:00", 8.0),
    ],
    "2020/jan.parquet": [(None, "2019-12-31 23:00", 5.0)],
    "2021/feb.parquet": [(None, None, None)],
}
NOVEMBER_30 = date(2019, 11, 30)
DECEMBER_31 = date(2019, 12, 31)


@pytest.fixture
def lake(tmp_path):
    for name, trips in TRIPS_BY_FILE.items():
        write_parquet(tmp_path / "lake" / SERVICE / name, TRIPS_SCHEMA, trips)
    return tmp_path / "lake"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


NUMBERS_TABLE = StoredTable("numbers", "part int, number int", sliced_by="part")


def test_store_reads_only_committed_batches(spark, output):
    store = BatchStore(spark, str(output), "job")
    store.write_slices(
        0,
        NUMBERS_TABLE,
        create_df(spark, NUMBERS_TABLE.schema, [(-1, 10), (2, 20), (4, 40)]),
    )
    assert (
        store.appended(NUMBERS_TABLE).isEmpty()
        and store.slices(NUMBERS_TABLE).isEmpty()
    )
    store.commit(0)
    store.write_slices(
        1,
        NUMBERS_TABLE,
        create_df(spark, NUMBERS_TABLE.schema, [(-1, 0), (3, 0)]),
        replacing=[-1],
    )
    assert_rows_equal(store.slices(NUMBERS_TABLE), [(-1, 10), (2, 20), (4, 40)])
    store.write_slices(
        1,
        NUMBERS_TABLE,
        create_df(spark, NUMBERS_TABLE.schema, [(-1, 11), (2, 21)]),
        replacing=[2, 4],
    )
    store.commit(1)

    assert_rows_equal(store.latest(NUMBERS_TABLE), [(-1, 11), (2, 21)])
    assert_rows_equal(store.slices(NUMBERS_TABLE), [(-1, 10), (-1, 11), (2, 21)])
    assert_rows_equal(store.slices(NUMBERS_TABLE, only=[2, 3]), [(2, 21)])
    assert all(
        "batch=1" in file for file in store.slices(NUMBERS_TABLE, only=[2]).inputFiles()
    )
    assert store.appended(NUMBERS_TABLE).count() == 5
    with pytest.raises(FileExistsError):
        store.write(1, NUMBERS_TABLE, create_df(spark, NUMBERS_TABLE.schema, []))


def test_cleanup_removes_only_superseded_batches_from_current_run(spark, output):
    previous_run, current_run = (
        BatchStore(spark, str(output), "job", retained_commits=2) for _ in range(2)
    )
    for batch_id, (store, part) in enumerate(
        [(previous_run, 1), (current_run, 2), *[(current_run, 1)] * 3]
    ):
        assert store.next_batch() == batch_id
        store.write_slices(
            batch_id,
            NUMBERS_TABLE,
            create_df(spark, NUMBERS_TABLE.schema, [(part, batch_id)]),
            replacing=[part],
        )
        store.commit(batch_id)
    assert sorted(folder.name for folder in (output / "job/numbers").iterdir()) == [
        f"batch={n}" for n in (0, 1, 3, 4)
    ]
    assert_rows_equal(current_run.slices(NUMBERS_TABLE), [(2, 1), (1, 4)])


def test_backfill_recomputes_only_uncommitted_reports(spark, lake, output):
    def run_backfill():
        return backfill.backfill_reports(
            spark, str(lake), SERVICE, None, str(output), folders_per_commit=1
        )

    def list_report_files(year):
        return list_data_files(
            output / f"daily_by_folder/service={SERVICE}/source_year={year}"
        )

    with interrupted_at(BatchStore, "commit", call=2):
        run_backfill()
    committed_files = list_report_files(2019)
    uncommitted_files = list_report_files(2020)

    assert_rows_equal(
        run_backfill(),
        [
            (SERVICE, 2019, 4, 3, 1, NOVEMBER_30, NOVEMBER_30),
            (SERVICE, 2020, 1, 1, 1, DECEMBER_31, DECEMBER_31),
            (SERVICE, 2021, 1, 0, 0, None, None),
        ],
    )
    assert (
        list_report_files(2019) == committed_files
        and list_report_files(2020) != uncommitted_files
    )
    assert [len(list_report_files(year)) for year in (2019, 2020, 2021)] == [1, 1, 1]
    assert_rows_equal(
        backfill.REPORTS.read(spark, str(output)).select("source_year", "trip_count"),
        [(2019, 3), (2020, 1)],
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_incremental_report_loads_each_file_once(spark, lake, output, after_commit):
    def merge(files):
        return incremental_report.merge_new_files(
            spark, str(lake), files, str(output)
        ).drop("week", "week_number")

    files = Lake(spark, str(lake)).monthly_files(SERVICE)
    assert_rows_equal(
        merge(file for file in files if file.file_name == "nov.parquet"),
        [(NOVEMBER_30, 1, 1, None, 1.0)],
    )
    # Deliberately corrupted for the test: a loaded file must not be opened again.
    original_stat = (loaded_file := lake / SERVICE / "2019/nov.parquet").stat()
    loaded_file.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    with interrupted_at(BatchStore, "commit", after=after_commit):
        merge(files)

    assert_rows_equal(
        merge(files + files),
        [(NOVEMBER_30, 3, 1, None, 4.0), (DECEMBER_31, 1, 1, None, 5.0)],
    )


def create_downloads_df(spark, *versions):
    rows = [
        (None, pickup, miles, year, name, fetched_at)
        for year, name, fetched_at, pickup, miles in versions
    ]
    return create_df(
        spark, f"{TRIPS_SCHEMA}, {PLACE_SCHEMA}, fetched_at timestamp_ntz", rows
    )


OLDER_DOWNLOAD = (2019, "dec.parquet", "2025-01-01", "2019-11-30 09:00", 99.0)
NEWER_DOWNLOAD = (2019, "dec.parquet", "2025-02-01", "2019-11-30 09:00", 2.0)
ADDED_DOWNLOAD = (2019, "oct.parquet", "2025-01-01", "2019-11-30 09:00", 6.0)


@pytest.mark.parametrize(
    ("owner", "method", "call"),
    [
        (BatchStore, "commit", 1),
        (FileSystem, "move", 3),
        (FileSystem, "move", 4),
        (FileSystem, "move", 5),
        (CsvReport, "write", 1),
        (BatchStore, "commit", 2),
    ],
)
def test_restart_with_stale_downloads_completes_interrupted_reissue(
    spark, lake, output, owner, method, call
):
    job = ReissueJob(spark, str(lake), str(output))
    job.refresh_reports()
    unaffected_files = list_data_files(output / "daily_with_reissues/source_year=2020")

    with interrupted_at(owner, method, call, after=True):
        job.apply(
            create_downloads_df(spark, NEWER_DOWNLOAD, OLDER_DOWNLOAD, ADDED_DOWNLOAD)
        )
    ReissueJob(spark, str(lake), str(output)).apply(
        create_downloads_df(spark, OLDER_DOWNLOAD)
    )

    assert_rows_equal(
        job.reports(), [(2019, NOVEMBER_30, 3, 2, 3.0), (2020, DECEMBER_31, 1, 0, 5.0)]
    )
    assert [file.name for file in list_data_files(lake / SERVICE / "2019")] == [
        "dec.parquet",
        "nov.parquet",
        "oct.parquet",
    ]
    assert (
        list_data_files(output / "daily_with_reissues/source_year=2020")
        == unaffected_files
    )


def test_newer_download_replaces_previous_version_and_can_empty_report(
    spark, lake, output
):
    job = ReissueJob(spark, str(lake), str(output))
    job.refresh_reports()
    job.apply(create_downloads_df(spark, OLDER_DOWNLOAD))
    job.apply(
        create_downloads_df(
            spark, NEWER_DOWNLOAD, (2020, "jan.parquet", "2025-01-01", None, 1.0)
        )
    )
    assert_rows_equal(job.reports(), [(2019, NOVEMBER_30, 2, 1, 1.5)])


def test_stale_download_is_ignored_regardless_of_output_folder(spark, lake, output):
    ReissueJob(spark, str(lake), str(output / "first")).apply(
        create_downloads_df(spark, NEWER_DOWNLOAD)
    )
    second_job = ReissueJob(spark, str(lake), str(output / "second"))
    second_job.apply(create_downloads_df(spark, OLDER_DOWNLOAD))
    assert_rows_equal(second_job.reports(), [(2019, NOVEMBER_30, 2, 1, 1.5)])


def test_stored_reports_refresh_for_reissued_and_new_files(spark, lake, output):
    def refresh():
        backfill.backfill_reports(spark, str(lake), SERVICE, None, str(output))
        merged = incremental_report.merge_new_files(
            spark, str(lake), Lake(spark, str(lake)).monthly_files(), str(output)
        )
        return merged, backfill.REPORTS.read(spark, str(output))

    refresh()
    unaffected_files = list_data_files(
        output / f"daily_by_folder/service={SERVICE}/source_year=2021"
    )
    ReissueJob(spark, str(lake), str(output)).apply(
        create_downloads_df(spark, NEWER_DOWNLOAD)
    )
    write_parquet(
        lake / SERVICE / "2020/feb.parquet",
        TRIPS_SCHEMA,
        [(None, "2019-12-31 22:00", 7.0)],
    )
    for report in refresh():
        assert_rows_equal(
            report.select("pickup", "trip_count", "average_miles"),
            [(NOVEMBER_30, 2, 1.5), (DECEMBER_31, 2, 6.0)],
        )
    assert (
        list_data_files(output / f"daily_by_folder/service={SERVICE}/source_year=2021")
        == unaffected_files
    )


def test_different_jobs_can_share_an_output_folder(spark, lake, output):
    backfill.backfill_reports(spark, str(lake), SERVICE, 2019, str(output))
    ReissueJob(spark, str(lake), str(output)).apply(
        create_downloads_df(spark, ADDED_DOWNLOAD)
    )
    report = incremental_report.merge_new_files(
        spark, str(lake), Lake(spark, str(lake)).monthly_files(), str(output)
    )
    ledger = backfill.backfill_reports(spark, str(lake), SERVICE, 2020, str(output))
    assert_rows_equal(
        report.select("pickup", "trip_count"), [(NOVEMBER_30, 4), (DECEMBER_31, 1)]
    )
    assert_rows_equal(
        ledger.select("source_year", "trip_count"), [(2019, 3), (2020, 1)]
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_catalog_counts_each_page_once_and_keeps_latest_title(
    spark, output, after_commit
):
    def upsert(*snapshots):
        html_template = '<div class=faq-answers id=faq2020><a href=x {}></a><a href=x title="second"></a></div>'
        pages = [
            (page_id, "https://one.example/", day, html_template.format(title))
            for page_id, day, title in snapshots
        ]
        return upsert_link_catalog(create_df(spark, PAGES_SCHEMA, pages), str(output))

    upsert((7, "2024-03-01", ""))
    late_snapshots = [(6, "2024-03-01", "title=tied"), (9, "2024-01-01", "title=older")]
    with interrupted_at(BatchStore, "commit", after=after_commit):
        upsert(*late_snapshots)

    assert_rows_equal(
        upsert(*late_snapshots, (7, "2024-03-01", "")),
        [(2020, "x", None, at("2024-01-01"), at("2024-03-01"), 3)],
    )


def test_catalog_upsert_rewrites_only_affected_buckets(spark, output):
    for page_id, hrefs in enumerate([range(2000), [7]]):
        html = "<div class=faq-answers id=faq2020>" + "".join(
            f"<a href={href}></a>" for href in hrefs
        )
        catalog = upsert_link_catalog(
            create_df(spark, PAGES_SCHEMA, [(page_id, "u", "2024-01-01", html)]),
            str(output),
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(output / "link_catalog/links/batch=1")
        )
        < 10
    )
    assert_rows_equal(catalog.groupBy("page_count").count(), [(1, 1999), (2, 1)])


def test_report_from_overlapping_batches_matches_full_recompute(
    spark, data_dir, output
):
    with temporary_lake(spark, data_dir, [HV_TRIPS], write=write_monthly_files) as root:
        files = Lake(spark, root).monthly_files()
        for batch in (files[1::2], files):
            report = incremental_report.merge_new_files(spark, root, batch, str(output))
    assert_matches_sql(report, data_dir, OVERALL_REPORT_SQL)


def test_catalog_from_overlapping_batches_matches_full_recompute(
    spark, data_dir, output
):
    history_by_link = defaultdict(list)
    pages = read_pages(spark, data_dir)
    for row, page in load_snapshots(data_dir):
        for link, title in {
            (year, href): title for year, _, title, href in reversed(page.links)
        }.items():
            history_by_link[link].append((row["fetched_at"], title))
    for batch in (pages.filter("page_id % 2 = 1"), pages):
        catalog = upsert_link_catalog(batch, str(output))
    assert_rows_equal(
        catalog,
        [
            (*link, history[-1][1], history[0][0], history[-1][0], len(history))
            for link, history in history_by_link.items()
        ],
    )
