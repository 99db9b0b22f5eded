"""Run a Curbline job. The master and all other Spark settings come from spark-submit or spark-defaults.conf."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs import compaction, crawl_lists, curation, daily_reports, profiling
from curbline.jobs.backfill import backfill_reports
from curbline.jobs.incremental_report import merge_new_files
from curbline.jobs.reissues import ReissueJob
from curbline.jobs.training import train_and_score
from curbline.models.predictors import PREDICTORS
from curbline.operators import coverage, daily, inventory
from curbline.operators.roles import trip_days
from curbline.plans.catalog import QUERIES
from curbline.services import (
    FOR_HIRE,
    HIGH_VOLUME,
    SERVICE_NAMES,
    SERVICES,
    YELLOW,
    Service,
)
from curbline.sources.lake import Lake, Services, Years
from curbline.sources.lake_writer import write_monthly_files
from curbline.sources.tables import read_stored_layouts
from curbline.streaming import activity, ingest, reports

STREAMS = {
    "daily-report": (reports.start_daily_report, reports.read_daily_report),
    "census": (reports.start_census, reports.read_census),
    "distinct-trips": (ingest.start_distinct_trips, ingest.read_distinct_trips),
    "download-queue": (ingest.start_download_queue, ingest.read_download_queue),
    "zone-demand": (activity.start_zone_demand, activity.read_zone_demand),
    "base-sessions": (activity.start_base_sessions, activity.read_base_sessions),
}


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query over a directory of flat tables."""
    return QUERIES[name](spark, data_dir)


def lay_out(spark: SparkSession, data_dir: str, lake: str) -> DataFrame:
    """Write the flat trip tables to the lake as monthly files."""
    write_monthly_files(Lake(spark, lake), read_stored_layouts(spark, data_dir))
    return census(spark, lake)


def scan(
    spark: SparkSession, lake: str, service: str, years: Years = None
) -> DataFrame:
    """Read a service's monthly files as one table."""
    return Lake(spark, lake).scan(service, years)


def census(
    spark: SparkSession, lake: str, services: Services = SERVICE_NAMES
) -> DataFrame:
    """Count rows per service and across the whole lake."""
    return inventory.count_rows_by_service(
        Lake(spark, lake).footers(services), services
    )


def files(
    spark: SparkSession,
    lake: str,
    services: Services = SERVICE_NAMES,
    years: Years = None,
) -> DataFrame:
    """List the monthly files with their row counts and sizes."""
    return inventory.file_inventory(Lake(spark, lake).footers(services, years))


def schemas(
    spark: SparkSession,
    lake: str,
    services: Services = SERVICE_NAMES,
    years: Years = None,
) -> DataFrame:
    """List the columns stored in each year partition."""
    schemas_df = inventory.schemas_by_year(Lake(spark, lake).footers(services, years))
    return schemas_df.orderBy(*schemas_df.columns)


def daily_report(
    spark: SparkSession,
    lake: str,
    output: str,
    service: str = HIGH_VOLUME.name,
    years: Years = None,
) -> DataFrame:
    """Save one daily CSV report per year partition."""
    return daily_reports.save_yearly_reports(
        spark, lake, years, output, service
    ).orderBy("source_year", "pickup")


def weekday_profile(
    spark: SparkSession, lake: str, output: str, service: str = HIGH_VOLUME.name
) -> DataFrame:
    """Save one daily report over all years and average it by weekday."""
    return daily.weekday_means(
        daily_reports.save_overall_report(spark, lake, output, service)
    )


def yearly_totals(spark: SparkSession, output: str) -> DataFrame:
    """Total the trips of the reports that daily-report saved."""
    return daily_reports.sum_saved_reports(spark, output)


def backfill(
    spark: SparkSession,
    lake: str,
    output: str,
    services: Services = SERVICE_NAMES,
    years: Years = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Backfill daily reports for year partitions that are unprocessed or have changed."""
    return backfill_reports(spark, lake, services, years, output, stop_after=stop_after)


def update_report(
    spark: SparkSession, lake: str, output: str, service: str = HIGH_VOLUME.name
) -> DataFrame:
    """Merge new or changed monthly files into the stored daily report."""
    return merge_new_files(
        spark, lake, Lake(spark, lake).monthly_files(service), output
    ).orderBy("pickup")


def reissue(
    spark: SparkSession,
    lake: str,
    downloads: str,
    output: str,
    service: str = HIGH_VOLUME.name,
) -> DataFrame:
    """Replace monthly files with newer downloads and refresh the reports for the affected years."""
    job = ReissueJob(spark, lake, output, service)
    job.apply(spark.read.parquet(downloads))
    return job.reports()


def null_profile(
    spark: SparkSession,
    lake: str,
    output: str,
    service: str = YELLOW.name,
    years: Years = None,
) -> DataFrame:
    """Save the null counts of each year partition as CSV."""
    return profiling.save_null_profiles(spark, lake, years, output, service)


def calendar(
    spark: SparkSession, lake: str, service: str = YELLOW.name, years: Years = None
) -> DataFrame:
    """Count trips per month and day of month."""
    return coverage.calendar_histogram(
        trip_days(Lake(spark, lake).layouts(service, years))
    )


def normalize(
    spark: SparkSession,
    lake: str,
    output: str,
    years: Years = None,
    aliases: Sequence[str] = (),
) -> DataFrame:
    """Normalize yellow taxi trips to a single schema and save them."""
    return curation.save_normalized_trips(
        spark, lake, years, output, dict(pair.split("=") for pair in aliases)
    )


def unify(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Union all services into one trip table and save it."""
    return curation.save_unified_trips(Lake(spark, lake).layouts(), output)


def validate(spark: SparkSession, lake: str, zones: str, output: str) -> DataFrame:
    """Validate high-volume trips and split them into clean and quarantined records."""
    return curation.save_validated_trips(
        Lake(spark, lake).layouts(HIGH_VOLUME.name), spark.read.parquet(zones), output
    )


def repair(spark: SparkSession, lake: str, output: str) -> DataFrame:
    """Impute missing and invalid distances in high-volume trips and save the result."""
    return curation.save_repaired_trips(scan(spark, lake, HIGH_VOLUME.name), output)


def compact(
    spark: SparkSession,
    lake: str,
    output: str,
    rows_per_file: int = compaction.ROWS_PER_FILE,
) -> DataFrame:
    """Compact high-volume trips into files sorted by pickup time, with an index of their time ranges."""
    return compaction.compact_by_time(
        scan(spark, lake, HIGH_VOLUME.name), output, rows_per_file
    ).orderBy("file_number")


def dedupe(
    spark: SparkSession, lake: str, output: str, service: str = HIGH_VOLUME.name
) -> DataFrame:
    """Deduplicate a service's trips and save the result."""
    return curation.save_deduplicated_trips(scan(spark, lake, service), output)


def train(
    spark: SparkSession,
    model: str,
    lake: str,
    zones: str,
    first_scored_year: int,
    output: str,
) -> DataFrame:
    """Train a model on earlier years of high-volume trips, save it and score the later years."""
    trips = scan(spark, lake, HIGH_VOLUME.name)
    return train_and_score(
        PREDICTORS[model], trips, spark.read.parquet(zones), first_scored_year, output
    )


def manifest(
    spark: SparkSession, pages: str, output: str, wanted: Sequence[Service] = SERVICES
) -> DataFrame:
    """Save a manifest of the requested monthly files linked from the index pages."""
    return crawl_lists.save_manifest(spark.read.parquet(pages), output, wanted)


def pending(
    spark: SparkSession,
    pages: str,
    lake: str,
    output: str,
    wanted: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Save the list of requested files that are linked from the index pages but missing from the lake."""
    existing_files = (
        Lake(spark, lake)
        .footers()
        .filter("row_count > 0")
        .withColumnRenamed("file_name", "source_file")
    )
    return crawl_lists.save_pending_downloads(
        spark.read.parquet(pages), existing_files, output, wanted
    )


def link_catalog(spark: SparkSession, pages: str, output: str) -> DataFrame:
    """Upsert links from page snapshots into the cumulative link catalog."""
    return crawl_lists.upsert_link_catalog(spark.read.parquet(pages), output)


def watch(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    every: str | None = None,
    service: str = FOR_HIRE.name,
) -> DataFrame:
    """Run a streaming job over files arriving in a service directory or, for the census stream, the whole lake."""
    start_stream, read_result = STREAMS[stream]
    options = {"service": service} if stream == "distinct-trips" else {}
    start_stream(spark, inbox, output, every, **options).awaitTermination()
    return read_result(spark, output, **options)


def ingest_yellow(
    spark: SparkSession, inbox: str, zones: str, output: str, every: str | None = None
) -> DataFrame:
    """Validate and ingest yellow taxi trips from a landing directory."""
    ingest.start_yellow_ingest(
        spark, inbox, output, spark.read.parquet(zones), every
    ).awaitTermination()
    return ingest.read_accepted(spark, output)


COMMANDS = (
    *(query, lay_out, scan, census, files, schemas),
    *(daily_report, weekday_profile, yearly_totals, backfill, update_report, reissue),
    *(
        null_profile,
        calendar,
        normalize,
        unify,
        validate,
        repair,
        dedupe,
        compact,
        train,
    ),
    *(manifest, pending, link_catalog, watch, ingest_yellow),
)


def year_range(text: str) -> range:
    first, _, last = text.partition("-")
    return range(int(first), int(last or first) + 1)


def titled_years(text: str) -> Service:
    title, _, years = text.rpartition("=")
    return Service(title, year_range(years)[0], year_range(years)[-1])


ARGUMENTS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "folder of flat Parquet tables"},
    "lake": {"help": "root of the lake of service/year/file"},
    "output": {"help": "folder for the job's reports and tables"},
    "service": {"help": "service folder, such as HighVolume"},
    "services": {"nargs": "+", "help": "service folders (default: all four)"},
    "years": {
        "type": year_range,
        "help": "a year or a range such as 2019-2024 (default: all)",
    },
    "stop_after": {"type": int, "help": "stop after this many year folders"},
    "rows_per_file": {
        "type": int,
        "help": "most rows in one file (default: %(default)s)",
    },
    "downloads": {
        "help": "Parquet table of whole files with source_year, source_file and fetched_at"
    },
    "aliases": {
        "nargs": "+",
        "metavar": "COLUMN=FIELD",
        "help": "further names of the declared fields",
    },
    "zones": {"help": "Parquet table of the zones"},
    "model": {"choices": PREDICTORS},
    "first_scored_year": {
        "type": int,
        "help": "year folders before this one are for training",
    },
    "pages": {"help": "Parquet table of index page snapshots"},
    "wanted": {
        "type": titled_years,
        "nargs": "+",
        "metavar": "TITLE=YEARS",
        "help": "link titles and their years",
    },
    "stream": {"choices": STREAMS},
    "inbox": {"help": "folder in which files arrive"},
    "every": {
        "help": "keep running with this interval, such as '5 minutes' (default: stop when caught up)"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **ARGUMENTS[name])
            else:
                subparser.add_argument(
                    "--" + name.replace("_", "-"),
                    default=parameter.default,
                    **ARGUMENTS[name]
                )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print (default: 20)"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet table instead"
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command, num_rows, save_path = (
        arguments.pop(name) for name in ("command", "rows", "save")
    )
    result = command(
        SparkSession.builder.appName("curbline").getOrCreate(), **arguments
    )
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)
