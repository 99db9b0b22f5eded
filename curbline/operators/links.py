"""Discover monthly files from the links in index page snapshots.

``pages`` has ``page_id`` (unique), ``url``, ``fetched_at`` and ``html``. This module does not download anything.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.functions.file_names import lake_path, extract_file_name
from curbline.functions.values import array_diff
from curbline.operators.frames import drop_null_rows
from curbline.operators.html_pages import with_headings, with_links
from curbline.services import SERVICES, Service
from curbline.sources.workspace import materialize

CATALOG_SCHEMA = """year int, href string, title string, first_seen timestamp_ntz, last_seen timestamp_ntz,
    page_count bigint, newest_page_id bigint"""


def year_headings(pages: DataFrame) -> DataFrame:
    """Return ``page_id, year, heading`` for every year heading."""
    return with_headings(pages.select("page_id", "html")).select(
        "page_id", F.inline("headings")
    )


def page_links(
    pages: DataFrame, keep_columns: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per year-section link: ``keep_columns``, then ``year, position, title, href, is_repeat``."""
    return with_links(pages.select(*keep_columns, "html")).select(
        *keep_columns, F.inline("links")
    )


def wanted_links(links: DataFrame, services: Sequence[Service] = SERVICES) -> DataFrame:
    """Filter to links matching a service's exact title and year range, adding ``service`` and ``file_name``."""
    title, year = F.col("title"), F.col("year")
    service_name = F.coalesce(
        *[
            F.when(
                (title == service.title)
                & year.between(service.first_year, service.last_year),
                service.name,
            )
            for service in services
        ]
    )
    enriched_links = links.withColumns(
        {"service": service_name, "file_name": extract_file_name(F.col("href"))}
    )
    return drop_null_rows(enriched_links, "service")


def file_manifest(
    pages: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """List every link matching a service, including duplicates, with its file's target path in the lake."""
    target_path = lake_path(F.col("service"), F.col("year"), F.col("file_name"))
    return wanted_links(page_links(pages), services).select(
        "page_id",
        "service",
        "year",
        "position",
        "href",
        "file_name",
        target_path.alias("target_path"),
    )


def pending_downloads(
    pages: DataFrame, existing_files: DataFrame, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Return the services' Parquet files not yet downloaded, each with its first link on the latest page listing it.

    ``existing_files`` has ``service, source_year, source_file`` and may contain duplicates.
    """
    file_keys = ["service", "year", "file_name"]
    link_priority = F.struct("fetched_at", "page_id", -F.col("position"))
    return (
        wanted_links(page_links(pages, ["page_id", "fetched_at"]), services)
        .filter(F.col("file_name").endswith(".parquet"))
        .groupBy("file_name", "year", "service")
        .agg(F.max_by("href", link_priority).alias("href"))
        .join(
            existing_files.select("service", "source_year", "source_file")
            .toDF(*file_keys)
            .distinct(),
            file_keys,
            "left_anti",
        )
    )


def catalog_entries(pages: DataFrame) -> DataFrame:
    """Build a catalog row for each distinct link on each page, to be aggregated by ``merge_catalog``."""
    return (
        page_links(pages, ["page_id", "fetched_at"])
        .filter(~F.col("is_repeat"))
        .selectExpr(
            "year",
            "href",
            "title",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "1L AS page_count",
            "page_id AS newest_page_id",
        )
    )


def merge_catalog(entries: DataFrame) -> DataFrame:
    """Merge entries into one row per year and link, keeping the latest title. The merge is order-independent."""
    return entries.groupBy("year", "href").agg(
        F.max_by("title", F.struct("last_seen", "newest_page_id")).alias("title"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("page_count").alias("page_count"),
        F.max(F.struct("last_seen", "newest_page_id"))["newest_page_id"].alias(
            "newest_page_id"
        ),
    )


def link_changes(pages: DataFrame) -> DataFrame:
    """Return the links added or removed in each snapshot of a URL, skipping pages without links, such as error pages.

    Pages are parsed once and materialized. Snapshots are sorted using only their ids and timestamps, and the link
    sets are then joined by page id, which avoids skew from URLs with many snapshots.
    """
    # Encode links as strings, because ``array_except`` hashes strings but compares structs pairwise.
    link_keys = F.transform(
        "links", lambda link: F.concat_ws(" ", link["year"], link["href"])
    )
    parsed = with_links(pages.select("page_id", "url", "fetched_at", "html"))
    snapshots = materialize(
        parsed.filter(F.size("links") > 0).withColumn("links", link_keys), "snapshots"
    )

    # Force a sort-merge join: link sets compress so well that on-disk size understates the memory a broadcast needs.
    current_links = snapshots.select("page_id", "links").hint("merge")
    previous_links = current_links.toDF("previous_page_id", "previous_links")
    return (
        _find_previous_snapshots(snapshots)
        .join(current_links, "page_id")
        .join(previous_links, "previous_page_id")
        .select("*", F.inline(array_diff(F.col("previous_links"), F.col("links"))))
        .withColumn("item", F.split("item", " ", 2))
        .selectExpr(
            "url",
            "page_id",
            "previous_page_id",
            "int(item[0]) AS year",
            "item[1] AS href",
            "change",
        )
    )


def _find_previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """Find each snapshot's predecessor: the prior row in its range partition, or the last of an earlier partition."""
    sort_keys = ["fetched_at", "page_id"]
    partitioned = snapshots.select("url", *sort_keys).repartitionByRange(
        "url", *sort_keys
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "snapshot-order"
    )
    partition_boundaries = (
        partitioned.groupBy("url", "range")
        .agg(F.max_by("page_id", F.struct(*sort_keys)).alias("last"))
        .select(
            "url",
            "range",
            F.lag("last")
            .over(Window.partitionBy("url").orderBy("range"))
            .alias("carried"),
        )
    )
    previous_in_partition = F.lag("page_id").over(
        Window.partitionBy("url", "range").orderBy(*sort_keys)
    )
    return partitioned.join(partition_boundaries, ["url", "range"]).select(
        "url",
        "page_id",
        F.coalesce(previous_in_partition, "carried").alias("previous_page_id"),
    )
