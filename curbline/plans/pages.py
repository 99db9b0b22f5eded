"""Queries over the download links on the index pages."""

from pyspark.sql import DataFrame, SparkSession

from curbline.jobs import crawl_lists
from curbline.layouts import PLACE_COLUMNS
from curbline.operators import links
from curbline.operators.frames import union_all
from curbline.services import SERVICES
from curbline.sources.tables import read_layouts, read_pages
from curbline.sources.workspace import new_folder


def year_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's year headings, which indicate the years available for download."""
    return links.year_headings(read_pages(spark, data_dir))


def section_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from each year section, with its title and position in the section."""
    return links.page_links(read_pages(spark, data_dir)).drop("is_repeat")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a manifest of links and lake locations for the four services' configured years."""
    return crawl_lists.save_manifest(
        read_pages(spark, data_dir), new_folder(spark, "crawl"), SERVICES
    )


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a download list of the manifest files that have no rows in any trip table."""
    ingested_files = union_all(
        trips.select(*PLACE_COLUMNS) for trips in read_layouts(spark, data_dir)
    )
    return crawl_lists.save_pending_downloads(
        read_pages(spark, data_dir), ingested_files, new_folder(spark, "crawl")
    )


def index_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links added or removed between consecutive snapshots of each page."""
    return links.link_changes(read_pages(spark, data_dir))
