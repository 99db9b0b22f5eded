"""Save the tables that drive a downloader: the link catalog, the file manifest and the pending downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.operators import links
from curbline.operators.frames import distinct_values
from curbline.services import SERVICES, Service
from curbline.sources.batch_store import BatchStore, StoredTable
from curbline.sources.tables import save_table
from curbline.sources.workspace import scratch_tables

_CATALOG_JOB = "link_catalog"
_NUM_BUCKETS = 4096

CATALOG = StoredTable(
    "links", f"{links.CATALOG_SCHEMA}, bucket int", sliced_by="bucket"
)
LOADED_PAGES = StoredTable(
    "loaded_pages", "page_id bigint, fetch_day int", sliced_by="fetch_day"
)


def save_manifest(
    pages: DataFrame, output: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Save the links matching the services' titles and years as ``manifest``, and return the table."""
    return save_table(links.file_manifest(pages, services), output, "manifest")


def save_pending_downloads(
    pages: DataFrame,
    existing_files: DataFrame,
    output: str,
    services: Sequence[Service] = SERVICES,
) -> DataFrame:
    """Save and return ``pending_downloads``, the list of requested files missing from ``existing_files``."""
    return save_table(
        links.pending_downloads(pages, existing_files, services),
        output,
        "pending_downloads",
    )


def upsert_link_catalog(pages: DataFrame, output: str) -> DataFrame:
    """Upsert links from a batch of page snapshots into the cumulative link catalog, and return the catalog.

    Previously loaded pages are skipped without being parsed. The catalog and the loaded pages table are committed
    atomically, so batches can arrive out of order, be replayed, or be retried after a failure. A batch
    rewrites only the hash buckets that contain its links.
    """
    store = BatchStore(pages.sparkSession, output, _CATALOG_JOB)
    dated = pages.withColumn("fetch_day", F.unix_date(F.col("fetched_at").cast("date")))
    new_pages = dated.join(
        store.slices(LOADED_PAGES, distinct_values(dated, "fetch_day")),
        "page_id",
        "left_anti",
    )
    if not new_pages.select("page_id").isEmpty():
        batch = store.next_batch()
        bucket = F.pmod(F.hash("year", "href"), _NUM_BUCKETS)
        with scratch_tables(pages.sparkSession, "catalog") as materialize:
            updates = materialize(links.merge_catalog(links.catalog_entries(new_pages)))
            affected_buckets = distinct_values(updates, bucket)
            merged = links.merge_catalog(
                store.slices(CATALOG, affected_buckets)
                .drop("bucket")
                .unionByName(updates)
            )
            store.write_slices(
                batch,
                CATALOG,
                merged.withColumn("bucket", bucket),
                replacing=affected_buckets,
            )
        store.write_slices(batch, LOADED_PAGES, new_pages.select(*LOADED_PAGES.columns))
        store.commit(batch)
    return read_link_catalog(pages.sparkSession, output)


def read_link_catalog(spark: SparkSession, output: str) -> DataFrame:
    """Read the link catalog as of the last committed batch."""
    return (
        BatchStore(spark, output, _CATALOG_JOB)
        .slices(CATALOG)
        .drop("newest_page_id", "bucket")
    )
