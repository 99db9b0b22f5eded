"""Backfill a streaming job by replaying historical tables as incoming files."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbline.operators.frames import distinct_values
from curbline.session import run_concurrently
from curbline.sources.filesystem import FileSystem
from curbline.sources.workspace import scratch_folder


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    batch_key: Column,
    start_job: Callable[[str], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Write each table to ``<inbox>/<table name>`` in batches, running ``start_job(inbox)`` after each batch.

    Batches are ordered by ``batch_key``, such as the monthly file or day, and rows with the same key share a batch.
    The job stops after each batch and resumes from its checkpoint for the next.
    """
    with scratch_folder(spark, "replay") as temp_dir:
        filesystem = FileSystem(spark, temp_dir)

        def stage_table(name: str) -> None:
            filesystem.make_folder(f"{temp_dir}/inbox/{name}")
            df = tables[name].withColumn(
                "delivery", delivery_number(tables[name], batch_key, num_batches)
            )
            df.write.partitionBy("delivery").parquet(f"{temp_dir}/staged/{name}")

        run_concurrently(spark, stage_table, tables)
        for batch_index in range(num_batches):
            for name in tables:
                if filesystem.exists(
                    staging_path := f"{temp_dir}/staged/{name}/delivery={batch_index}"
                ):
                    filesystem.move(
                        staging_path, f"{temp_dir}/inbox/{name}/delivery-{batch_index}"
                    )
            start_job(f"{temp_dir}/inbox").awaitTermination()


def delivery_number(df: DataFrame, batch_key: Column, num_batches: int) -> Column:
    """Return a zero-based batch index that splits the distinct keys into contiguous ranges of similar size."""
    keys = distinct_values(df, batch_key)
    boundaries = [
        keys[len(keys) * batch_index // num_batches]
        for batch_index in range(1, num_batches)
        if keys
    ]
    return sum(
        ((batch_key >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
