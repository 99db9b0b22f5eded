"""Shared DataFrame helpers for corpus operators: document columns and materialization of intermediate results."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.session import temporary_setting
from curbline.session import use_small_batches as use_small_batches
from curbline.sources.workspace import Store, materialize, scratch_tables

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings, keeping every row."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a deterministic fold from 0 to ``num_folds - 1`` for train/test splits. Null IDs get a null fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each join key appears once in the result."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, cleaning up its shuffle files immediately."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, label)


@contextmanager
def steps(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``stored`` for an operator's intermediate results, which are deleted on exit."""
    with scratch_tables(spark, label) as write:

        def store(df: DataFrame) -> DataFrame:
            with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                return write(df)

        yield store
