"""Exact deduplication that avoids shuffle skew from heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. These are counted exactly and their winning rows, at
most ``num_counters``, are broadcast so that their duplicates are resolved map-side. Only the remaining digests are
shuffled, and none of them accounts for more than ``1 / (num_counters + 1)`` of the rows.

Texts are compared ignoring ASCII whitespace, with null treated as an empty string. The row with the most code points
is kept, with ties broken by the smallest ``doc_id`` (nulls last). If rows still tie, exactly one is kept.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.arrays import WHITESPACE
from curbline.llm.frames import steps, stored, text_or_empty

NUM_COUNTERS = 4096


def find_duplicate_groups(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each row of ``docs``.

    Repeated rows are counted separately, and empty input produces an empty result.
    """
    digests = stored(_compute_digests(docs), "digests")
    heavy_hitters = F.broadcast(resolve_heavy_hitters(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    infrequent_digests = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "group_size": F.count("*").over(digest_window),
            "winner": F.min("claim").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(infrequent_digests)
        .select(
            "claim.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("claim.row") == F.col("winner.row")).alias("kept"),
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Keep the top-ranked row for each text, preserving all input columns regardless of their names."""
    with steps(docs.sparkSession, "digests") as store:
        heavy_hitters = resolve_heavy_hitters(
            store(_compute_digests(docs)), num_counters
        )
    rows = docs.select(
        _digest().alias("digest"),
        F.struct(*_ranking_columns()).alias("claim"),
        F.struct("*").alias("doc"),
    )
    best_ranks = heavy_hitters.select(
        "digest", F.col("winner").dropFields("row").alias("winner")
    )
    return (
        rows.join(F.broadcast(best_ranks), "digest", "left")
        .where(F.col("winner").isNull() | (F.col("claim") == F.col("winner")))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
        )
        .where(F.col("place") == 1)
        .select("doc.*")
    )


def resolve_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return ``digest``, ``group_size`` and ``winner`` for each heavy hitter.

    A heavy hitter is a duplicated digest that accounts for more than ``1 / (num_counters + 1)`` of the rows.
    """
    count_threshold = max(1, digests.count() // (num_counters + 1))
    exact_counts = (
        digests.join(
            F.broadcast(find_heavy_hitter_candidates(digests, num_counters)),
            "digest",
            "semi",
        )
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min("claim").alias("winner"))
    )
    return stored(
        exact_counts.where(F.col("group_size") > count_threshold), "frequent-digests"
    )


def find_heavy_hitter_candidates(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return at most ``num_counters`` digests, including all with a frequency above ``1 / (num_counters + 1)``."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch["digest"].value_counts(), fill_value=0)
            if len(summary) > num_counters:
                summary -= summary.nlargest(num_counters + 1).iloc[-1]
                summary = summary[summary > 0]
        if len(summary):
            yield pd.DataFrame(
                {"digest": summary.index, "seen": summary.to_numpy("int64")}
            )

    summaries = digests.select("digest").mapInPandas(
        summarize, "digest binary, seen long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("seen").alias("seen"))
    return merged.orderBy(F.desc("seen"), "digest").limit(num_counters).select("digest")


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Compute each row's digest and ranking key (``claim``). The key's row ID is stable only once materialized."""
    ranking_key = F.struct(
        *_ranking_columns(), F.monotonically_increasing_id().alias("row")
    )
    return docs.select(_digest().alias("digest"), ranking_key.alias("claim"))


def _digest() -> Column:
    text = text_or_empty()
    for char in WHITESPACE.decode():
        text = F.replace(text, F.lit(char))
    return F.unhex(F.sha2(text, 256))


def _ranking_columns() -> list[Column]:
    """Return ascending sort keys that rank the row to keep first."""
    doc_id = F.col("doc_id").cast("long")
    return [
        (-F.length(text_or_empty())).alias("brevity"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("doc_id"),
    ]
