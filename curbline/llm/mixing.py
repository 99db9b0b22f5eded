"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions.

Each source is a queue of its documents in shuffled order, repeated for every epoch. A document's virtual finish time
is its source's cumulative word count divided by the source's target. Serving all queues in finish-time order keeps
every segment of the mix close to the target proportions. The mix ends when the word budget is exhausted.

All running totals use range partitioning, so neither a large source nor a long list of sources ends up in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.frames import null_safe_join, steps, stored, text_or_empty
from curbline.sources.workspace import Store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DOCUMENT_KEY = ["doc_id", "source", "text_hash"]


def round_robin_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    return F.get(
        F.array(*map(F.lit, weights)),
        ((F.col("source_rank") - 1) % len(weights)).cast("int"),
    )


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted sources and the null source."""
    cases = [
        F.when(F.col("source") == name, float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(float(default)))


def plan_mix(
    docs: DataFrame, weight: Column, volume: float = 1.0, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Plan how often and where each document appears in a mix of ``volume`` times the corpus word count.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_rank``. Each source is capped at
    ``epochs`` times its word count, and any shortfall is redistributed among the other sources by weight.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``text_hash``, ``size`` in words, ``source_size``,
    the source's ``target``, the number of words ``taken``, and the ``positions`` (word offsets) at which the document
    starts in the mix. Documents are never truncated. A null source is treated as its own source and a null id as a
    regular id. Null or empty texts and sources without a positive weight are never sampled. Duplicate rows are queued
    separately, ties are broken by source rank, and empty input returns an empty plan.
    """
    if volume < 0 or epochs < 1:
        raise ValueError("volume must not be negative and epochs must be at least 1")
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    with steps(docs.sparkSession, "mix") as store:
        doc_sizes = store(
            docs.select(
                *_document_key_columns(),
                word_count.alias("size"),
                F.monotonically_increasing_id().alias("row")
            )
        )
        sources = store(_compute_source_stats(doc_sizes, weight, store))
        budget = volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
        queued = _schedule_documents(
            doc_sizes, _with_targets(sources, budget, epochs), epochs, seed, store
        )
        sort_keys = [F.asc_nulls_last("finish"), "source_rank", "row"]
        scheduled = with_running_totals(
            queued, sort_keys, {"served": F.col("size")}, store
        )
        start = F.when(
            F.col("finish").isNotNull() & (F.col("served") <= budget),
            F.col("served") - F.col("size"),
        )
        plan = scheduled.groupBy(
            "row", *_DOCUMENT_KEY, "size", "source_size", "target"
        ).agg(F.sort_array(F.collect_list(start)).alias("positions"))
        return stored(
            plan.withColumn("taken", F.col("size") * F.size("positions")).drop("row"),
            "mix-plan",
        )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, in_order: bool = False
) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once per position in ``plan``.

    ``in_order`` sorts the result by position, at the cost of a second shuffle of the texts. Rows with the same id,
    source and text are treated as interchangeable and deduplicated before the join.
    """
    unique_docs = docs.select(
        *_document_key_columns(), F.struct("*").alias("doc")
    ).dropDuplicates(_DOCUMENT_KEY)
    positions = plan.select(*_DOCUMENT_KEY, F.explode("positions").alias("position"))
    mix = null_safe_join(unique_docs, positions, _DOCUMENT_KEY)
    return (mix.orderBy("position") if in_order else mix).select("doc.*")


def with_running_totals(
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    totals: Mapping[str, Column],
    store: Store,
) -> DataFrame:
    """Add global running totals ordered by ``sort_keys``, including the current row.

    Rows are range-partitioned and summed within each partition. Only one row per partition is collected and broadcast.
    """
    partitioned = store(
        df.repartitionByRange(*sort_keys).withColumn("range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("range").agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offset_window = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = subtotals.select(
        "range",
        *(
            F.coalesce(F.sum(name).over(offset_window), F.lit(0)).alias(name)
            for name in totals
        )
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in totals.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "range")
        .withColumns(running_totals)
        .drop("range")
    )


def _document_key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def _compute_source_stats(
    doc_sizes: DataFrame, weight: Column, store: Store
) -> DataFrame:
    """Compute each source's size, rank and weight, and the cumulative word count up to and including it."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = {"source_rank": F.lit(1), "source_end": F.col("source_size")}
    ranked = with_running_totals(
        source_sizes, [F.asc_nulls_last("source")], totals, store
    )
    return ranked.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))


def _with_targets(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight to meet the budget within source caps."""
    max_words = (F.col("source_size") * epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * F.col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, words_per_weight * F.col("weight"))
            )
        words_per_weight = next_words_per_weight


def _schedule_documents(
    doc_sizes: DataFrame, sources: DataFrame, epochs: int, seed: int, store: Store
) -> DataFrame:
    """Return one row per document and epoch with its virtual ``finish`` time, or null if it cannot be sampled."""
    sort_keys = [
        F.asc_nulls_last("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text_hash"),
        "doc_id",
        "row",
    ]
    doc_offsets = with_running_totals(
        doc_sizes, sort_keys, {"end": F.col("size")}, store
    )
    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("end") - F.col("source_end")
    )
    queued = (
        null_safe_join(doc_offsets, sources, ["source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .withColumn(
            "finish",
            F.when(F.col("size") > 0, F.try_divide(cumulative_words, F.col("target"))),
        )
    )
    return queued.select(
        "row", *_DOCUMENT_KEY, "size", "source_size", "source_rank", "target", "finish"
    )
