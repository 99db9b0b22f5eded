"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is written as
Parquet to the shared directory before the next stage reads it. All stages but the last preserve the input schema,
including any extra columns. Empty input produces empty output at every stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbline.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from curbline.llm.frames import steps, stored, use_small_batches
from curbline.llm.queries import (
    TOKENIZER_FILE,
    plan_training_mix,
    read_documents,
    train_language_model_with_holdout,
)
from curbline.llm.resuming import fingerprint_files, load_or_compute
from curbline.llm.vocabularies import vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no known language with a probability above 0.5."""
    use_small_batches(spark)
    return language_id.filter_by_language(docs, train_language_model_with_holdout(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates (word 5-gram Jaccard similarity >= 0.8)."""
    use_small_batches(spark)
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to approximate its target in the mix."""
    return mixing.apply_mix_plan(docs, plan_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and return token id chunks with positions in 2,048-token sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs, vocabulary_path(TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return the packed pieces."""
    docs, (*upstream_stages, (name, last_stage)) = read_documents(spark, sf_dir), STAGES
    with steps(spark, "corpus") as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(last_stage(spark, docs, sf_dir), name)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, DataFrame]:
    """Like ``run``, but checkpoint each stage under ``output`` and return the tables by stage name.

    A rerun, from any application, computes only the stages without a complete checkpoint. If an input file was added,
    removed or modified, all stages are recomputed and the old checkpoints are retained. Code and vocabulary changes do
    not invalidate checkpoints, so they require a different ``output``.
    """
    docs, tables = read_documents(spark, sf_dir), {}
    checkpoint_dir = f"{output}/{fingerprint_files(docs)}"
    for name, stage in STAGES:
        docs = tables[name] = load_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return tables
