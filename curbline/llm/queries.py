"""Predefined queries for each corpus operator over the ``documents``, ``labels`` and ``embeddings`` tables.

Where SQL can reproduce a query's exact columns, the equivalent DuckDB statement is defined next to it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    mixing,
    packing,
    repeated_spans,
    secret_scan,
    toxicity,
)
from curbline.llm.frames import assign_fold, use_small_batches
from curbline.llm.license_templates import FAMILY_PHRASES
from curbline.llm.vocabularies import vocabulary_path
from curbline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.3
PASSAGE_WORDS = 51


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, configuring the session with small batches to accommodate full texts."""
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out the labels of a quarter of the ids for evaluation."""
    held_out = assign_fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(read_documents(spark, data_dir), labels).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per fixed rule, a digest of those rules' spans, and all detected spans."""
    scanned = secret_scan.scan_secrets(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(secret_scan.format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
    )


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept, text_sha256
FROM digests
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group, ignoring whitespace."""
    groups = exact_dedup.find_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(5, 2, 1), volume=1.5, epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it adds to the training mix."""
    return plan_training_mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license-family phrase positions and labels, all matched labels, and the top score."""
    scanned = license_scan.scan_licenses(read_documents(spark, data_dir))

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def _language_is_held_out() -> Column:
    return assign_fold(F.col("doc_id"), 5) == 0


def train_language_model_with_holdout(docs: DataFrame) -> language_id.LanguageModel:
    """Train a language identification model, excluding the held-out fifth of the ids and rows with a null id."""
    return language_id.train_language_model(docs.filter(~_language_is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and its probability."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(_language_is_held_out(), F.lit(False)).alias("held_out")
    return language_id.identify_languages(
        docs, train_language_model_with_holdout(docs)
    ).select("doc_id", held_out, "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and its placement in a 2,048-token sequence."""
    docs = read_documents(spark, data_dir)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_documents(
        docs, vocabulary_path(TOKENIZER_FILE), payload=checksum
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is removed as repeated 400-byte passages, and a digest of the remaining text.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, whether or not they were removed.
    """
    deduplicated = repeated_spans.remove_repeated_spans(
        read_documents(spark, data_dir), report_words=PASSAGE_WORDS
    )
    repeated_word_count = F.aggregate(
        "word_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeated_word_count.alias("n_repeated_words"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using Jaccard similarity >= 0.8 over five-word shingles."""
    clusters = jaccard_join.find_near_duplicate_clusters(
        read_documents(spark, data_dir)
    )
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, using cosine similarity >= 0.98."""
    clusters = embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )
