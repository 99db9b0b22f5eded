"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all training texts. The weights are fitted with follow-the-regularised-leader
(FTRL) on a bounded sample balanced by language, and the softmax temperature is calibrated on a holdout split of that
sample. Frequency counting and prediction never truncate or shuffle the texts.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    byte_view,
    run_start_mask,
    slices,
)
from curbline.llm.frames import stored, select_texts, text_or_empty
from curbline.llm.linear import SparseRows, fit_ftrl, fit_temperature, softmax

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_CALIBRATE_EVERY = 5
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` is ``languages`` by ``features``, omitting features with all-zero weights."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float


def train_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 3000,
    l1: float = 0.01,
    l2: float = 0.01,
    epochs: int = 3,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, fitting the weights on at most ``max_examples`` distinct texts.

    Rows with a null ``lang`` are ignored, and texts without letters are not used as examples. If no examples remain,
    the model has no languages and predicts every text as undetermined.
    """
    train_df = labelled_docs.filter(F.col("lang").isNotNull()).select(
        text_or_empty().alias("text"), "lang"
    )
    idf = _inverse_document_frequencies(train_df.select("text"))
    examples = (
        _sample_training_examples(train_df, idf, max_examples)
        .toArrow()
        .sort_by([("draw", "ascending"), ("lang", "ascending")])
    )
    if not len(examples):
        return LanguageModel(
            [], idf, np.empty(0, int), np.empty((0, 0)), np.empty(0), 1.0
        )

    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    features, columns = np.unique(
        pc.list_flatten(examples["columns"]).to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(pc.list_value_length(examples["columns"]).to_numpy())
    rows = SparseRows(offsets, columns, pc.list_flatten(examples["values"]).to_numpy())
    indices_by_language = (
        np.flatnonzero(labels == language) for language in range(len(languages))
    )
    holdout_idx = np.concatenate(
        [
            indices[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
            for indices in indices_by_language
        ]
    )
    train_idx = np.setdiff1d(np.arange(len(rows)), holdout_idx)

    targets = np.eye(len(languages))[labels[train_idx]]
    weights, intercepts = fit_ftrl(
        rows.take(train_idx), targets, len(features), l1, l2, rate=2.0, epochs=epochs
    )
    temperature = fit_temperature(
        rows.take(holdout_idx).times(weights) + intercepts, labels[holdout_idx]
    )
    is_nonzero = weights.any(axis=0)
    return LanguageModel(
        list(languages),
        idf,
        features[is_nonzero],
        weights[:, is_nonzero],
        intercepts,
        temperature,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its calibrated probability ``score`` for each row of ``docs``.

    Predictions use only the text, which is never truncated. Null texts and texts without letters get ``und`` with
    score 0. Ties go to the language that sorts first. Ids are passed through, so they may be null or duplicated.
    Empty input returns an empty result.
    """
    return (
        select_texts(docs)
        .withColumn("guess", _predict_language(docs.sparkSession, model))
        .select("doc_id", "guess.*")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``, with all columns."""
    scored_docs = docs.select(
        F.struct("*").alias("doc"),
        _predict_language(docs.sparkSession, model).alias("guess"),
    )
    is_allowed = F.col("guess.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored_docs.filter(is_allowed & (F.col("guess.score") >= min_score)).select(
        "doc.*"
    )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count hashed n-grams in each text of a slice, after lowercasing and replacing ASCII non-letters with spaces."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(texts), *[space] * LONGEST_NGRAM, separator
    )
    normalised = (
        byte_view(padded)[0].tobytes().translate(_NON_LETTERS_TO_SPACES).decode()
    )
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(padded).to_numpy()
    # N-grams starting in the trailing padding could span into the next text, so count them under a sentinel row.
    rows = (
        np.column_stack(
            [np.arange(len(texts)), np.full(len(texts), len(texts))]
        ).astype(np.uint32)
        << FEATURE_BITS
    )
    spans = np.column_stack(
        [lengths - LONGEST_NGRAM, np.full(len(texts), LONGEST_NGRAM)]
    )
    row_prefixes = np.repeat(rows.ravel(), spans.ravel())

    keys = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for start in range(0, len(code_points) - LONGEST_NGRAM, 2 * SLICE_BYTES):
        block = slice(start, start + 2 * SLICE_BYTES + LONGEST_NGRAM)
        block_keys, block_counts = _count_block(code_points[block], row_prefixes[block])
        if start:
            keys, inverse = np.unique(np.append(keys, block_keys), return_inverse=True)
            counts = np.bincount(inverse, np.append(counts, block_counts))
        else:
            keys, counts = block_keys, block_counts
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return SparseRows(
        offsets,
        (keys[: offsets[-1]] % NUM_FEATURES).astype(np.intp),
        counts[: offsets[-1]],
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.columns)
    norms = np.sqrt(counts.sums(values * values), dtype=np.float32)
    return SparseRows(
        counts.bounds, counts.columns, values / np.repeat(norms, np.diff(counts.bounds))
    )


def _count_block(
    code_points: np.ndarray, row_prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    size = len(code_points) - LONGEST_NGRAM
    keys = np.empty((LONGEST_NGRAM, size), np.uint32)
    hashes = np.zeros(size, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        np.bitwise_or(
            row_prefixes[:size], hashes >> (32 - FEATURE_BITS), out=keys[offset]
        )
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(run_start_mask(keys))
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            NUM_FEATURES + 1, np.int64
        )  # The last element holds the total document count.
        for batch in slices(batches):
            np.add.at(counts, ngram_counts(batch["text"]).columns, 1)
            counts[NUM_FEATURES] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = texts.mapInArrow(count_doc_frequencies, "feature long, texts long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.zeros(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((counts[NUM_FEATURES] + 1) / (counts[:NUM_FEATURES] + 1))
    ).astype(np.float32)


def _sample_training_examples(
    docs: DataFrame, idf: np.ndarray, max_examples: int
) -> DataFrame:
    """Sample and featurize a roughly equal number of texts per language. Duplicates are sampled as a single text."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = tf_idf(batch["text"], idf)
            columns, values = (
                pa.ListArray.from_arrays(rows.bounds, x)
                for x in (np.int32(rows.columns), rows.values)
            )
            examples = {
                "lang": batch["lang"],
                "draw": batch["draw"],
                "columns": columns,
                "values": values,
            }
            yield pa.record_batch(examples).filter(_has_letter(batch["text"]))

    lang_counts = stored(docs.groupBy("lang").count(), "language-sizes")
    quota = max_examples / max(1, lang_counts.count())
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sampled = (
        docs.join(lang_counts, "lang")
        .withColumn("draw", unit_hash * F.col("count"))
        .filter(F.col("draw") < quota)
    )
    distinct = sampled.select("lang", "draw", "text").distinct()
    featurized = distinct.mapInArrow(
        featurize, "lang string, draw double, columns array<int>, values array<float>"
    )
    return featurized.orderBy("draw", "lang").limit(max_examples)


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``, predicted from the ``text`` column."""
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    column_map = np.full(NUM_FEATURES, len(model.features))
    column_map[model.features] = np.arange(len(model.features))
    model_bc = spark.sparkContext.broadcast(
        (model.idf, column_map, np.pad(np.float32(model.weights), [(0, 0), (0, 1)]))
    )
    languages = pa.array(model.languages)
    intercepts = model.intercepts
    temperature = model.temperature

    def predict_batch(texts: pa.Array) -> pa.Array:
        idf, columns, weights = model_bc.value
        rows = tf_idf(texts, idf)
        logits = (
            SparseRows(rows.bounds, columns.take(rows.columns), rows.values).times(
                weights
            )
            + intercepts
        )
        probs = softmax(logits / temperature)
        has_letter = _has_letter(texts)
        lang_pred = pc.if_else(
            has_letter, languages.take(probs.argmax(axis=1)), UNDETERMINED
        )
        score = pc.if_else(has_letter, probs.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    @F.arrow_udf("lang_pred string, score double")
    def detect_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(batch["text"])
                for batch in slices([pa.record_batch({"text": texts})])
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not inline it into a filter and evaluate it twice per row.
    return detect_language.asNondeterministic()(text_or_empty())
