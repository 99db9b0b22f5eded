"""Toxicity scoring with weak supervision.

1. Labeling functions (LFs) are lexicons and regex patterns. Some are built in, and additional lexicons are mined from a
   small labeled sample, which extends the method to other languages.
2. A single pass extracts features from each full text: the LFs that fire and the predictive terms that occur.
3. A generative label model learns the LFs' accuracies and correlations from their votes on all documents.
4. A linear classifier over the features is trained on the label model's posteriors and produces the scores.

A term is a lowercase word, or a word prefix followed by ``*``. A trailing ``+`` requires at least two occurrences.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    lengths_to_offsets,
    lookup_word_ids,
    offsets_to_parent_indices,
    slices,
    split_words,
)
from curbline.llm.frames import steps, stored, select_texts
from curbline.llm.label_model import LabelModel, fit_label_model
from curbline.llm.linear import SparseRows, fit_ftrl, softmax

# Common abusive English terms, by category.
LEXICONS = {
    "insults": (
        "cretin",
        "dimwit",
        "dumbass",
        "halfwit",
        "idiot*",
        "imbecile",
        "jerk",
        "loser*",
        "moron*",
        "stupid",
    ),
    "contempt": (
        "degenerate",
        "filth*",
        "lowlife",
        "parasite",
        "scum*",
        "subhuman",
        "vermin",
        "vile",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch*",
        "bullshit",
        "fuck*",
        "shit*",
        "wanker",
    ),
}

# Patterns for abusive phrases, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)(?: such| so| just)?(?: an?)? (?:dumb|ugly|useless|joke|failure|waste)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|i(?: will|'ll) (?:kill|hurt|destroy) you|you deserve to die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}

STEM_LENGTHS = (4, 5, 7)
NUM_MINED_LEXICONS = 6
MAX_LABELING_FUNCTIONS = 20

# Cap the terms each text contributes, since near-duplicates of a toxic text make all of its rare words look predictive.
_TERMS_PER_TEXT = 100

_TERMS_SCHEMA = "term string, texts long, uses long, toxic_texts array<long>"
_FEATURES_SCHEMA = "doc_id long, text_hash long, votes long, cues array<int>"


@dataclass(frozen=True)
class LabelingFunctions:
    """Named lexicons and patterns, plus ``hints``: additional terms used only as classifier features."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]
    hints: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted({*self.hints}.union(*self.lexicons.values()))


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray
    intercepts: np.ndarray


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 10_000,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``, based only on its text.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1), and at most ``max_labels`` of its IDs are used. Rows with
    a null in either column are ignored, and conflicting labels resolve to 1. Without labels, only built-in LFs vote.
    The label model is fitted on the votes for all rows, and the classifier on at most ``max_examples`` distinct texts.

    Texts are never truncated, and null or empty texts are scored as having no active features. Identical texts get
    identical scores. IDs may be null or duplicated. Empty input produces an empty result.
    """
    sampled_labels = sample_labels(labels, max_labels)
    lfs = mine_labeling_functions(docs, sampled_labels)
    features = stored(extract_features(docs, lfs), "toxicity-cues")
    return score_features(
        features, train_toxicity_model(features, sampled_labels, lfs, max_examples)
    )


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Deduplicate labels by ``doc_id`` and take a hash-based sample of at most ``max_labels`` IDs."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("toxic").cast("boolean").alias("toxic"),
    )
    deduplicated = (
        typed_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return stored(
        deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels),
        "known-labels",
    )


def mine_labeling_functions(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int = 2000,
    min_precision: float = 0.66,
) -> LabelingFunctions:
    """Return the built-in LFs plus lexicons of terms found mostly in texts labeled toxic (see ``sample_labels``)."""
    examples = (
        select_texts(docs)
        .join(F.broadcast(labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with steps(docs.sparkSession, "toxic-terms") as store:
        term_counts = store(
            examples.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
                _count_terms, _TERMS_SCHEMA
            )
        )
        top_terms = store(
            _select_predictive_terms(term_counts, max_terms, min_precision)
        )
        grouped_terms = (
            term_counts.drop("uses")
            .join(F.broadcast(top_terms), "term")
            .groupBy("term", "uses")
        )
        candidates = grouped_terms.agg(
            F.flatten(F.collect_list("toxic_texts")).alias("toxic_texts")
        ).toArrow()
    lexicons = _build_covering_lexicons(
        candidates.sort_by([("uses", "descending"), ("term", "descending")])
    )
    mined_lexicons = {
        f"mined_{i}": lexicon for i, lexicon in zip(range(NUM_MINED_LEXICONS), lexicons)
    }
    return LabelingFunctions(
        LEXICONS | mined_lexicons, PATTERNS, candidates["term"].to_pylist()
    )


def extract_features(docs: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    """Compute each row's ``votes`` (a bitmask of the LFs that fire) and ``cues`` (active feature indices).

    The binary features indicate whether at least k LFs fire for each k, which LFs fire, and which terms occur.
    """
    if len(lfs.names) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters keep the table of vote patterns small; merge similar ones"
        )
    base_terms = pa.array(
        [term.removesuffix("+") for term in lfs.terms], pa.string()
    ).dictionary_encode()
    min_counts = np.array([1 + term.endswith("+") for term in lfs.terms])
    lexicon_masks = [
        np.isin(lfs.terms, list(lexicon)) for lexicon in lfs.lexicons.values()
    ]

    def featurize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            term_counts = np.zeros((len(batch), len(base_terms.dictionary)), np.int32)
            rows, forms = _extract_term_forms(batch["text"])
            for terms, term_ids in forms:
                vocab_ids = np.append(
                    lookup_word_ids(terms, base_terms.dictionary), -1
                )[term_ids]
                np.add.at(
                    term_counts, (rows[vocab_ids >= 0], vocab_ids[vocab_ids >= 0]), 1
                )
            has_term = term_counts[:, base_terms.indices.to_numpy()] >= min_counts
            pattern_votes = [
                np.asarray(pc.match_substring_regex(batch["text"], pattern))
                for pattern in lfs.patterns.values()
            ]
            votes = np.column_stack(
                [has_term[:, mask].any(axis=1) for mask in lexicon_masks]
                + pattern_votes
            )
            features = np.column_stack([np.sort(votes, axis=1), votes, has_term])
            feature_indices = pa.ListArray.from_arrays(
                lengths_to_offsets(features.sum(axis=1)),
                np.int32(np.nonzero(features)[1]),
            )
            columns = [
                batch["doc_id"],
                batch["text_hash"],
                votes @ (1 << np.arange(votes.shape[1])),
                feature_indices,
            ]
            yield pa.record_batch(columns, ["doc_id", "text_hash", "votes", "cues"])

    return (
        select_texts(docs)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(featurize_partition, _FEATURES_SCHEMA)
    )


def train_toxicity_model(
    features: DataFrame, labels: DataFrame, lfs: LabelingFunctions, max_examples: int
) -> ToxicityModel:
    """Fit the label model on the votes for all rows, and the classifier on at most ``max_examples`` distinct texts."""
    label_conditions = {
        "open": F.col("toxic").isNull(),
        "no": ~F.col("toxic"),
        "yes": F.col("toxic"),
    }
    count_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in label_conditions.items()
    ]
    vote_counts = (
        features.join(F.broadcast(labels), "doc_id", "left")
        .groupBy("votes")
        .agg(*count_exprs)
        .toArrow()
        .sort_by("votes")
    )
    label_counts = np.column_stack(
        [vote_counts["no"].to_numpy(), vote_counts["yes"].to_numpy()]
    )
    label_model = fit_label_model(
        _unpack_votes(vote_counts["votes"], lfs),
        vote_counts["open"].to_numpy(),
        label_counts,
    )

    examples = (
        features.select("text_hash", "votes", "cues")
        .distinct()
        .orderBy("text_hash")
        .limit(max_examples)
        .toArrow()
    )
    posterior = label_model.posterior(_unpack_votes(examples["votes"], lfs))
    targets = np.column_stack([1 - posterior, posterior])
    num_features = 2 * len(lfs.names) + len(lfs.terms)
    epochs = min(200, max(2, max_examples // max(1, len(examples))))
    weights, intercepts = fit_ftrl(
        _to_sparse_rows(examples["cues"]),
        targets,
        num_features,
        l1=0.5,
        l2=0.1,
        rate=1.0,
        epochs=epochs,
    )
    return ToxicityModel(lfs, label_model, weights, intercepts)


def score_features(features: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. ``features`` must have been extracted with the model's LFs."""
    weights = model.weights
    intercepts = model.intercepts

    @F.arrow_udf("double")
    def predict_toxicity(feature_indices: pa.Array) -> pa.Array:
        return pa.array(
            softmax(_to_sparse_rows(feature_indices).times(weights) + intercepts)[:, 1]
        )

    return features.select("doc_id", predict_toxicity("cues").alias("score"))


def _extract_term_forms(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[pa.Array, np.ndarray]]]:
    """Return each word's row index and, per term form, the distinct terms and each word's term ID (-1 if none)."""
    words, offsets = split_words(pc.utf8_lower(texts), ASCII_NON_ALPHANUMERIC)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    forms = [(vocabulary, word_ids)]
    for length in STEM_LENGTHS:
        prefixes = pc.utf8_replace_slice(vocabulary, length, 2**31 - 1, "*")
        stems = pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length), prefixes, None
        ).dictionary_encode()
        forms.append(
            (
                stems.dictionary,
                stems.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids],
            )
        )
    return offsets_to_parent_indices(offsets), forms


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency, occurrence count and toxic text hashes, per batch slice."""
    for batch in slices(batches, 2 << 20):
        is_toxic = np.asarray(batch["toxic"])
        rows, forms = _extract_term_forms(batch["text"])
        for terms, term_ids in forms:
            pair_keys, counts = np.unique(
                (term_ids * len(batch) + rows)[term_ids >= 0], return_counts=True
            )
            for min_count, suffix in enumerate(["", "+"], 1):
                term_idx, row_idx = np.divmod(
                    pair_keys[counts >= min_count], len(batch)
                )
                doc_freqs = np.bincount(term_idx, minlength=len(terms))
                toxic_mask = is_toxic[row_idx]
                toxic_offsets = lengths_to_offsets(
                    np.bincount(term_idx[toxic_mask], minlength=len(terms))
                )
                columns = {
                    "term": pc.binary_join_element_wise(
                        terms.cast(pa.string()), suffix, ""
                    ),
                    "texts": doc_freqs,
                    "uses": np.bincount(
                        term_idx, counts[counts >= min_count], len(terms)
                    ).astype(np.int64),
                    "toxic_texts": pa.ListArray.from_arrays(
                        toxic_offsets, batch["text_hash"].take(row_idx[toxic_mask])
                    ),
                }
                yield pa.record_batch(columns).filter(doc_freqs > 0)


def _select_predictive_terms(
    term_counts: DataFrame, max_terms: int, min_precision: float
) -> DataFrame:
    """Return the top ``max_terms`` terms meeting ``min_precision``, by toxic text count, with their ``uses``."""
    totals = term_counts.groupBy("term").agg(
        F.sum(F.size("toxic_texts")).alias("toxic"),
        F.sum("texts").alias("texts"),
        F.sum("uses").alias("uses"),
        F.min(F.array_min("toxic_texts")).alias("proposer"),
    )
    sort_order = F.desc("toxic"), F.desc("uses"), "term"
    return (
        totals.filter(
            (F.col("toxic") >= 2) & (F.col("toxic") >= min_precision * F.col("texts"))
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("proposer").orderBy(*sort_order)),
        )
        .filter(F.col("place") <= _TERMS_PER_TEXT)
        .orderBy(*sort_order)
        .limit(max_terms)
        .select("term", "uses")
    )


def _build_covering_lexicons(
    candidates: pa.Table, min_gain: int = 3
) -> Iterator[list[str]]:
    """Yield disjoint lexicons, each a greedy (possibly partial) set cover of the toxic texts.

    Each step adds the term that covers the most uncovered texts, breaking ties by input order, until no term covers
    at least ``min_gain`` more. This excludes terms that only co-occur with stronger ones.
    """
    all_term_ids = offsets_to_parent_indices(
        lengths_to_offsets(pc.list_value_length(candidates["toxic_texts"]).to_numpy())
    )
    all_text_hashes = pc.list_flatten(candidates["toxic_texts"]).to_numpy()
    unused = np.ones(len(candidates), bool)
    while True:
        term_ids = all_term_ids[unused[all_term_ids]]
        text_hashes = all_text_hashes[unused[all_term_ids]]
        lexicon = []
        while len(term_ids) and (gains := np.bincount(term_ids)).max() >= min_gain:
            unused[best_term_id := gains.argmax()] = False
            lexicon.append(candidates["term"][best_term_id].as_py())
            uncovered = ~np.isin(text_hashes, text_hashes[term_ids == best_term_id])
            term_ids = term_ids[uncovered]
            text_hashes = text_hashes[uncovered]
        yield lexicon


def _unpack_votes(votes: pa.ChunkedArray, lfs: LabelingFunctions) -> np.ndarray:
    return (votes.to_numpy()[:, None] >> np.arange(len(lfs.names))) % 2 == 1


def _to_sparse_rows(feature_indices: pa.Array | pa.ChunkedArray) -> SparseRows:
    columns = pc.list_flatten(feature_indices).to_numpy()
    return SparseRows(
        lengths_to_offsets(pc.list_value_length(feature_indices).to_numpy()),
        columns,
        np.ones(len(columns)),
    )
