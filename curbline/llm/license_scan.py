"""Licence notice detection using a positional inverted index of each template's rarest words.

The first pass computes the document frequency of every template word. Each template is then indexed by its
highest-IDF words and their positions. The second pass looks up a document's rare template words, checks that a
template's postings align at a common start position, and verifies that its key phrases match exactly there. No text
is shuffled, and the index size is bounded by the templates.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    lookup_word_ids,
    offsets_to_parent_indices,
    slices,
    split_words,
)
from curbline.llm.frames import select_texts
from curbline.llm.license_templates import TEMPLATES, Template

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
        "score": pa.float64(),
    }
)
_SCHEMA = "doc_id long, n_words long, matches array<struct<word long, template int, label string, score double>>"


@dataclass(frozen=True)
class _IndexedTemplate:
    """The index entry for a template. Offsets are in words, relative to the start of its first key phrase."""

    number: int
    label: str
    postings: list[
        tuple[int, int, float]
    ]  # (word id, offset, IDF). The first is the anchor: that phrase's rarest word.
    phrases: list[tuple[int, np.ndarray]]  # (offset, word ids)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    num_rare_words: int = 8,
    tolerance: int = 3,
    min_score: float = 0.5,
) -> DataFrame:
    """Scan for licence notices and return ``doc_id``, ``n_words`` and ``matches`` for each row of ``docs``.

    Words are runs of digits, case-insensitive ASCII letters and any non-ASCII characters. Each match contains ``word``
    (the zero-based start position of the first key phrase), the ``template`` index, its ``label`` and a ``score``. The
    score is the IDF-weighted fraction of the template's ``num_rare_words`` rarest words found within ``tolerance``
    words of their expected positions. All occurrences are reported, sorted by position and then template. A template
    consisting of a single key phrase is never missed.

    Texts are never truncated, and null or empty texts have no words. Ids are passed through, so they may be null or
    duplicated. Empty input returns an empty result.
    """
    texts = select_texts(docs)
    vocabulary = _words(
        pa.array([template.wording for template in templates], pa.string())
    )[0].unique()
    idf = inverse_document_frequencies(texts, vocabulary)
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        entry = _index_template(template_id, template, vocabulary, idf, num_rare_words)
        index[entry.postings[0][0]].append(entry)
    is_anchor = np.isin(np.arange(len(vocabulary) + 1), list(index))

    def match_templates(word_ids: np.ndarray) -> list[tuple]:
        entries = (
            entry
            for anchor in np.unique(word_ids[is_anchor[word_ids]])
            for entry in index[anchor]
        )
        return sorted(
            match
            for entry in entries
            for match in _find_matches(word_ids, entry, tolerance, min_score)
        )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, offsets = _words(batch["text"])
            word_ids = lookup_word_ids(words, vocabulary)
            matches = [[]] * len(batch)
            for row in np.unique(
                np.searchsorted(offsets, np.flatnonzero(is_anchor[word_ids]), "right")
                - 1
            ):
                matches[row] = match_templates(
                    word_ids[offsets[row] : offsets[row + 1]]
                )
            match_array = pa.array(matches, pa.list_(_MATCH_TYPE))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets),
                    "matches": match_array,
                }
            )

    return texts.mapInArrow(scan_batches, _SCHEMA)


def inverse_document_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed, positive IDF of each vocabulary word over all texts."""
    vocab_size = len(vocabulary)

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            vocab_size + 1, np.int64
        )  # The last element holds the total document count.
        for batch in slices(batches):
            words, offsets = _words(batch["text"])
            present = np.zeros((len(batch), vocab_size + 1), bool)
            present[
                offsets_to_parent_indices(offsets), lookup_word_ids(words, vocabulary)
            ] = True
            present[:, vocab_size] = True
            counts += present.sum(axis=0)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "texts": counts})

    counts = np.zeros(vocab_size + 1)
    partial_counts = texts.select("text").mapInArrow(
        count_doc_frequencies, "word long, texts long"
    )
    for word_id, total in partial_counts.groupBy("word").agg(F.sum("texts")).collect():
        counts[word_id] = total
    return np.log((counts[vocab_size] + 2) / (counts[:vocab_size] + 1))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), ASCII_NON_ALPHANUMERIC)


def _index_template(
    template_id: int,
    template: Template,
    vocabulary: pa.Array,
    idf: np.ndarray,
    num_rare_words: int,
) -> _IndexedTemplate:
    words, offsets = _words(pa.array(re.split(r"[\[\]]", template.wording)))
    word_ids = lookup_word_ids(words, vocabulary)
    phrase_spans = list(zip(offsets[1::2], offsets[2::2]))
    if not phrase_spans or any(start == end for start, end in phrase_spans):
        raise ValueError(
            f"template {template.label} needs a key phrase, with words, in square brackets"
        )
    origin, end = phrase_spans[0]
    positions_by_idf = np.argsort(-idf[word_ids], kind="stable").tolist()
    anchor_pos = next(pos for pos in positions_by_idf if origin <= pos < end)
    positions = [anchor_pos, *(pos for pos in positions_by_idf if pos != anchor_pos)][
        :num_rare_words
    ]
    postings = [
        (int(word_ids[pos]), pos - origin, idf[word_ids[pos]]) for pos in positions
    ]
    return _IndexedTemplate(
        template_id,
        template.label,
        postings,
        [(start - origin, word_ids[start:end]) for start, end in phrase_spans],
    )


def _find_matches(
    word_ids: np.ndarray, entry: _IndexedTemplate, tolerance: int, min_score: float
) -> Iterator[tuple]:
    anchor, anchor_offset, _ = entry.postings[0]
    starts = np.flatnonzero(word_ids == anchor) - anchor_offset
    matched_idf = sum(
        idf
        * _has_nearby_position(
            np.flatnonzero(word_ids == word_id), starts + offset, tolerance
        )
        for word_id, offset, idf in entry.postings
    )
    scores = matched_idf / sum(idf for _, _, idf in entry.postings)
    is_match = scores >= min_score
    for offset, phrase in entry.phrases:
        is_match &= _has_nearby_position(
            _find_phrase_starts(word_ids, phrase),
            starts + offset,
            tolerance if offset else 0,
        )
    for start, score in zip(starts[is_match].tolist(), scores[is_match].tolist()):
        yield start, entry.number, entry.label, min(score, 1.0)


def _has_nearby_position(
    positions: np.ndarray, expected: np.ndarray, tolerance: int
) -> np.ndarray:
    """Check whether each expected position is within ``tolerance`` of any of ``positions``, which must be sorted."""
    return np.searchsorted(positions, expected + tolerance, "right") > np.searchsorted(
        positions, expected - tolerance
    )


def _find_phrase_starts(word_ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        word_ids[: max(0, len(word_ids) - len(phrase) + 1)] == phrase[0]
    )
    for offset, word_id in enumerate(phrase):
        starts = starts[word_ids[starts + offset] == word_id]
    return starts
