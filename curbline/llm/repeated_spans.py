"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

A *window* is a suffix truncated to ``depth`` bytes. Most-significant-digit (MSD) radix passes partition the windows
into progressively smaller groups and discard singleton groups. The groups that remain at full depth contain exactly
the duplicate windows.

The leading digit is chosen to avoid shuffling individual windows. It is the window's *anchor*, or minimizer: its short
substring with the lowest hash. Identical windows have the same anchor at the same offset. Adjacent windows usually
share an anchor too, so they are shuffled together as one *run* of overlapping windows.

1. The first pass shuffles only the anchor hashes. Most buckets contain a single run and are discarded.
2. The remaining runs are extracted from their texts. Skewed buckets that are too large for one task are split by
   further passes with increasingly long anchors, up to the full window.
3. Tasks sort the windows in each bucket by their actual bytes, eight at a time.

Hashes are only used for partitioning, so collisions affect performance but never correctness.

Word-level windows go through the same passes. Their anchors are computed on a sketch with one byte per word, their
offsets are measured in words, and they are sorted by their actual words.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.arrays import (
    byte_view,
    sliding_uint64,
    hash_substrings,
    concat_ranges,
    run_start_mask,
    slices,
)
from curbline.llm.frames import null_safe_join, steps, stored, select_texts
from curbline.llm.units import ByteUnits, Units, WordUnits
from curbline.sources.workspace import Store

MIN_REPEAT_LENGTH = 400

_DOCUMENT_KEY = ["doc_id", "owner"]
_SPAN_SCHEMA = "doc_id long, owner long, start long, end long"
# ``text`` holds the document's units from ``start`` to ``end``, and ``anchor`` is the anchor's offset within the run.
# ``bucket`` and ``text`` are null once the entire run is known to be a duplicate.
_RUN_SCHEMA = _SPAN_SCHEMA + ", bucket long, anchor long, text binary"
_MAX_CACHED_RUNS = 50_000


def remove_repeated_spans(
    docs: DataFrame,
    depth: int = MIN_REPEAT_LENGTH,
    bucket_runs: int = 1024,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``depth``-byte window that occurs more than once in the corpus.

    For each row of ``docs``, returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` (``start``
    and exclusive ``end``), and the remaining bytes as ``kept``. A span boundary may split a multi-byte character.
    Windows may overlap but never cross documents. All occurrences are removed, so no tie-breaking is needed. Buckets
    with more than ``bucket_runs`` runs are split further before sorting.

    A repeated passage of many short words may fall below the byte threshold. If ``report_words`` is set, an additional
    ``word_spans`` column lists the maximal spans, as zero-based word offsets, covered by repeated word n-grams of that
    length. Words are split on ASCII whitespace. These spans are computed on the input and are reported, not removed.

    Null texts are treated as empty, and texts shorter than ``depth`` are unchanged. IDs may be null or duplicated, and
    duplicate rows count as repeats. Empty input produces an empty result.
    """
    if depth < 1 or bucket_runs < 1:
        raise ValueError("depth and bucket_runs must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    texts = select_texts(docs).select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("owner"),
        F.col("text").cast("binary"),
    )
    annotated = _with_spans(
        texts, "spans", _find_repeated_spans(texts, ByteUnits, depth, bucket_runs)
    )
    n_bytes = F.octet_length("text").cast("long")
    deduplicated_text = _remove_spans(F.col("text"), F.col("spans"))
    columns = [
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        deduplicated_text.alias("kept"),
    ]
    if report_words is not None:
        annotated = _with_spans(
            annotated,
            "word_spans",
            _find_repeated_spans(texts, WordUnits, report_words, bucket_runs),
        )
        columns.append("word_spans")
    return annotated.select(*columns)


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start offsets of windows duplicated within their group, using a radix sort on eight-byte digits."""
    digits = sliding_uint64(data).byteswap()
    order = np.argsort(groups)
    starts = starts[order]
    is_group_start = run_start_mask(groups[order])
    for offset in range(0, depth + 8, 8):
        is_singleton = (
            is_group_start & np.append(is_group_start[1:], True)[: len(is_group_start)]
        )
        if is_singleton.any():
            starts = starts[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
        if offset >= depth or not len(starts):
            break
        digit = digits[offset:].take(starts) >> np.uint64(
            8 * max(0, offset + 8 - depth)
        )
        if (is_mismatch := run_start_mask(digit) & ~is_group_start).any():
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_mismatch]] = True
            indices = np.flatnonzero(needs_sort.take(group_ids))
            order = indices[np.lexsort((digit[indices], group_ids[indices]))]
            starts[indices], digit[indices] = starts[order], digit[order]
            is_group_start |= run_start_mask(digit)
    return starts


def group_windows_by_anchor(
    texts: pa.Array, depth: int, anchor_width: int
) -> dict[str, np.ndarray]:
    """Group consecutive windows into runs that share an anchor of ``anchor_width`` bytes.

    Returns each run's text index (``row``), ``start``, ``end``, ``anchor`` offset and anchor hash (``bucket``).
    """
    data, offsets = byte_view(texts)
    blocks = [np.empty((3, 0), np.int64)]
    for base in range(0, len(data) - depth + 1, block_size := 1 << 16):
        anchors = base + _find_anchors(
            data[base : base + block_size + depth - 1], depth, anchor_width
        )
        boundaries = np.concatenate([offsets, offsets - depth + 1]) - base
        is_run_start = run_start_mask(anchors)
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
        first_windows = np.flatnonzero(is_run_start)
        last_windows = np.append(first_windows[1:], len(anchors)) - 1
        blocks.append(
            np.stack(
                [
                    base + first_windows,
                    base + last_windows + depth,
                    anchors[first_windows],
                ]
            )
        )
    runs = np.concatenate(blocks, axis=1)
    rows = np.searchsorted(offsets, runs[0], "right") - 1
    in_bounds = runs[1] <= offsets[rows + 1]
    (starts, ends, anchors), rows = runs[:, in_bounds], rows[in_bounds]
    buckets = hash_substrings(data, anchors, np.full(len(anchors), anchor_width)).view(
        np.int64
    )
    base = offsets[rows]
    return {
        "row": rows,
        "start": starts - base,
        "end": ends - base,
        "anchor": anchors - starts,
        "bucket": buckets,
    }


def _find_anchors(data: np.ndarray, depth: int, anchor_width: int) -> np.ndarray:
    """Return the offset of each window's minimizer: its leftmost lowest-hash substring of ``anchor_width`` bytes."""
    hashes = (data + np.uint32(1)) * np.uint32(0x9E3779B1)
    for shift in _doubling_shifts(anchor_width):
        hashes = (hashes[:-shift] ^ (hashes[:-shift] >> 15)) * np.uint32(
            0x85EBCA6B
        ) + hashes[shift:]
    minimizers = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(depth - anchor_width + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    return (minimizers & 0xFFFFFFFF).view(np.int64)


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from one element to ``length`` elements by repeated doubling."""
    covered = 1
    while covered < length:
        yield (shift := min(covered, length - covered))
        covered += shift


def _find_repeated_spans(
    texts: DataFrame, units_cls: type[Units], depth: int, bucket_runs: int
) -> DataFrame:
    """Return the maximal repeated ``spans`` for each text that contains duplicate windows of ``depth`` units."""
    with steps(texts.sparkSession, "suffixes") as store:
        intervals = _find_repeated_intervals(
            texts, units_cls, depth, bucket_runs, store
        )
        doc_spans = intervals.groupBy(*_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
        return stored(
            doc_spans.withColumn("spans", _merge_intervals(F.col("spans"))),
            "repeated-spans",
        )


def _with_spans(texts: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    joined = null_safe_join(
        texts, spans.withColumnRenamed("spans", output_col), _DOCUMENT_KEY, "left"
    )
    return joined.withColumn(output_col, F.coalesce(output_col, empty_spans))


def _find_repeated_intervals(
    texts: DataFrame, units_cls: type[Units], depth: int, bucket_runs: int, store: Store
) -> DataFrame:
    """Return possibly overlapping intervals whose union covers exactly the duplicate windows."""
    initial_width, *split_widths = sorted(
        {max(1, depth * numerator // 25) for numerator in (4, 16, 23, 25)}
    )
    runs = store(
        _find_candidate_runs(texts, units_cls, depth, initial_width, bucket_runs, store)
    )
    runs_by_pass = [runs]
    for anchor_width in split_widths:
        skewed_runs = runs.filter("crowded")
        if skewed_runs.isEmpty():
            break
        subruns = store(_split_runs(skewed_runs, units_cls, depth, anchor_width))
        bucket_sizes = store(
            subruns.groupBy("bucket")
            .count()
            .filter(F.col("bucket").isNotNull() & (F.col("count") > 1))
        )
        runs = subruns.join(bucket_sizes, "bucket", "left").withColumn(
            "crowded", F.col("count") > bucket_runs
        )
        runs_by_pass.append(
            runs := store(
                runs.filter(F.col("bucket").isNull() | (F.col("count") > 1)).drop(
                    "count"
                )
            )
        )

    # Buckets that are still skewed contain single windows, nearly all of them identical within a bucket.
    skewed_windows = runs.filter("crowded")
    all_runs = reduce(DataFrame.unionByName, runs_by_pass)
    known_repeats = all_runs.filter(F.col("bucket").isNull())
    if not skewed_windows.isEmpty():
        duplicate_windows = store(
            skewed_windows.groupBy("text").count().filter(F.col("count") > 1)
        )
        known_repeats = known_repeats.unionByName(
            skewed_windows.join(duplicate_windows, "text", "semi")
        )
    bucket_repeats = _find_repeats_by_bucket(
        all_runs.filter(~F.col("crowded")), units_cls, depth
    )
    return known_repeats.select(*_DOCUMENT_KEY, "start", "end").union(bucket_repeats)


def _find_candidate_runs(
    texts: DataFrame,
    units_cls: type[Units],
    depth: int,
    anchor_width: int,
    bucket_runs: int,
    store: Store,
) -> DataFrame:
    """Return the first-pass runs that share a bucket with another run, flagging skewed buckets as ``crowded``."""

    def emit_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = group_windows_by_anchor(
                units_cls(batch["text"]).sketches(), depth, anchor_width
            )
            yield pa.record_batch(
                {"owner": batch["owner"].take(runs["row"]), "bucket": runs["bucket"]}
            )

    def extract_shared_runs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run_counts = {}
        for batch in slices(batches):
            units = units_cls(batch["text"])
            runs = group_windows_by_anchor(units.sketches(), depth, anchor_width)
            is_shared = np.isin(runs["bucket"], batch["shared"].flatten().to_numpy())
            shared_runs = _extract_runs(
                batch,
                units,
                {name: values[is_shared] for name, values in runs.items()},
                run_counts,
            )
            is_skewed = pc.is_in(
                shared_runs["bucket"], value_set=batch["crowded"].flatten()
            )
            yield shared_runs.append_column(
                "crowded", pc.if_else(shared_runs["bucket"].is_valid(), is_skewed, None)
            )

    long_texts = texts.filter(F.octet_length("text") >= depth)
    anchors = store(
        long_texts.select("owner", "text").mapInArrow(
            emit_buckets, "owner long, bucket long"
        )
    )
    bucket_sizes = store(anchors.groupBy("bucket").count().filter(F.col("count") > 1))
    skewed_buckets = F.collect_set(
        F.when(F.col("count") > bucket_runs, F.col("bucket"))
    ).alias("crowded")
    doc_buckets = store(
        anchors.join(bucket_sizes, "bucket")
        .groupBy("owner")
        .agg(F.collect_set("bucket").alias("shared"), skewed_buckets)
    )
    candidates = long_texts.join(doc_buckets, "owner").withColumn(
        "start", F.lit(0).cast("long")
    )
    return candidates.mapInArrow(extract_shared_runs, _RUN_SCHEMA + ", crowded boolean")


def _split_runs(
    runs: DataFrame, units_cls: type[Units], depth: int, anchor_width: int
) -> DataFrame:
    """Regroup the same windows into shorter runs using longer anchors."""

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_counts = {}
        for batch in slices(batches, 1 << 16):
            units = units_cls(batch["text"])
            yield _extract_runs(
                batch,
                units,
                group_windows_by_anchor(units.sketches(), depth, anchor_width),
                run_counts,
            )

    return runs.select(*_DOCUMENT_KEY, "start", "text").mapInArrow(
        split_partition, _RUN_SCHEMA
    )


def _extract_runs(
    batch: pa.RecordBatch,
    units: Units,
    runs: dict[str, np.ndarray],
    run_counts: dict[bytes, int],
) -> pa.RecordBatch:
    """Extract each run's bytes. Two copies prove a repeat, so later copies in a task get a null text and bucket."""
    rows, run_texts = runs["row"], []
    for run_text in units.pieces(
        units.bounds[rows] + runs["start"], units.bounds[rows] + runs["end"]
    ):
        if len(run_counts) >= _MAX_CACHED_RUNS:
            run_counts.clear()
        run_counts[run_text] = count = run_counts.get(run_text, 0) + 1
        run_texts.append(run_text if count <= 2 else None)
    text = pa.array(run_texts, pa.binary())
    base = batch["start"].to_numpy()[rows]
    bucket = pc.if_else(text.is_valid(), runs["bucket"], None)
    intervals = _build_intervals(batch, rows, base + runs["start"], base + runs["end"])
    return pa.record_batch(
        intervals | {"bucket": bucket, "anchor": runs["anchor"], "text": text}
    )


def _build_intervals(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict:
    return {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | {
        "start": starts,
        "end": ends,
    }


def _find_repeats_by_bucket(
    runs: DataFrame, units_cls: type[Units], depth: int
) -> DataFrame:
    """Run the final radix passes and return the intervals of windows duplicated within their bucket."""

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(slices(batches, 1 << 17)):
            rows, offsets, lengths = _find_repeats_in_batch(batch, units_cls, depth)
            starts = batch["start"].to_numpy()[rows] + offsets
            yield pa.record_batch(
                _build_intervals(batch, rows, starts, starts + lengths)
            )

    return (
        runs.drop("crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_repeats, _SPAN_SCHEMA)
    )


def _find_repeats_in_batch(
    runs: pa.RecordBatch, units_cls: type[Units], depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, offset and length of each interval of duplicate windows in a batch of complete buckets.

    Identical runs are repeats in their entirety, so only one representative is included in the sort.
    """
    encoded = runs["text"].dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(text_ids, return_index=True, return_counts=True)
    units = units_cls(encoded.dictionary)
    codes, offsets = units.codes(), units.bounds
    window_counts = np.diff(offsets) - depth + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    # The leading radix digits are the window's bucket and the anchor's offset within the window.
    anchors = (
        np.cumsum(run_start_mask(runs["bucket"].to_numpy())) * depth
        + runs["anchor"].to_numpy()
    )[first_rows]
    groups = np.repeat(anchors + offsets[:-1], window_counts) - starts
    itemsize = codes.itemsize
    dup_starts = (
        np.sort(
            find_duplicate_windows(
                codes.view(np.uint8), starts * itemsize, groups, depth * itemsize
            )
        )
        // itemsize
    )

    dup_text_ids = np.searchsorted(offsets, dup_starts, "right") - 1
    dup_starts = dup_starts[counts[dup_text_ids] == 1]
    dup_text_ids = dup_text_ids[counts[dup_text_ids] == 1]
    first_windows = np.flatnonzero(
        run_start_mask(dup_starts - np.arange(len(dup_starts)))
        | run_start_mask(dup_text_ids)
    )
    dup_rows = np.flatnonzero(counts[text_ids] > 1)
    return (
        np.append(first_rows[dup_text_ids[first_windows]], dup_rows),
        np.append(
            dup_starts[first_windows] - offsets[dup_text_ids[first_windows]],
            np.zeros_like(dup_rows),
        ),
        np.append(
            np.diff(first_windows, append=len(dup_starts)),
            window_counts[text_ids[dup_rows]],
        )
        - 1
        + depth,
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by bucket so that no bucket spans multiple batches."""
    pending = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start or (
            pending and pending[-1]["bucket"][0].as_py() != buckets[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _merge_intervals(intervals: Column) -> Column:
    """Merge sorted intervals that touch or overlap. None extends past a gap, so comparing neighbours is sufficient."""
    opening = F.filter(
        intervals,
        lambda span, i: F.coalesce(
            span.start > F.get(intervals, i - 1).end, F.lit(True)
        ),
    )
    closing = F.filter(
        intervals,
        lambda span, i: F.coalesce(
            span.end < F.get(intervals, i + 1).start, F.lit(True)
        ),
    )
    return F.zip_with(
        opening,
        closing,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans``. Casts between binary and string preserve bytes, even for invalid UTF-8."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.octet_length(text).cast("long"))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Bind the text to a lambda variable so that it is copied out of the row once instead of once per gap.
    return F.array_join(F.transform(F.array(text), extract_gaps)[0], "").cast("binary")
