"""Vectorized Arrow and NumPy helpers for processing batches of text within a task.

A ragged array is stored as flat values and ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SLICE_BYTES = 1 << 19
SLICE_ROWS = 4096


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array. The array must not contain nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts on the ASCII ``separators`` and return the flattened non-empty words with per-text offsets."""
    data, offsets = byte_view(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts + 1)),
        pa.py_buffer(raw.translate(None, separators)),
    ]
    return pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ), np.searchsorted(starts, offsets)


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each given substring of ``data``. Substrings must be non-empty."""
    if not len(starts):
        return np.empty(0, np.uint64)
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = sliding_uint64(data)[np.repeat(starts, chunk_counts) + chunk_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    chunk_hashes = mix64(chunks + remaining * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
