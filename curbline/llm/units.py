"""Byte-level and word-level views of a batch of texts, providing the units in which spans are measured.

``bounds`` is an offsets array: text ``i`` consists of the units from ``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbline.llm.arrays import WHITESPACE, byte_view, hash_substrings, split_words


class ByteUnits:
    """Texts as byte sequences. The raw bytes serve as both sketches and codes."""

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, self.bounds = byte_view(texts)

    def sketches(self) -> pa.Array:
        return self._texts

    def codes(self) -> np.ndarray:
        return self._data

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return (
            self._data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        )


class WordUnits:
    """Texts as word sequences, split on ASCII whitespace. Differences in whitespace are ignored."""

    def __init__(self, texts: pa.Array):
        self._words, self.bounds = split_words(texts, WHITESPACE)

    def sketches(self) -> pa.Array:
        """Encode each text as one hash byte per word. Hashes are stable across batches but may collide."""
        data, offsets = byte_view(self._words)
        word_hashes = hash_substrings(data, offsets[:-1], np.diff(offsets)).astype(
            np.uint8
        )
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(word_hashes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes are collision-free but only comparable within this batch."""
        return self._words.dictionary_encode().indices.to_numpy()

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each word range ``[start, end)``, with every word prefixed by a single space."""
        prefixed_words = ByteUnits(pc.binary_replace_slice(self._words, 0, 0, " "))
        return prefixed_words.pieces(
            prefixed_words.bounds[starts], prefixed_words.bounds[ends]
        )


Units = ByteUnits | WordUnits
