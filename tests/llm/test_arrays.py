import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import arrays

text_lists = st.lists(st.text(" \t\nabé😀\0", max_size=30), max_size=8)


@settings(deadline=None)
@given(text_lists)
def test_split_words_respects_text_boundaries(texts):
    words, offsets = arrays.split_words(
        pa.array(["cut off", *texts]).slice(1), arrays.WHITESPACE
    )
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [re.findall(r"[^ \t\n]+", text) for text in texts]


@settings(deadline=None)
@given(text_lists, st.integers(1, 40))
def test_slices_preserve_rows_and_respect_byte_limit(texts, max_bytes):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in arrays.slices([batch], max_bytes)]
    assert sum(chunks, []) == texts
    assert all(
        len(chunk) == 1 or len("".join(chunk).encode()) <= max_bytes for chunk in chunks
    )


@settings(deadline=None)
@given(st.lists(st.text("a\0", min_size=1, max_size=20).map(str.encode), max_size=30))
def test_hashes_match_only_for_equal_substrings(substrings):
    data, offsets = arrays.byte_view(pa.array(substrings, pa.binary()))
    hashes = arrays.hash_substrings(data, offsets[:-1], np.diff(offsets)).tolist()
    assert len(set(hashes)) == len(set(substrings)) == len(set(zip(hashes, substrings)))
