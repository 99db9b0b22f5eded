import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbline.llm import packing, queries, vocabularies
from curbline.llm.packing import PackingTree
from tests.llm.corpus import create_documents_df, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, create_df, read_table_rows


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    return vocabularies.load_encoders(tokenizer_file)


def reference_packing(tokenizer: Tokenizer, rows, capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    np.array(ids[start:end], "<u4").tobytes(),
                )
            )
    return chunks


def verify_and_get_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its chunks fit the capacity without gaps or overlaps."""
    lengths = defaultdict(int)
    for row in sorted(
        packed_df.select(
            "sequence_id", "offset", F.coalesce("length", F.lit(0))
        ).collect()
    ):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row[2]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.one_of(
        st.text(), st.text(st.characters(max_codepoint=0x24F)), st.text(" \n\t's1aé!")
    )
)
def test_both_encoders_match_tokenizer_ids(encoders, text):
    texts = [text, f"{text}<|endoftext|>"]
    expected = [
        encoders[0].encode(sample, add_special_tokens=False).ids for sample in texts
    ]
    assert encoders[1] is not None
    assert [
        ids.tolist() for ids in vocabularies.encode(pa.array(texts), encoders)
    ] == expected


def test_both_encoders_agree_on_every_token(encoders):
    tokenizer, fast_encoder = encoders
    texts = [
        fast_encoder.decode([token_id]) for token_id in range(fast_encoder.n_vocab)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in vocabularies.encode(pa.array(texts), encoders)
    ] == expected


def test_unsupported_tokenizer_has_no_fast_encoder(tokenizer_file):
    assert (
        vocabularies.load_encoders(vocabularies.vocabulary_path("word_bpe_49k.json"))[1]
        is None
    )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_file, encoders):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, " a" * 63),
        (5, " a" * 64),
    ]
    rows += [
        (6, generate_text(6, 30_000)),
        (7, "日本語 😀 " * 40),
        *[(10 + size, generate_text(size, size)) for size in range(30)],
    ]
    packed_df = packing.pack_documents(
        create_documents_df(spark, rows), tokenizer_file, PackingTree(64)
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        reference_packing(encoders[0], rows, 64),
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        verify_and_get_sequence_lengths(packed_df, 64)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_underfull_bins_merge_up_the_tree(spark):
    """With one item in each of eight partitions, only the root receives enough items to fill a bin."""
    items_df = with_clashing_columns(spark.range(0, 8, 1, 8)).withColumn(
        "length", F.lit(8)
    )
    packed_df = packing.pack(items_df, PackingTree(64, fan_in=2))
    assert verify_and_get_sequence_lengths(packed_df, 64) == [64]
    assert sorted(packed_df.columns) == sorted([*items_df.columns, "sequence_id"])


def test_bins_beyond_carry_limit_keep_their_assignments(spark):
    lengths = [
        (length,) for length in [None, *random.Random(1).choices(range(25, 60), k=300)]
    ]
    packed_df = packing.pack(
        create_df(spark, "length bigint", lengths), PackingTree(100, carry=2)
    )
    assert sum(verify_and_get_sequence_lengths(packed_df, 100)) == sum(
        length or 0 for (length,) in lengths
    )
    assert_rows_equal(packed_df.select("length"), lengths)


def test_best_fit_selects_bin_with_least_remaining_capacity():
    bins, offsets = packing.best_fit_decreasing(np.array([2, 7, 4, 4, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1, 0], [8, 0, 0, 4, 7])
    with pytest.raises(ValueError, match="between 0 and 10"):
        packing.best_fit_decreasing(np.array([11]), 10)


def test_empty_table(spark, tokenizer_file):
    assert (
        packing.pack_documents(create_documents_df(spark, []), tokenizer_file).count()
        == 0
    )


def test_query_packing_is_near_optimal(spark, sample_dir, encoders):
    packed_df = queries.packed_pieces(spark, sample_dir)
    chunks = reference_packing(
        encoders[0],
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ],
        2048,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks],
    )
    lengths = verify_and_get_sequence_lengths(packed_df, 2048)
    assert len(lengths) <= math.ceil(1.01 * sum(lengths) / 2048)
