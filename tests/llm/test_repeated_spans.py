import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import queries, repeated_spans
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text
from tests.support import assert_rows_equal, read_table_rows


def reference_span_removal(texts: list[str | None], window_size: int) -> list[tuple]:
    """Return each text's byte length, repeated spans and remaining bytes by counting all sliding windows."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        removed = np.zeros(len(data), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed[i : i + window_size] = True
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed.tobytes())
        ]
        results.append(
            (len(data), spans, np.frombuffer(data, np.uint8)[~removed].tobytes())
        )
    return results


def reference_word_spans(texts: list[str | None], window_size: int) -> list[list[dict]]:
    """Return each text's repeated spans as word offsets by counting all sliding windows."""
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    windows = [
        [words[i : i + window_size] for i in range(len(words) - window_size + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for words, doc_windows in zip(tokenized, windows):
        repeated = np.zeros(len(words), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeated[i : i + window_size] = True
        results.append(
            [
                {"start": run.start(), "end": run.end()}
                for run in re.finditer(b"\1+", repeated.tobytes())
            ]
        )
    return results


def make_edge_case_rows(window_size: int) -> list[tuple]:
    passage = generate_text("passage", 90, "cc")
    base = generate_text("base", 400, "bb")
    window = generate_text("exact", 200)[:window_size]
    texts = [
        *[
            None,
            "",
            window,
            f"<{window}>",
            window[:-1],
            window[: window_size // 2],
            window[window_size // 2 :],
        ],
        *[
            "z" * window_size,
            "y" * (window_size + 1),
            "start " + "ab" * 900 + " end",
            "é" + passage + "è",
            "ũ" + passage + "é",
        ],
        *[
            f"{generate_text(seed, 70)} {passage} {generate_text(-seed, 70)}"
            for seed in range(1, 25)
        ],
        *[apply_random_edits(base, 3, seed) for seed in range(12)],
        generate_text("long", 30_000) + passage,
    ]
    duplicate = generate_text("twice", 80)
    internal_repeat = generate_text("inner", 70)
    return [
        *enumerate(texts),
        (90, duplicate),
        (90, duplicate),
        (90, generate_text(90, 80)),
        (None, f"{internal_repeat}|{internal_repeat}"),
        (None, "none"),
    ]


@pytest.mark.parametrize(("depth", "bucket_runs"), [(400, 1024), (400, 3), (21, 4)])
def test_span_removal_matches_brute_force(spark, configure, depth, bucket_runs):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids, texts = zip(*make_edge_case_rows(depth))
    expected = [
        (doc_id, *result)
        for doc_id, result in zip(ids, reference_span_removal(texts, depth))
    ]
    assert_rows_equal(
        repeated_spans.remove_repeated_spans(
            create_documents_df(spark, zip(ids, texts)), depth, bucket_runs
        ),
        expected,
    )


@pytest.mark.parametrize(("words", "bucket_runs"), [(51, 1024), (51, 3), (2, 4)])
def test_word_spans_match_brute_force(spark, configure, words, bucket_runs):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    whitespace_variants = [
        generate_text("wrapped", words).replace(" ", sep)
        for sep in (" ", "\n", " \t", "\r\n", "\v\f", "\xa0", "")
    ]
    # Use more than 256 suffixes so that some windows differ only in words whose one-byte sketches collide.
    suffix_variants = [
        f"{generate_text('opening', words - 1)} end{i}" for i in range(300)
    ]
    boundary_variants = [
        f"{generate_text('regrouped', words - 2)} {suffix}"
        for suffix in ("ab c", "a bc")
    ]
    extra_texts = [
        *whitespace_variants,
        *suffix_variants,
        *boundary_variants,
        " " * 500,
        "la " * words,
        "lu " * (words + 1),
        "li le " * 300,
    ]
    ids, texts = zip(*make_edge_case_rows(400), *enumerate(extra_texts, 100))
    expected = zip(
        ids, reference_span_removal(texts, 400), reference_word_spans(texts, words)
    )
    result_df = repeated_spans.remove_repeated_spans(
        create_documents_df(spark, zip(ids, texts)),
        bucket_runs=bucket_runs,
        report_words=words,
    )
    assert_rows_equal(
        result_df,
        [(doc_id, *removal, word_spans) for doc_id, removal, word_spans in expected],
    )


@settings(deadline=None)
@given(st.text("ab", max_size=120).map(str.encode), st.integers(1, 20))
def test_radix_passes_return_exactly_the_duplicate_windows(data, window_size):
    windows = [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
    starts = np.arange(len(windows))
    duplicate_starts = repeated_spans.find_duplicate_windows(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), window_size
    ).tolist()
    assert sorted(duplicate_starts) == [
        i for i, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert [windows[i] for i in duplicate_starts] == sorted(
        windows[i] for i in duplicate_starts
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=40), max_size=5),
    st.integers(1, 5),
    st.integers(0, 5),
)
def test_equal_windows_get_the_same_anchor(texts, anchor_width, extra_width):
    window_size = anchor_width + extra_width
    key_by_window = {}
    covered = []
    runs = repeated_spans.group_windows_by_anchor(
        pa.array(texts, pa.string()), window_size, anchor_width
    )
    for row, start, end, anchor, bucket in zip(*runs.values()):
        for offset in range(start, end - window_size + 1):
            key = bucket, start + anchor - offset
            assert (
                key_by_window.setdefault(texts[row][offset : offset + window_size], key)
                == key
            )
            covered.append((row, offset))
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - window_size + 1)
    ]


def test_empty_table(spark):
    assert (
        repeated_spans.remove_repeated_spans(create_documents_df(spark, [])).collect()
        == []
    )


@pytest.mark.parametrize("texts", [[], [None, " " * 60]])
def test_tables_without_words_have_no_word_spans(spark, texts):
    result_df = repeated_spans.remove_repeated_spans(
        create_documents_df(spark, enumerate(texts)), report_words=51
    )
    assert_rows_equal(
        result_df.select("doc_id", "word_spans"),
        [(doc_id, []) for doc_id in range(len(texts))],
    )


def test_query_reports_repeats_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passages = [
        " ".join(f"{prefix}{i}" for i in range(n_words))
        for prefix, n_words in zip("aabbc", (51, 51, 50, 50, 60))
    ]
    texts = [f"before{i} {passage} after{i}" for i, passage in enumerate(passages)]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, len(text), 0, 0, hashlib.sha256(text.encode()).hexdigest(), n_words)
        for doc_id, (text, n_words) in enumerate(zip(texts, (51, 51, 0, 0, 0)))
    ]
    assert_rows_equal(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    texts = [row["text"] for row in rows]
    repeated_word_counts = [
        sum(span["end"] - span["start"] for span in spans)
        for spans in reference_word_spans(texts, 51)
    ]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            n_words,
        )
        for row, (size, spans, remaining), n_words in zip(
            rows, reference_span_removal(texts, 400), repeated_word_counts
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)
