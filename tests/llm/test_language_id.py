import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import language_id, linear, queries
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, generate_text((lang, i), 5 + i, lang), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    edge_cases = [
        (1, None, "aa"),
        (2, "123", "digits"),
        (3, generate_text(3, 20), None),
        *[(4, generate_text(4, 9, "bb"), "bb")] * 60,
    ]
    return language_id.train_language_model(
        create_documents_df(spark, rows + edge_cases)
    )


def test_classifies_unseen_texts_and_texts_without_letters(spark, model):
    identifiable = [
        (i, generate_text(i, 8, lang).upper(), lang)
        for i, lang in enumerate([*SYLLABLES] * 10)
    ]
    identifiable += [
        (None, generate_text(0, 9), "aa"),
        identifiable[0],
        (50, generate_text(1, 500) + " " + generate_text(2, 200_000, "cc"), "cc"),
    ]
    undetermined = [(60, None, "und"), (61, "", "und"), (62, "12 !? 😀", "und")]
    predictions = language_id.identify_languages(
        create_documents_df(spark, [row[:2] for row in identifiable + undetermined]),
        model,
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    assert [row[:2] for row in predictions] == [
        (doc_id, lang) for doc_id, _, lang in identifiable + undetermined
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )


def test_filter_preserves_columns_and_evaluates_udf_once(spark, model):
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "bb")),
            (3, None),
            (4, "日本語のテキスト"),
        ],
    )
    filtered_df = language_id.filter_by_language(docs, model, min_score=0.8)
    assert filtered_df.columns == docs.columns
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])
    assert_rows_equal(
        language_id.filter_by_language(docs, model, ["bb"]).select("doc_id"), [(2,)]
    )


def test_empty_training_and_prediction_inputs(spark, model):
    empty_model = language_id.train_language_model(create_documents_df(spark, []))
    assert_rows_equal(
        language_id.identify_languages(
            create_documents_df(spark, [(1, "text")]), empty_model
        ),
        [(1, "und", 0.0)],
    )
    assert (
        language_id.identify_languages(create_documents_df(spark, []), model).collect()
        == []
    )


def test_tie_resolves_to_first_language(spark):
    idf = np.ones(language_id.NUM_FEATURES, np.float32)
    uniform_model = language_id.LanguageModel(
        ["aa", "bb"], idf, np.empty(0, int), np.empty((2, 0)), np.zeros(2), 1.0
    )
    assert_rows_equal(
        language_id.identify_languages(
            create_documents_df(spark, [(1, "text")]), uniform_model
        ),
        [(1, "aa", 0.5)],
    )


def test_ngrams_are_counted_per_text_across_blocks():
    texts = ["Abab, é", "", "xy" * 600_000]
    counts = language_id.ngram_counts(pa.array(texts))
    for row, text in enumerate(texts):
        padded = " " + text.lower().replace(",", " ") + "  "
        expected = Counter(
            padded[i : i + size] for i in range(len(text) + 1) for size in (1, 2, 3)
        )
        assert sorted(counts.take(np.array([row])).values) == sorted(expected.values())


def test_l1_penalty_zeroes_noise_feature_weights():
    classes = np.arange(400) % 2
    noise = np.random.default_rng(0).integers(2, 200, 400)
    features = linear.SparseRows(
        np.arange(401) * 2, np.column_stack([classes, noise]).ravel(), np.ones(800)
    )
    weights, intercepts = linear.fit_ftrl(
        features, np.eye(2)[classes], 200, l1=2, l2=0.1, rate=1, epochs=2
    )
    assert np.flatnonzero(weights.any(axis=0)).tolist() == [0, 1]
    assert ((features.times(weights) + intercepts).argmax(axis=1) == classes).all()


def test_temperature_scaling_calibrates_confidence_to_accuracy():
    logits = np.tile([10.0, 0.0], (1000, 1))
    classes = (np.arange(1000) % 5 == 0).astype(int)
    assert linear.softmax(logits / linear.fit_temperature(logits, classes))[
        0, 0
    ] == pytest.approx(0.8, abs=0.01)


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
