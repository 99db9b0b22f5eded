import math
import re

import pyarrow as pa
import pytest

from curbline.llm import license_scan, queries
from curbline.llm.frames import select_texts
from curbline.llm.license_templates import TEMPLATES, Template
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal, read_table_rows

CASES = {
    None: (0, []),
    "": (0, []),
    "CC-BY, cc cc_by; ALL\nrights...reserved": (
        8,
        [(0, "cc-by"), (3, "cc-by"), (5, "reserved")],
    ),
    "all rights are reserved, cc–by, accby by cc": (8, []),
    "by all rights": (3, []),
    "reserved": (1, []),
    "the GNU General Public License, version 3.": (7, [(2, "gpl"), (2, "gpl-3.0")]),
    "Licensed under the Apache License, Version 1.1": (8, []),
    "word " * 400_000 + "all rights reserved": (400_003, [(400_000, "reserved")]),
}


def matches(spark, rows, **options) -> list[tuple]:
    results = license_scan.scan_licenses(
        create_documents_df(spark, rows), **options
    ).collect()
    return [
        (row.doc_id, row.n_words, [(match.word, match.label) for match in row.matches])
        for row in results
    ]


def test_finds_all_phrase_occurrences_without_false_positives(spark):
    edge_cases = [(None, "cc by"), (99, "cc by"), (99, "cc by")]
    expected = [(doc_id, *case) for doc_id, case in enumerate(CASES.values())]
    assert matches(spark, [*enumerate(CASES), *edge_cases]) == expected + [
        (row[0], 2, [(0, "cc-by")]) for row in edge_cases
    ]


def test_every_template_matches_its_own_text(spark):
    rows = [
        (doc_id, f"/* {template.wording.upper()} */")
        for doc_id, template in enumerate(TEMPLATES)
    ]
    for row in license_scan.scan_licenses(create_documents_df(spark, rows)).collect():
        assert {match.template: match.score for match in row.matches}[
            row.doc_id
        ] == pytest.approx(1)


def test_matching_tolerates_small_word_shifts_but_requires_key_phrases(spark):
    template = Template(
        "made-up",
        "anyone may [copy this text] for private study if they [credit the author]",
    )
    texts = [
        "anyone may copy this text for their own private study if they credit the author",
        "anyone may copy this text for private study if they credit an author",
        "copy this text "
        + "and so on " * 5
        + "anyone may for private study if they credit the author",
    ]
    assert [
        doc_matches
        for *_, doc_matches in matches(spark, enumerate(texts), templates=[template])
    ] == [[(2, "made-up")], [], []]


def test_idf_counts_each_document_once(spark):
    texts = select_texts(
        create_documents_df(spark, [(1, "the the MIT"), (2, "The"), (3, None)])
    )
    idf = license_scan.inverse_document_frequencies(
        texts, pa.array(["the", "mit", "gnu"])
    )
    assert idf.tolist() == pytest.approx(
        [math.log(5 / 3), math.log(5 / 2), math.log(5)]
    )


def test_empty_table(spark):
    assert matches(spark, []) == []


def test_query_matches_naive_phrase_search(spark, sample_dir):
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }

    def reference_scan(text: str) -> tuple:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        ngrams = [" ".join(words[i : i + 3]) + " " for i in range(len(words))]
        hits = {
            i: label
            for i, ngram in enumerate(ngrams)
            for label in phrases
            if ngram.startswith(phrases[label] + " ")
        }
        return (
            len(words),
            len(hits),
            min(hits, default=None),
            max(hits, default=None),
            ",".join(sorted({*hits.values()})),
        )

    expected = [
        (row["doc_id"], *reference_scan(row["text"] or ""))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_rows_equal(
        queries.license_labels(spark, sample_dir).drop("labels", "score"), expected
    )
