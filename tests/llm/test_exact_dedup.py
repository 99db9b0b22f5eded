import hashlib

import pytest
from pyspark.sql import functions as F

from curbline.llm import exact_dedup, queries
from tests.llm.corpus import create_documents_df
from tests.support import assert_matches_sql, assert_rows_equal, collect_rows

LONG_TEXT = "word " * 400_000
ROWS = [
    *[(5, "a b"), (3, "ab"), (4, "a\tb"), (None, "a\x0bb")],
    *[(6, None), (7, ""), (8, " \r\n\x0c")],
    *[(9, "twice"), (9, "twice")],
    *[
        (10, "a\N{NO-BREAK SPACE}b"),
        (None, "nameless"),
        (11, LONG_TEXT),
        (12, LONG_TEXT + "!"),
    ],
    *[(100 + i, "hot") for i in range(40)],
]


def digest(text: str) -> bytes:
    return hashlib.sha256(text.encode()).digest()


@pytest.mark.parametrize("counters", [1, exact_dedup.NUM_COUNTERS])
def test_maps_each_row_to_canonical_document(spark, counters):
    expected = [
        *[(doc_id, 4, 4, doc_id == 4, digest("ab")) for doc_id in (5, 3, 4, None)],
        *[(doc_id, 8, 3, doc_id == 8, digest("")) for doc_id in (6, 7, 8)],
        *[(9, 9, 2, is_canonical, digest("twice")) for is_canonical in (True, False)],
        (10, 10, 1, True, digest("a\N{NO-BREAK SPACE}b")),
        (None, None, 1, True, digest("nameless")),
        (11, 11, 1, True, digest("word" * 400_000)),
        (12, 12, 1, True, digest("word" * 400_000 + "!")),
        *[(100 + i, 100, 40, i == 0, digest("hot")) for i in range(40)],
    ]
    assert_rows_equal(
        exact_dedup.find_duplicate_groups(create_documents_df(spark, ROWS), counters),
        expected,
    )


@pytest.mark.parametrize("counters", [1, exact_dedup.NUM_COUNTERS])
def test_deduplication_preserves_all_columns(spark, counters):
    docs = create_documents_df(spark, ROWS)
    expected = [(4, "a\tb"), (8, " \r\n\x0c"), (9, "twice"), *ROWS[9:14]]
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated, collect_rows(create_documents_df(spark, expected)))


def test_heavy_hitter_candidates_include_all_frequent_values(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    value = (
        F.when(F.col("id") % 9 == 0, "spread")
        .when(F.col("id") < 330, "early")
        .otherwise(F.col("id").cast("string"))
    )
    digests = spark.range(0, 3000, 1, 3).select(value.cast("binary").alias("digest"))
    candidates = {
        row.digest
        for row in exact_dedup.find_heavy_hitter_candidates(digests, 10).collect()
    }
    assert len(candidates) <= 10 and {b"spread", b"early"} <= candidates


def test_empty_table(spark):
    assert (
        exact_dedup.find_duplicate_groups(create_documents_df(spark, [])).count() == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir),
        sample_dir,
        queries.EXACT_DUPLICATES_SQL,
    )
