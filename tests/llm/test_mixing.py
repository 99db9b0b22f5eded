from collections import Counter

import pytest

from curbline.llm import mixing, queries
from tests.llm.corpus import create_documents_df
from tests.support import assert_rows_equal, collect_rows

# In code point order the sources are B, a, é and null, so their weights are 5, 2, 1 and 5.
ROWS = [
    *[(i, "w " * 10, None, "B") for i in range(10)],
    *[(100 + i, "w\t" * (5 + i % 11), None, "a") for i in range(110)],
    *[(300 + i, "w\n" * 10, None, "é") for i in range(76)],
    *[
        (None, "w " * 10),
        (None, "w " * 10),
        (400, "w " * 10),
        (400, "w " * 10),
        (401, None),
        (402, " "),
    ],
]


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def plan(docs):
    return queries.plan_training_mix(docs)


def test_unused_budget_of_small_sources_is_redistributed_by_weight(plan):
    """Of the 3,000-word budget, B and null are capped at 200 and 80. The remaining 2,720 words are split 2:1."""
    expected = [
        ("B", 100, 200.0),
        ("a", 1100, 2720 * 2 / 3),
        ("é", 760, 2720 / 3),
        (None, 40, 80.0),
    ]
    assert_rows_equal(
        plan.select("source", "source_size", "target").distinct(), expected
    )
    for source in plan.groupBy("source", "target").sum("taken").collect():
        assert abs(source[2] - source.target) <= 15
    assert plan.count() == len(ROWS)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in plan.collect())


def test_every_mix_prefix_is_proportional_and_contiguous(plan):
    samples = sorted(
        (position, row.size, row.target)
        for row in plan.collect()
        for position in row.positions
    )
    word_counts = Counter()
    for position, size, target in samples:
        assert position == word_counts.total()
        word_counts[target] += size
        assert abs(word_counts[target] - word_counts.total() * target / 3000) <= 30
    assert 3000 - 15 < word_counts.total() <= 3000


def test_sampled_rows_repeat_as_planned(docs, plan):
    mix_df = mixing.apply_mix_plan(docs, plan, in_order=True)
    samples = sorted(
        (position, row.doc_id) for row in plan.collect() for position in row.positions
    )
    assert mix_df.columns == docs.columns
    assert [row.doc_id for row in mix_df.collect()] == [doc_id for _, doc_id in samples]
    assert Counter(doc_id for _, doc_id in samples)[400] == 4


def test_sampling_is_deterministic_regardless_of_row_order(spark, plan, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rerun_plan = queries.plan_training_mix(create_documents_df(spark, ROWS[::-1]))
    assert_rows_equal(
        rerun_plan.drop("positions"), collect_rows(plan.drop("positions"))
    )


def test_excludes_unweighted_sources_and_does_not_truncate_long_texts(spark):
    docs = create_documents_df(
        spark, [(1, "w " * 500_000, None, "books"), (2, "w w", None, "spam"), (3, "w")]
    )
    plan = mixing.plan_mix(docs, mixing.weights_by_source({"books": 1}))
    assert_rows_equal(plan.select("doc_id", "taken"), [(1, 500_000), (2, 0), (3, 0)])


def test_empty_table(spark):
    assert queries.plan_training_mix(create_documents_df(spark, [])).count() == 0
