import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import jaccard_join, queries
from curbline.llm.jaccard_join import MinHashForest
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    reference_connected_components,
    generate_text,
)
from tests.support import assert_rows_equal, read_table_rows


def reference_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    """Return the exact Jaccard similarity of every row pair that scores at least 0.8."""
    tokenized = [(text or "").lower().split() for text in texts]
    sets = [
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in tokenized
    ]
    rows_by_shingle = defaultdict(list)
    for row, shingles in enumerate(sets):
        for shingle in shingles:
            rows_by_shingle[shingle].append(row)
    candidates = {
        pair
        for rows in set(map(tuple, rows_by_shingle.values()))
        for pair in combinations(rows, 2)
    }
    overlaps = {
        (left, right): len(sets[left] & sets[right]) for left, right in candidates
    }
    similarities = {
        (a, b): overlap / (len(sets[a]) + len(sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def make_edge_case_rows() -> list[tuple]:
    base = generate_text("base", 150)
    boilerplate = generate_text("plate", 60)
    long_text = generate_text(0, 60_000)
    chain_words = generate_text("chain", 300).split()
    threshold_words = generate_text("tie", 54).split()
    texts = [
        *[
            None,
            "",
            " \n",
            "Few words",
            "few\twords",
            "few words more",
            long_text,
            apply_random_edits(long_text, 50, 0),
        ],
        *[
            " ".join(threshold_words),
            " ".join(threshold_words[:44]),
            " ".join(threshold_words[11:]),
        ],
        *[apply_random_edits(base, seed % 4, seed) for seed in range(60)],
        *[f"{boilerplate} {generate_text(seed, 30)}" for seed in range(40)],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)],
    ]
    rows = list(zip(random.Random(0).sample(range(500), len(texts)), texts))
    return [
        *rows,
        (900, "twice"),
        (900, "twice"),
        (900, "other"),
        (None, base),
        (None, "nameless"),
        (None, "unnamed"),
    ]


@pytest.mark.parametrize(
    "forest",
    [MinHashForest(), MinHashForest(subtree_texts=3, block_texts=8)],
    ids=["usual", "crowded"],
)
def test_clusters_and_edges_match_brute_force(spark, forest):
    ids, texts = zip(*make_edge_case_rows())
    clusters_df = jaccard_join.find_near_duplicate_clusters(
        create_documents_df(spark, zip(ids, texts)), forest
    )
    assert_rows_equal(
        clusters_df, reference_connected_components(ids, reference_similar_pairs(texts))
    )


def test_similar_pairs_have_exact_jaccard_similarity(spark):
    texts = list(dict.fromkeys(text or "" for _, text in make_edge_case_rows()))
    expected = reference_similar_pairs(texts)
    assert 0.8 in expected.values()
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, enumerate(texts)), MinHashForest(block_texts=16)
    )
    assert_rows_equal(
        pairs_df, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    ids, texts = zip(*make_edge_case_rows())
    clusters = defaultdict(list)
    for row, cluster_id, _ in reference_connected_components(
        range(len(ids)), reference_similar_pairs(texts)
    ):
        clusters[cluster_id].append(ids[row])
    docs = create_documents_df(spark, zip(ids, texts))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(min(set(doc_ids) - {None}, default=None),) for doc_ids in clusters.values()],
    )


def test_minhash_collision_rate_approximates_jaccard_similarity():
    forest = MinHashForest()
    texts = [generate_text(seed, 54).split() for seed in range(200)]
    full, truncated = (
        forest.signatures(pa.array([" ".join(words[:size]) for words in texts]))
        for size in (54, 44)
    )
    matches = np.frombuffer(b"".join(full.to_pylist()), "u2") == np.frombuffer(
        b"".join(truncated.to_pylist()), "u2"
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, forest.long_depth).all(axis=1).mean() == pytest.approx(
        0.8**forest.long_depth, abs=0.02
    )


def test_higher_recall_shortens_prefixes():
    assert [
        MinHashForest(recall=recall).long_depth for recall in (0.99, 0.9999, 0.999999)
    ] == [9, 6, 4]
    with pytest.raises(ValueError, match="more trees"):
        MinHashForest(trees=2)


def test_empty_table(spark):
    assert (
        jaccard_join.find_near_duplicate_clusters(
            create_documents_df(spark, [])
        ).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected = reference_connected_components(
        [row["doc_id"] for row in rows],
        reference_similar_pairs([row["text"] for row in rows]),
    )
    assert_rows_equal(
        queries.near_duplicate_texts(spark, sample_dir),
        [(*row, row[0] == row[1]) for row in expected],
    )
