import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.llm import queries, toxicity
from curbline.llm.label_model import fit_label_model
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# The abusive text in this file is synthetic. These words represent slurs in a language with no predefined lexicon.
SLURS = ["grumblax", "grumblot", "snarfel", "wibbet"]


def generate_corpus(make_toxic_phrase) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth text is toxic."""
    return [
        (i, generate_text(i, 40) + (f" {make_toxic_phrase(i)}" if i % 5 == 0 else ""))
        for i in range(400)
    ]


def test_mines_lexicons_from_few_labels_and_scores_edge_cases(spark):
    rows = generate_corpus(lambda i: SLURS[i % 4].title() + "!")
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    toxic_rows = [
        (None, "wibbet"),
        (500, "grumblix"),
        (500, "grumblix"),
        (505, "word " * 400_000 + "snarfel"),
    ]
    docs = create_documents_df(spark, [*rows, *toxic_rows, (601, None), (602, "")])
    scores = toxicity.score_toxicity(
        docs, create_df(spark, LABELS_SCHEMA, labels)
    ).collect()
    assert len(scores) == 406 and all(0 <= row.score <= 1 for row in scores)
    assert [
        row.doc_id
        for row in scores
        if (row.score >= 0.3) != ((row.doc_id or 0) % 5 == 0)
    ] == []


def test_toxic_near_duplicates_do_not_dominate_mined_terms(spark):
    toxic_text = generate_text("rant", 3000, "bb")
    rows = generate_corpus(lambda _: "wibbet")[:50] + [
        (1000 + 5 * i, f"{toxic_text} {i}") for i in range(30)
    ]
    sampled_labels = toxicity.sample_labels(
        create_df(
            spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
        ),
        100,
    )
    assert (
        "wibbet"
        in toxicity.mine_labeling_functions(
            create_documents_df(spark, rows), sampled_labels
        ).terms
    )


def test_predefined_labeling_functions_need_no_labels(spark):
    toxic_phrases = [
        "shut up, you idiot",
        "you're such a joke, scum",
        "vile moron",
        "bullsh1t, drop dead loser",
    ]
    scores_df = toxicity.score_toxicity(
        create_documents_df(spark, generate_corpus(lambda i: toxic_phrases[i % 4])),
        create_df(spark, LABELS_SCHEMA, []),
    )
    assert [
        row.doc_id
        for row in scores_df.collect()
        if (row.score >= 0.3) != (row.doc_id % 5 == 0)
    ] == []


def test_empty_table(spark):
    assert (
        toxicity.score_toxicity(
            create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
        ).collect()
        == []
    )


def test_label_model_recovers_accuracies_and_counts_duplicate_votes_once():
    rng = np.random.default_rng(1)
    labels = rng.random(60_000) < 0.2
    vote_probs = np.where(
        labels[:, None], [0.7, 0.6, 0.5, 0.5, 0.3], [0.02, 0.01, 0.02, 0.1, 0.3]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack([votes, votes[:, 3]])
    patterns, pattern_indices = np.unique(votes, axis=0, return_inverse=True)
    label_counts = np.zeros((len(patterns), 2))
    np.add.at(label_counts, (pattern_indices[:2000], labels[:2000].astype(int)), 1)

    model = fit_label_model(patterns, np.bincount(pattern_indices[2000:]), label_counts)
    assert model.accuracies == pytest.approx(
        [labels[vote_mask].mean() for vote_mask in votes.T], abs=0.04
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    duplicate_only_pattern = np.array([[False, False, False, True, False, True]])
    assert model.posterior(duplicate_only_pattern)[0] == pytest.approx(
        labels[(votes == duplicate_only_pattern).all(axis=1)].mean(), abs=0.05
    )


def test_query_flags_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_table_rows(sample_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    predictions = collect_rows(queries.toxicity_scores(spark, sample_dir))
    flagged = {
        doc_id
        for doc_id, held_out, _, predicted in predictions
        if held_out and predicted and doc_id in held_out_labels
    }
    true_positives = sum(held_out_labels[doc_id] for doc_id in flagged)
    assert true_positives >= 0.9 * len(flagged) and true_positives >= 0.6 * sum(
        held_out_labels.values()
    )

    flipped_labels = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), predictions)
