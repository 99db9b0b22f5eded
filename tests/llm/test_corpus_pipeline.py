from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbline.llm.frames import stored
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import write_parquet


def test_each_stage_processes_previous_stage_output(spark, tokenizer_file):
    valid_rows = [
        (n, generate_text(n, 120, lang), lang, [None, "news", "web"][n // 20])
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    valid_rows.append((None, generate_text("nameless", 120), None, "web"))
    invalid_rows = [(100, None), (101, ""), (102, "1234 !!")]
    duplicates = [
        valid_rows[0],
        (110, valid_rows[1][1]),
        (111, valid_rows[2][1].replace(" ", "", 1)),
    ]
    near_duplicates = [
        (120, apply_random_edits(valid_rows[3][1], 1, 0)),
        (121, valid_rows[4][1] + " more"),
    ]
    docs, id_counts = (
        create_documents_df(
            spark, valid_rows + invalid_rows + duplicates + near_duplicates
        ),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, "unused"), name)
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert id_counts["language_id"] == Counter(
        row[0] for row in valid_rows + duplicates + near_duplicates
    )
    assert id_counts["exact_dedup"] == Counter(
        row[0] for row in valid_rows + near_duplicates
    )
    assert id_counts["jaccard_join"] == Counter(row[0] for row in valid_rows)
    assert [id_counts["source_mix"][doc_id] for doc_id in range(20, 40)] == [2] * 20
    assert id_counts["source_mix"].total() == int(1.5 * len(valid_rows))
    assert id_counts["packing"] == id_counts["source_mix"]


def test_checkpointed_stages_resume_after_failure_and_rerun_on_input_change(
    spark, tmp_path, monkeypatch
):
    first_stage = mock.Mock(side_effect=lambda _, docs, __: docs.filter("doc_id > 1"))
    second_stage = mock.Mock(
        side_effect=lambda _, docs, __: docs.filter(F.raise_error("lost").isNull())
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )

    def run_and_collect_ids() -> list[int]:
        tables = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "stages")
        )
        return sorted(row.doc_id for row in tables["second"].collect())

    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id} for doc_id in (1, 2, 3)],
    )
    with pytest.raises(Exception, match="lost"):
        run_and_collect_ids()
    second_stage.side_effect = lambda _, docs, __: docs.filter("doc_id > 2")
    assert run_and_collect_ids() == run_and_collect_ids() == [3]
    assert (first_stage.call_count, second_stage.call_count) == (1, 2)

    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id} for doc_id in (3, 4)],
    )
    assert run_and_collect_ids() == [3, 4]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert run_and_collect_ids() == []


def test_empty_corpus_returns_empty_output(spark, tokenizer_file, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "sequence_id",
        "offset",
    ]
    assert packed.count() == 0
