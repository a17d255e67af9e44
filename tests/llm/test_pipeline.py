"""Tests for the corpus pipeline stages, using synthetic documents with injected defects."""

from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from cabtally.workspace import materialize
from tests.builders import collect_rows
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = generate_text("item", 25)
    clean = [(100 + i, generate_text(i, 400)) for i in range(60)]
    clean += [
        row
        for row in dict.fromkeys(edge_case_rows())
        if (row[1] or "").strip() or row[0] == 1
    ]
    toxic = [(200, f"{generate_text('toxic', 80)}. You stupid moron.")]
    duplicates = [
        (201, clean[0][1]),
        (202, f"{clean[3][1].upper()} more"),
        clean[2],
        (203, ""),
    ]
    contaminated = [(204, f"{generate_text('leak', 80)} {benchmark_text}")]
    data_dir = write_corpus(tmp_path, benchmark=[(0, benchmark_text)])
    docs = with_conflicting_columns(
        documents(spark, clean + toxic + duplicates + contaminated)
    ).withColumns(
        {
            "source": when(col("doc_id") % 4 > 0, "large"),
            "lang": lit(None).cast("string"),
        }
    )

    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        stage_outputs.append(collect_rows(docs, "doc_id", "text"))
        assert docs.columns == columns
    for actual, expected in zip(
        stage_outputs, (clean + duplicates + contaminated, clean + contaminated, clean)
    ):
        assert_same_rows(actual, expected)
    assert set() < set(stage_outputs[3]) < set(clean)
    _, write_tokens = corpus_pipeline.STAGES[-1]
    index = write_tokens(spark, docs, data_dir)
    assert_same_rows(collect_rows(index, "doc_id"), collect_rows(docs, "doc_id"))


def test_empty_tables_produce_empty_index(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )
