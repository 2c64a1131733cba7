"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_decontamination import benchmark
from tests.support import collect_sorted_rows
from tillhouse.sources.scratch import materialize

ITEM = generate_text(100, 30)
FOOTER = generate_text(101, 60)
ONE_LINE = generate_text(3, 200, per_line=200)

# The insults are synthetic test data. One blocklisted word is allowed, but two are not.
CLEAN_DOCS = {
    1: generate_text(1, 80),
    2: f"{generate_text(2, 80)}\n{FOOTER}",
    3: ONE_LINE,
    4: generate_text(4, 80) + " trash",
}
DIRTY_DOCS = {
    10: "too short",
    11: generate_text(11, 80) + " stupid idiot",
    20: CLEAN_DOCS[1],
    21: f"{generate_text(21, 80)}\n{FOOTER}",
    30: ONE_LINE + " and a little more",
    40: f"{generate_text(40, 80)} {ITEM}",
}


def write_inputs(spark, data_dir, rows: list[tuple]) -> str:
    docs = documents(spark, rows, clashing=True)
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "deleted_lines": F.lit("the caller's own"),
    }
    docs.withColumns(extra_columns).write.parquet(str(data_dir / "documents.parquet"))
    benchmark(spark, [(1, ITEM)]).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        (doc_id, text, "en", "books")
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ]
    data_dir = write_inputs(spark, tmp_path, rows + make_edge_case_rows())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids.append([doc_id for (doc_id,) in collect_sorted_rows(dropped_df)])
        docs = output_df
    assert dropped_ids == [
        [None, -9009, 10, 11, 9001, 9002, 9003, 9007],
        [20],
        [30, 9005],
        [40],
    ]

    actual = collect_sorted_rows(
        docs.filter("doc_id < 100"), "doc_id", "text", "n_chars", "deleted_lines"
    )
    expected = CLEAN_DOCS | {21: generate_text(21, 80)}
    assert actual == [
        (n, text, len(text), "the caller's own") for n, text in expected.items()
    ]
    assert_extra_columns_preserved(docs)

    mixed_dfs = corpus_pipeline.run(spark, data_dir), corpus_pipeline.mix(
        spark, docs, data_dir
    )
    end_to_end_rows, stepwise_rows = (
        collect_sorted_rows(df, "doc_id", "text", "epoch", "shard") for df in mixed_dfs
    )
    assert end_to_end_rows == stepwise_rows != []


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [])).collect() == []
