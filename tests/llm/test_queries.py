"""Test the text jobs on the sample tables, comparing with reference SQL where available."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_matches,
    get_physical_plan,
    run_duckdb_query,
    get_sample_data_dir,
    written_plans,
)
from tillhouse.cli import build_parser
from tillhouse.llm import queries
from tillhouse.llm.__main__ import JOBS

PYTHON_OPERATORS = re.compile("Python|Pandas|Arrow|ExistingRDD")


@pytest.mark.parametrize(
    ("job", "statement", "is_native"),
    [
        (queries.near_duplicate_groups, "near_duplicate_groups", False),
        (queries.url_verdicts, "url_verdicts", False),
        (queries.quality_verdicts, "text_signals", True),
        (queries.source_mix, "source_targets", True),
        (queries.deduplicated_lines, "SELECT doc_id FROM documents", True),
    ],
)
def test_result_and_physical_plans(spark, job, statement, is_native):
    data_dir = get_sample_data_dir("sf0.01")
    with written_plans() as plans:
        result_df = job(spark, data_dir)
    assert_matches(
        result_df.select(*run_duckdb_query(data_dir, statement).columns),
        data_dir,
        statement,
    )
    for plan in [*plans, get_physical_plan(result_df)]:
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert not (is_native and PYTHON_OPERATORS.search(plan))


def test_contamination_flags_match_benchmark_ngram_overlap(spark):
    data_dir = get_sample_data_dir("sf0.01")
    tokens_expr = r"regexp_extract_all(lower(text), '[^[:space:][:punct:]]+')"
    ngrams_expr = "unnest([tokens[i:i + 10] FOR i IN range(1, len(tokens) - 9)])"
    expected_sql = f"""
        SELECT DISTINCT doc_id
        FROM (SELECT doc_id, {ngrams_expr} AS run FROM (SELECT doc_id, {tokens_expr} AS tokens FROM documents))
        WHERE run IN (SELECT {ngrams_expr} FROM (SELECT {tokens_expr} AS tokens FROM benchmark))
    """
    flagged_df = queries.benchmark_contamination(spark, data_dir).where("contaminated")
    assert not flagged_df.isEmpty()
    assert_matches(flagged_df.select("doc_id"), data_dir, expected_sql)


def test_replaces_pii_and_leaves_other_documents_unchanged(spark, monkeypatch):
    # Dummy key used only in this test.
    monkeypatch.setenv(queries.PSEUDONYM_KEY_ENV_VAR, "made up")
    data_dir = get_sample_data_dir("sf0.01")
    originals = dict(
        run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents").fetchall()
    )
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    for row in queries.pseudonymized_documents(spark, data_dir).collect():
        original = originals[row.doc_id]
        assert not any(value in row.text for value in pii_pattern.findall(original))
        assert (row.text == original) == (row.n_pii == 0)


def test_every_job_has_cli_command():
    help_text = build_parser({job.__name__: job for job in JOBS}).format_help()
    assert all(job.__name__ in help_text for job in JOBS)
