"""Test URL filtering against a brute-force scan of all rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import assert_extra_columns_preserved, documents
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import url_filter
from tillhouse.llm.url_filter import DigestIndex, evaluate_urls

EDGE_CASE_URLS = [
    None,
    "",
    "a.b/x",
    "://",
    "http://A.B",
    "x://a.b?q=/x",
    "s://b/x#/y",
    "s://É.b/x://a/",
]


def pages(spark, urls):
    return documents(spark, enumerate(urls), clashing=True).withColumnRenamed(
        "text", "url"
    )


def create_rules_df(spark, rules):
    schema = pa.schema({"rule": pa.string(), "verdict": pa.string()})
    rows = [dict(zip(schema.names, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def brute_force_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [(0, "allow", None)]
    for rule, verdict in rules:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matching_rules.append((len(rule), verdict, rule))
    _, verdict, rule = max(matching_rules)
    return host, path, rule, verdict


@pytest.mark.parametrize("max_index_bytes", [1 << 30, 0], ids=["mapped index", "join"])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, max_index_bytes):
    monkeypatch.setattr(url_filter, "_FILE_BYTES", 1000)
    rng = random.Random(0)

    def generate_host_path() -> str:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 3)))
        return host + rng.choice(["", "/", "/x", "/x/", "/xy", "/x/é/", "/X/"])

    rules = [(generate_host_path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = (
        [f"https://{generate_host_path()}" for _ in range(400)]
        + EDGE_CASE_URLS
        + ["s://a.b/x/" + "y" * 100_000]
    )
    invalid_rules = [(None, "block"), ("/x", "block"), ("a.b/", None)]
    result_df = evaluate_urls(
        pages(spark, urls),
        create_rules_df(spark, rules + invalid_rules),
        max_index_bytes=max_index_bytes,
    )
    assert collect_sorted_rows(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows((url, *brute_force_url_verdict(url, rules)) for url in urls)
    assert_extra_columns_preserved(result_df)


def test_resolves_hash_collisions_by_string_comparison(tmp_path):
    class CollidingIndex(DigestIndex):
        @staticmethod
        def digests(strings):
            return np.array([len(string) for string in strings], np.uint64)

    entries = pa.table(
        {"entry": ["a.org", "b.org", "c.org", "longer.org"], "verdict": list("1234")}
    )
    (tmp_path / "index").write_bytes(CollidingIndex.file_content(entries))
    matches = CollidingIndex([str(tmp_path / "index")]).find(
        ["c.org", "z.org", "a.org", "other"]
    )
    assert {name: entry["verdict"] for name, entry in matches.items()} == {
        "a.org": "1",
        "c.org": "3",
    }


def test_empty_tables(spark):
    assert (
        evaluate_urls(
            pages(spark, []), create_rules_df(spark, [("a/", "block")])
        ).collect()
        == []
    )
    result_df = evaluate_urls(
        pages(spark, ["s://a/"]), create_rules_df(spark, []), default="block"
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [(None, "block")]
