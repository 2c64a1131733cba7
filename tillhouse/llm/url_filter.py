"""URL allow/block filtering for rule lists too large to load into each Python worker.

Tasks sort the rules by their 64-bit xxhash and write them as index files. Each executor fetches the
files once and its workers memory-map them, sharing one copy and loading only the pages they access.
Each batch of URLs is looked up by binary search, and every hit is verified against the stored rule,
so a hash collision can never affect a verdict.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import KEY, with_struct_fields, join_results
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import ScratchSpace, materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"

_FILE_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 32
_RULE_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = 8 << 30,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``rule`` (a host and path prefix, such as ``example.net/en/``) and a ``verdict``
    (``allow`` or ``block``). A rule matches its host and all subdomains. The longest match wins,
    with ties going to ``block``. Unmatched URLs get the ``default`` verdict. If the index would
    exceed ``max_index_bytes``, a shuffle join is used instead of sending it to every executor.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Long URLs
    are not truncated. Rules without a host or a verdict are ignored. Duplicate rows get the same
    verdict, and empty input returns no rows.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = with_struct_fields(
        pages, F.struct(_lowercase_host(host).alias("host"), path.alias("path"))
    )
    entries = materialize(_build_index_entries(rules))
    entry_bytes = (
        F.octet_length("entry") + 4 * F.size("path_lengths") + _ENTRY_OVERHEAD_BYTES
    )
    index_bytes = entries.agg(F.sum(entry_bytes)).first()[0] or 0
    if index_bytes <= max_index_bytes:
        index_files = _distribute_index(entries, index_bytes // _FILE_BYTES + 1)
        evaluated = with_struct_fields(parsed, _match_rules_with_index(index_files))
    else:
        evaluated = join_results(
            parsed, F.concat("host", "path"), _match_rules_with_join(parsed, entries)
        )
    return evaluated.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


class DigestIndex:
    """Memory-mapped rule index. Each file holds the entries of one hash range, sorted by digest."""

    def __init__(self, paths: Sequence[str]):
        non_empty_paths = filter(os.path.getsize, paths)
        self._files = [
            pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
            for path in non_empty_paths
        ]

    @staticmethod
    def digests(strings: Sequence[str]) -> np.ndarray:
        """Return the 64-bit xxhash of each string, used as its index key."""
        return np.fromiter(
            (xxhash.xxh64_intdigest(value.encode()) for value in strings), np.uint64
        )

    @classmethod
    def file_content(cls, entries: pa.Table) -> bytes:
        """Serialize entries as an index file: a single Arrow batch that allows zero-copy reads."""
        digests = pa.array(cls.digests(entries["entry"].to_pylist()))
        sorted_entries = (
            entries.append_column("digest", digests).sort_by("digest").combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, sorted_entries.schema) as writer:
            writer.write_table(sorted_entries)
        return sink.getvalue().to_pybytes()

    def find(self, strings: Sequence[str]) -> dict[str, dict]:
        """Look up ``strings`` and return the matching index entries, keyed by string."""
        probes = np.sort(self.digests(strings))
        requested, matches = set(strings), {}
        for batch in self._files:
            digests = batch["digest"].to_numpy()
            in_range = probes[
                probes.searchsorted(digests[0]) : probes.searchsorted(
                    digests[-1], "right"
                )
            ]
            starts, ends = digests.searchsorted(in_range), digests.searchsorted(
                in_range, "right"
            )
            hit = starts < ends
            rows = [
                row
                for start, end in zip(starts[hit], ends[hit])
                for row in range(start, end)
            ]
            entries = batch.take(pa.array(rows, pa.int64())).to_pylist()
            matches |= {
                entry["entry"]: entry
                for entry in entries
                if entry["entry"] in requested
            }
        return matches

    def rulings(
        self, hosts: list[str], paths: list[str]
    ) -> list[tuple[str | None, str | None]]:
        """Return the best matching rule and its verdict for each host and path."""
        domains_by_host = {host: _host_and_parent_domains(host) for host in set(hosts)}
        domain_entries = self.find(
            [domain for domains in domains_by_host.values() for domain in domains]
        )
        candidates = [
            (row, domain + path[:length])
            for row, (host, path) in enumerate(zip(hosts, paths))
            for domain in domains_by_host[host]
            if domain in domain_entries
            for length in domain_entries[domain]["path_lengths"]
            if length <= len(path)
        ]
        rules = self.find(list({rule for _, rule in candidates}))
        best_matches = [(0, None, None)] * len(hosts)
        for row, rule in candidates:
            if rule in rules:
                best_matches[row] = max(
                    best_matches[row], (len(rule), rules[rule]["verdict"], rule)
                )
        return [(rule, verdict) for _, verdict, rule in best_matches]


def _host_and_parent_domains(host: str) -> list[str]:
    return [
        host,
        *(host[index + 1 :] for index, char in enumerate(host) if char == "."),
    ]


def _lowercase_host(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Return an ``entry`` per rule with its ``verdict``, and per host with its ``path_lengths``.

    The lengths determine which path prefixes to look up. Most URLs need no prefix lookup.
    """
    host = _lowercase_host(F.substring_index("rule", "/", 1))
    path = F.substr("rule", F.length(host) + 1)
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(F.raise_error(F.lit("A verdict must be allow or block.")))
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    rule_entries = valid_rules.select(
        F.concat(host, path).alias("entry"), verdict.alias("verdict")
    )
    host_entries = valid_rules.select(
        host.alias("entry"), F.length(path).alias("length")
    )
    return (
        rule_entries.unionByName(host_entries, allowMissingColumns=True)
        .groupBy("entry")
        .agg(
            F.max("verdict").alias("verdict"),
            F.collect_set("length").alias("path_lengths"),
        )
    )


def _distribute_index(entries: DataFrame, num_files: int) -> list[str]:
    """Write the index to shared storage, distribute it to executors and return the file names."""

    def assign_file_ids(strings: pa.Array) -> pa.Array:
        return pa.array(
            (DigestIndex.digests(strings.to_pylist()) >> 32) * num_files >> 32,
            pa.int64(),
        )

    def build_index_file(table: pa.Table) -> pa.Table:
        return pa.table(
            {"content": [DigestIndex.file_content(table.drop_columns("file"))]}
        )

    index_dir = ScratchSpace(entries.sparkSession).location / "index"
    bucketed = entries.withColumn("file", F.arrow_udf(assign_file_ids, "long")("entry"))
    contents = bucketed.groupBy("file").applyInArrow(build_index_file, "content binary")
    # The text writer preserves raw bytes and works on any file system that Spark supports.
    writer = contents.select(F.col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(index_dir.path, compression="none")
    file_names = index_dir.names()
    for name in file_names:
        entries.sparkSession.sparkContext.addFile((index_dir / name).uri())
    return file_names


def _match_rules_with_index(index_files: list[str]) -> Column:
    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = DigestIndex([SparkFiles.get(name) for name in index_files])
        for hosts, paths in batches:
            yield pa.array(
                index.rulings(hosts.to_pylist(), paths.to_pylist()), _RULE_MATCH_TYPE
            )

    return F.arrow_udf(match_batches, "rule string, verdict string")("host", "path")


def _match_rules_with_join(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Run the two lookups of ``DigestIndex.rulings`` as joins, for each distinct host and path."""
    depths = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    domains = (
        urls.select("host", "path")
        .distinct()
        .withColumn("entry", F.explode(host_suffixes))
    )
    candidates = (
        lookup(domains, entries.drop("verdict"), "entry")
        .withColumn("length", F.explode("path_lengths"))
        .filter(F.col("length") <= F.length("path"))
        .withColumn("entry", F.concat("entry", F.left("path", "length")))
    )
    best_match = F.max(F.struct(F.length("entry"), "verdict", "entry"))
    return (
        lookup(candidates, entries.drop("path_lengths"), "entry")
        .groupBy(F.concat("host", "path").alias(KEY))
        .agg(best_match["entry"].alias("rule"), best_match["verdict"].alias("verdict"))
    )
