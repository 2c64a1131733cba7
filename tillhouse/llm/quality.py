"""Document- and host-level quality filtering using only Spark SQL expressions.

Each document is checked against a set of rules. Failures are then aggregated by host, and all
documents from hosts with a high failure rate are dropped. Because rates from small samples are
noisy, they are first smoothed towards a beta prior estimated from all hosts.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bind_once, words
from tillhouse.llm.frames import KEY, document_key, with_struct_fields, anti_join_by_key
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Common English insults, used as the default word list for the "abusive" rule.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "clown",
        "cretin",
        "disgusting",
        "dumbass",
        "idiot",
    ),
    *(
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "scum",
        "scumbag",
        "stupid",
        "trash",
    ),
    "worthless",
)

# Minimum and maximum prior strength, as an equivalent number of documents.
_PRIOR_STRENGTH_RANGE = (1.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and their hosts."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.3
    tolerated_duplicate_lines: int = 2
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_capital_share: float = 0.5
    insults: tuple[str, ...] = INSULTS
    tolerated_insults: int = 1
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition on the quality signal columns."""
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        min_length, max_length = self.mean_word_length
        max_duplicate_lines = F.greatest(
            F.col("n_lines") * self.max_duplicate_line_share,
            F.lit(self.tolerated_duplicate_lines),
        )
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeated_percent * n_words,
            "symbols": F.col("n_symbols") > self.max_symbols_per_word * n_words,
            "duplicate_lines": F.col("n_dup_lines") > max_duplicate_lines,
            "word_length": ~word_chars.between(
                min_length * n_words, max_length * n_words
            ),
            "shouting": F.col("n_capitals") > self.max_capital_share * word_chars,
            "abusive": F.col("n_insults") > self.tolerated_insults,
        }


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, ``host``, quality signals and verdict for each row.

    ``failed_rules`` lists the rules the text fails, and ``host_failure_rate`` is the host's smoothed
    failure rate. ``kept`` is true if no rule fails and ``host_blocked`` is false.

    Null and empty texts have no words and fail ``too_short``. Long texts are not truncated. A null
    host has no failure rate and is never blocked. Duplicate rows are all counted and get the same
    verdict. Values exactly at a threshold pass. Other columns are ignored, and empty input returns
    no rows.
    """
    return _compute_verdicts(docs, host_col, rules).drop(KEY)


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return anti_join_by_key(
        docs,
        document_key(host_col, "text"),
        _compute_verdicts(docs, host_col, rules).filter("NOT kept"),
    )


def evaluate_hosts(host_counts: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's failure rate and blocked flag from ``documents`` and ``failures``.

    A host is blocked only if both its raw and smoothed rates exceed ``max_failure_rate``, so neither
    a small sample of bad documents nor a high prior is sufficient on its own.
    """
    prior_mean, prior_strength = estimate_beta_prior(host_counts)
    documents = F.col("documents")
    failures = F.col("failures")
    smoothed_rate = (failures + prior_mean * prior_strength) / (
        documents + prior_strength
    )
    is_blocked = F.least(smoothed_rate, failures / documents) > max_failure_rate
    return host_counts.select(
        "host",
        smoothed_rate.alias("host_failure_rate"),
        is_blocked.alias("host_blocked"),
    )


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (in documents) of the beta prior on host failure rates.

    Uses the method of moments for a beta-binomial with unequal group sizes (Kleinman, 1973).
    Greater overdispersion gives a weaker prior.
    """
    documents = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    moments = map(F.sum, [documents, failures, documents**2, failures**2 / documents])
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = host_counts.agg(
        F.count("*"), *moments
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts in (1, n_docs) or mean in (0, 1):
        return mean, min_strength
    chi_square = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    return mean, max(1 / max(correlation, 1 / (max_strength + 1)) - 1, min_strength)


def _compute_verdicts(docs: DataFrame, host_col: str, rules: QualityRules) -> DataFrame:
    key = document_key(host_col, "text").alias(KEY)
    texts = docs.select(key, "doc_id", F.col(host_col).alias("host"), "text")
    failed_rules = [
        F.when(condition, F.lit(name)) for name, condition in rules.failures().items()
    ]
    doc_signals = materialize(
        with_struct_fields(
            texts, _compute_signals(F.coalesce("text", F.lit("")), rules.insults)
        )
        .drop("text")
        .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
    )
    has_failures = F.size("failed_rules") > 0
    host_counts = materialize(
        doc_signals.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if(has_failures).alias("failures")
        )
    )
    return (
        lookup(
            doc_signals,
            evaluate_hosts(host_counts, rules.max_host_failure_rate),
            "host",
            "left",
        )
        .fillna({"host_blocked": False})
        .select(*doc_signals.columns, "host_failure_rate", "host_blocked")
        .withColumn("kept", ~has_failures & ~F.col("host_blocked"))
    )


def _compute_signals(text: Column, insults: tuple[str, ...]) -> Column:
    def is_insult(word: Column) -> Column:
        return F.lower(F.rtrim(word, F.lit(string.punctuation))).isin(*insults)

    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _hash_windows(tokens, REPEAT_WINDOW), _count_words_in_repeats
            ),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_insults": F.size(F.filter(tokens, is_insult)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in signals.items()]
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind_once(
        words(text),
        lambda tokens: bind_once(
            non_blank_lines, lambda lines: build_signals(tokens, lines)
        ),
    )


def _hash_windows(tokens: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by combining the hashes of its two halves.

    ``width`` must be a power of two. Each word's hash is shifted by its distance from the end of the
    window, so the collision probability for two distinct eight-word windows is at most 1 in 2 ** 57.
    """
    if width == 1:
        return F.transform(tokens, lambda word: F.xxhash64(word))
    half = width // 2

    def combine_hashes(left: Column, right: Column) -> Column:
        return F.shiftleft(left, half).bitwiseXOR(right)

    def merge_halves(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - half, F.lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, half + 1, count)
        return F.zip_with(left_hashes, right_hashes, combine_hashes)

    return bind_once(_hash_windows(tokens, half), merge_halves)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                *[F.get(sorted_entries, index + offset)["hash"] for offset in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    entries = F.transform(
        windows,
        lambda window_hash, i: F.struct(window_hash.alias("hash"), i.alias("start")),
    )
    count = bind_once(
        bind_once(F.sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )
