"""Queries that apply each text operator to a full table with production parameters.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``pages`` (page_id, url).
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.expressions import fold
from tillhouse.llm.frames import repartition_small_input
from tillhouse.llm.jaccard_join import SimilarityConfig, jaccard_join
from tillhouse.llm.language_id import identify_languages, train_language_network
from tillhouse.llm.language_model import score_documents, train_ngram_model
from tillhouse.llm.line_dedup import delete_repeated_runs
from tillhouse.llm.mixing import cyclic_weights, plan_mix
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.token_counts import count_tokens, load_pieces
from tillhouse.llm.url_filter import evaluate_urls
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import table_location

PSEUDONYM_KEY_ENV_VAR = "TILLHOUSE_PSEUDONYM_KEY"

SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
_URL_RULE_SCHEMA = StructType(
    [StructField("rule", StringType()), StructField("verdict", StringType())]
)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read one of the text tables with all its columns."""
    return spark.read.parquet(table_location(spark, data_dir, table).path)


def token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens, to size a corpus and budget a training run."""
    counts = count_tokens(
        repartition_small_input(read_corpus(spark, data_dir)), load_pieces(model_file)
    )
    return counts.select("doc_id", "n_pretokens", "n_tokens", "log_prob")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, including repeats.

    ``SOURCE_WEIGHTS`` are assigned to sources round-robin. The total budget is the corpus word count.
    """
    plan = plan_mix(read_corpus(spark, data_dir), cyclic_weights(*SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.size("shards")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "shards"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and PII spans.

    The secret key comes from the environment variable ``TILLHOUSE_PSEUDONYM_KEY``.
    """
    pseudonymized = pseudonymize(
        read_corpus(spark, data_dir), os.environ[PSEUDONYM_KEY_ENV_VAR].encode()
    )
    n_pii = F.size("pii_spans").cast("long")
    return pseudonymized.select("doc_id", "text", n_pii.alias("n_pii"), "pii_spans")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matches."""
    flagged = flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    n_leaks = F.size("leaks").cast("long")
    return flagged.select("doc_id", "contaminated", n_leaks.alias("n_leaks"), "leaks")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% Jaccard similarity on four-word shingles and count their matches."""
    return jaccard_join(
        read_corpus(spark, data_dir), SimilarityConfig(4, Fraction(85, 100))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality signals and verdict, using ``source`` as the host."""
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = F.arrays_overlap("failed_rules", F.lit(["too_short", "repetitive"]))
    return evaluate_quality(
        repartition_small_input(read_corpus(spark, data_dir))
    ).select(
        "doc_id",
        *signal_cols,
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate texts by removing runs of lines that appear earlier in the corpus."""
    n_deleted_lines = F.size("deleted_lines").cast("long").alias("n_deleted_lines")
    deduplicated = delete_repeated_runs(read_corpus(spark, data_dir))
    return deduplicated.select("doc_id", "text", n_deleted_lines, "longest_repeat")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, defaulting to allow."""
    pages = read_corpus(spark, data_dir, "pages")
    verdicts = evaluate_urls(
        pages, create_small_dataframe(spark, URL_RULES, _URL_RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a bigram model trained on 80% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = fold(F.col("doc_id")).eqNullSafe(1)
    model = train_ngram_model(docs.filter(~held_out))
    return score_documents(repartition_small_input(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 80% of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = fold(F.col("doc_id")).eqNullSafe(0)
    predictions = identify_languages(
        repartition_small_input(docs), train_language_network(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
