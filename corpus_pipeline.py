"""Five-stage pipeline that turns raw documents into a shuffled training mix.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Its output is written to Parquet and read back, so losing an executor recomputes at most one stage.
Every stage except the last preserves its input columns, including any extra ones.

Null and empty texts are dropped in the first stage, and duplicate rows in the third. Null ids and
sources are preserved, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import workspace
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.line_dedup import delete_repeated_runs
from tillhouse.llm.mixing import cyclic_weights, mix_sources
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import SOURCE_WEIGHTS, read_corpus
from tillhouse.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources whose documents mostly fail."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line runs, and drop documents that this leaves blank."""
    # Pack the input columns into a struct so the operator's output columns can't overwrite them.
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    row_with_empty_text = F.col("row").withField("text", F.lit(""))
    deduplicated_df = delete_repeated_runs(
        packed_df.withColumn("row", row_with_empty_text)
    )
    is_changed = F.size("deleted_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, n_chars).otherwise(F.col("row.n_chars"))
        )
    filtered_df = deduplicated_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, adding ``epoch`` and ``shard`` columns."""
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), superseding=docs)
        return materialize(final_stage(spark, docs, sf_dir))
