"""Test repartitioning of small inputs for parallelism."""

from __future__ import annotations

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, settings
from tillhouse.llm.frames import repartition_small_input


def test_repartitions_only_a_single_small_file(spark, tmp_path):
    docs = documents(
        spark, [(n, generate_text(n, 5000)) for n in range(100)] + make_edge_case_rows()
    )
    for num_files in (1, 2):
        docs.repartition(num_files).write.parquet(
            str(tmp_path / str(num_files)), compression="none"
        )
    one_file_df, two_file_df = (
        spark.read.parquet(str(tmp_path / subdir)) for subdir in "12"
    )

    assert (
        repartition_small_input(one_file_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert collect_sorted_rows(
        repartition_small_input(one_file_df)
    ) == collect_sorted_rows(docs)
    assert repartition_small_input(two_file_df) is two_file_df
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert repartition_small_input(one_file_df) is one_file_df
