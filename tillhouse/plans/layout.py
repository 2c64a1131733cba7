"""Physical layout of the warehouse: catalog tables, partitioning by year and file compaction."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse import schemas
from tillhouse.functions.money import total
from tillhouse.functions.text import cut_to_fit
from tillhouse.operators.joins import anti_join, union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import resolve_output_location
from tillhouse.warehouse.loader import Warehouse
from tillhouse.warehouse.star import StarSchema

_FACT_BY_YEAR_PATH = "sales_fact_by_year.parquet"


def create_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Create the star schema as catalog tables and populate them from the stored warehouse.

    Tables are created in the database ``namespace``, which defaults to a name derived from the
    output path. Only rows with new keys are inserted, so the job is idempotent. Returns each
    created column with its declared type, row count and null count.
    """
    output = resolve_output_location(spark, output_dir)
    source = StarSchema(spark, data_dir)
    namespace = (
        namespace
        or f"tillhouse_{hashlib.sha256(output.path.encode()).hexdigest()[:12]}"
    )
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": namespace, "path": output.uri()},
    )

    def create_and_populate(table_name: str) -> DataFrame:
        qualified_name = f"{namespace}.{table_name}"
        _create_table(qualified_name, table_name, output / f"{table_name}.parquet")
        source_df = source.table(table_name).select(
            *map(cut_to_fit, schemas.STAR_TABLES[table_name].names)
        )
        anti_join(
            source_df, spark.table(qualified_name), [schemas.key_column(table_name)]
        ).write.insertInto(qualified_name)
        return _describe_table(spark, qualified_name, table_name)

    dimension_stats = run_concurrently(
        spark, [partial(create_and_populate, name) for name in schemas.DIMENSIONS]
    )
    return union_all([*dimension_stats, create_and_populate("sales_fact")])


def _create_table(qualified_name: str, table_name: str, location: Location) -> None:
    def build_column_ddl(field: StructField) -> str:
        max_length = schemas.MAX_TEXT_LENGTHS.get(field.name)
        return f"{field.name} {f'varchar({max_length})' if max_length else field.dataType.simpleString()}"

    columns_ddl = ", ".join(map(build_column_ddl, schemas.STAR_TABLES[table_name]))
    location.make_folder()
    location.spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet LOCATION :path",
        args={"name": qualified_name, "path": location.uri()},
    )


def _describe_table(
    spark: SparkSession, qualified_name: str, table_name: str
) -> DataFrame:
    declared_columns = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", args={"name": qualified_name}
    ).collect()
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column.col_name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(column.data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column.col_name)).alias("null_count"),
        )
        for position, column in enumerate(declared_columns, start=1)
    ]
    return (
        spark.table(qualified_name)
        .agg(F.array(*column_stats).alias("columns"))
        .select(F.inline("columns"))
    )


def partition_sales_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int | None = None,
) -> DataFrame:
    """Rewrite the fact table partitioned by year and return control totals per partition.

    With ``year``, only that partition is overwritten. Rows are not shuffled by year, as that would
    send each year to a single task. Instead, every task writes its own files to the partitions.
    """
    output = resolve_output_location(spark, output_dir)
    star = StarSchema(spark, data_dir)
    if year is None:
        joined_df = star.join(star.fact(), "date_dimension", how="left")
        fact_df = joined_df.select(
            *schemas.SALES_FACT.names, F.year("order_date").alias("sales_year")
        )
        with output.replacing(_FACT_BY_YEAR_PATH) as path:
            fact_df.write.partitionBy("sales_year").parquet(path)
    else:
        fact_df = star.sales_of_year(year, *schemas.SALES_FACT.names).drop("order_date")
        with (output / _FACT_BY_YEAR_PATH).replacing(f"sales_year={year}") as path:
            fact_df.write.parquet(path)
    return (
        read_fact_by_year(spark, output.path)
        .groupBy("sales_year")
        .agg(
            F.count("*").alias("row_count"),
            total("sale").alias("total_sales"),
            F.min("transaction_id").alias("min_transaction_id"),
            F.max("transaction_id").alias("max_transaction_id"),
        )
    )


def read_fact_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the output of ``partition_sales_fact``. Filters on ``sales_year`` prune partitions."""
    schema = schemas.build_schema(schemas.SALES_FACT, sales_year=schemas.INT)
    return spark.read.schema(schema).parquet(
        (Location(spark, str(base_dir)) / _FACT_BY_YEAR_PATH).path
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compacted, sorted copy of a warehouse on which loading can resume.

    Every load adds a directory to every table, so streaming produces many small files. The copy has
    one batch per table, with the fact table sorted by date id and dimensions by key to enable file
    skipping. The ledger is copied too: stop the loads, compact, and resume them on ``output_dir``
    with the same checkpoint. Returns the row and file counts of each table.
    """
    source = Warehouse(spark, data_dir)
    target = Warehouse(spark, resolve_output_location(spark, output_dir).path)
    if source.ledger.location.uri() == target.ledger.location.uri():
        raise ValueError(
            "A warehouse is compacted into another folder, not into its own."
        )

    source.recover()
    if last_entry := source.ledger.last():
        if not source.ledger.continues(target.ledger):
            raise ValueError(f"{target.folder} has loads that {source.folder} lacks.")
        tables = {name: source.read(name) for name in source.tables}
        if not target.ledger.last():
            write_tasks = [
                partial(
                    target.tables[name].append,
                    last_entry["number"],
                    _repartition_and_sort(name, df),
                )
                for name, df in tables.items()
            ]
            run_concurrently(spark, write_tasks)
        elif target.tables["sales_fact"].batches() != [last_entry["number"]]:
            raise ValueError(
                f"{target.folder} holds an older copy. Compact into a new folder."
            )
        source.ledger.copy_to(target.ledger)
    else:
        tables = {
            name: StarSchema(spark, data_dir).table(name)
            for name in schemas.STAR_TABLES
        }
        target.adopt(
            {name: _repartition_and_sort(name, df) for name, df in tables.items()}
        )

    def get_compaction_stats(name: str) -> DataFrame:
        compacted_df = target.read(name)
        return compacted_df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(tables[name].inputFiles())).alias("files_before"),
            F.lit(len(compacted_df.inputFiles())).alias("files_after"),
        )

    return union_all(map(get_compaction_stats, tables))


def _repartition_and_sort(table_name: str, df: DataFrame) -> DataFrame:
    if table_name not in schemas.STAR_TABLES:
        return df.hint("rebalance")
    order_by = (
        ["date_id", "transaction_id"]
        if table_name == "sales_fact"
        else [schemas.key_column(table_name)]
    )
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
