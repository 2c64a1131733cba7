"""Read and write named Parquet tables. Table ``x`` is the file or directory ``x.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLES
from tillhouse.sources.files import Location


def table_location(spark: SparkSession, folder: str, table: str) -> Location:
    """Return the location of ``table`` under ``folder``."""
    return Location(spark, str(folder)) / f"{table}.parquet"


def read_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    """Read a source or warehouse table with its declared schema, selecting ``columns`` if given."""
    schema = TABLES[table]
    df = spark.read.schema(schema).parquet(table_location(spark, folder, table).path)
    return df.select(*(columns or schema.names))


def write_table(folder: Location, table: str, rows: DataFrame) -> DataFrame:
    """Create or overwrite ``table`` with ``rows`` and return a DataFrame that reads it back."""
    with folder.replacing(f"{table}.parquet") as path:
        rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(
        (folder / f"{table}.parquet").path
    )
