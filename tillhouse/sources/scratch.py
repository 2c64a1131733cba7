"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, lets each reader prune
columns and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.sources.files import Location, OwnFolder

# Sets the scratch directory for local sessions that have no ``spark.checkpoint.dir``.
LOCAL_SCRATCH_ENV_VAR = "TILLHOUSE_LOCAL_SCRATCH"


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """Return the folder named by ``spark.checkpoint.dir``. Only local runs may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and is_local(spark):
        checkpoint_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR)
    if not checkpoint_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach. "
            f"A local run may name one in {LOCAL_SCRATCH_ENV_VAR} instead."
        )
    return Location(spark, checkpoint_dir)


class ScratchSpace:
    """Storage for intermediate tables, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnFolder(
            get_checkpoint_dir(spark) / f"tillhouse-{uuid.uuid4().hex}"
        )
        self._folder.remove_at_exit()
        self._tables: dict[DataFrame, OwnFolder] = {}
        self.location = self._folder.location

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error) -> None:
        self._folder.remove()

    def store(self, df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        ``superseding`` is the result of a previous iteration. It is deleted if it was stored here.
        """
        table_dir = OwnFolder(self.location / uuid.uuid4().hex)
        # Dictionary encoding helps for strings, but costs more than it saves for IDs and amounts.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": dtype == "string"
            for name, dtype in df.dtypes
        }
        df.write.mode("append").options(**encoding_options).parquet(
            table_dir.location.path
        )
        stored_df = self.location.spark.read.schema(df.schema).parquet(
            table_dir.location.path
        )
        self._tables[stored_df] = table_dir
        if superseding in self._tables:
            self._tables.pop(superseding).remove()
        return stored_df

    def ensure_stored(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` with ``store`` unless it is already a plain file scan."""
        plan = df._jdf.queryExecution().optimizedPlan()
        return df if plan.children().isEmpty() and df.inputFiles() else self.store(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch storage that lasts until the application exits."""
    return ScratchSpace(df.sparkSession).store(df)


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, or a scratch directory if none is given."""
    return (
        Location(spark, str(output_dir)) if output_dir else ScratchSpace(spark).location
    )
