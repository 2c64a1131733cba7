"""Shared streaming infrastructure: file sources, checkpointing and query execution."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.operators.enrichment import JoinFunction
from tillhouse.operators.joins import (
    SALT_COL,
    fits_broadcast,
    kept_in_place,
    replicate_hot_keys,
    with_salt,
)
from tillhouse.operators.master import product_catalogue
from tillhouse.schemas import TABLES
from tillhouse.session import is_local
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import materialize, resolve_output_location
from tillhouse.sources.tables import read_table, table_location
from tillhouse.streaming.skew import MIN_ROWS_PER_TASK, KeySkewProfile

# A streaming DataFrame or a factory for one. Only a factory allows replanning when hot keys change.
Plan = DataFrame | Callable[[], DataFrame]

_CHUNKS_PER_BACKLOG = 3
_MAX_FILES_PER_CHUNK = 1000
_MAX_ROWS_PER_FILE = 5_000_000
_MAINTENANCE_INTERVAL_SECONDS = 2
_SECONDS_BETWEEN_PROFILES = 60

# Marker file holding the source file's version, written once the split is complete.
_CUT_FROM = "_CUT_FROM"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class RateLimit:
    """Micro-batch size and trigger settings for a streaming job.

    ``files_per_chunk`` caps the files per micro-batch. It defaults to a third of the files present
    at startup, up to 1,000. With a trigger ``interval`` such as ``"30 seconds"`` the job keeps
    polling for new files; otherwise it stops after processing the available input.
    """

    files_per_chunk: int | None = None
    interval: str | None = None


class StreamJob:
    """Locations and settings for a streaming job. Checkpoints are stored under the output by default.

    A job with a trigger interval samples new files once a minute. On detecting a new hot key, it
    stops the query, rebuilds the plan for the new hot keys and resumes from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        output_dir: str | None,
        pace: RateLimit | None,
        progress_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.pace = pace or RateLimit()
        self.output = resolve_output_location(spark, output_dir)
        default_progress = self.output / "progress" / name
        self.progress = (
            Location(spark, str(progress_dir)) if progress_dir else default_progress
        )
        self._after_run = ExitStack()
        self._profiles: dict[tuple[str, str], KeySkewProfile] = {}
        self._watched: set[KeySkewProfile] = set()

    def table(self, name: str) -> DataFrame:
        """Return the current snapshot of an input table."""
        return read_table(self.spark, self.data_dir, name)

    def version(self, name: str) -> object:
        """Return a fingerprint of an input table's files, or None while it is being replaced."""
        location = table_location(self.spark, self.data_dir, name)
        if not location.exists():
            return None
        return location.version(), frozenset(self.table(name).inputFiles())

    def catalogue(self) -> DataFrame:
        """Return the current snapshot of the product catalogue."""
        return product_catalogue(self.table("master_data"))

    def join_from(self, stream_name: str) -> JoinFunction:
        """Return a stream-static join function that prepares its lookup table once per run.

        A table too large to broadcast is kept partitioned and sorted, so only the micro-batches are
        shuffled. Use each function with a single table: rebuilt plans reuse its materialized copy.
        """
        materialized_df = None

        def join(
            stream_df: DataFrame, lookup_df: DataFrame, key: str, how: str
        ) -> DataFrame:
            nonlocal materialized_df
            if materialized_df is None:
                materialized_df = materialize(lookup_df)
            if fits_broadcast(materialized_df):
                return stream_df.join(F.broadcast(materialized_df), key, how)
            profile = self._profile(stream_name, F.col(key))
            self._watched.add(profile)
            lookup_context = kept_in_place(
                replicate_hot_keys(materialized_df, key, profile.salts), key
            )
            salted_lookup = self._after_run.enter_context(lookup_context)
            return (
                with_salt(stream_df, key, profile.salts)
                .join(salted_lookup, [key, SALT_COL], how)
                .drop(SALT_COL)
            )

        return join

    def each_once(
        self, df: DataFrame, stream_name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Deduplicate rows from ``stream_name`` by ``keys``. Only the keys are stored in state.

        Streaming ``dropDuplicates`` shuffles every duplicate, so if the input so far is skewed,
        rows are first deduplicated locally, before the shuffle.
        """
        profile = self._profile(stream_name, F.xxhash64(*keys))
        if profile.is_crowded():
            df = _deduplicate_arrow_batches(df, list(keys))
        else:
            self._watched.add(profile)
        return df.dropDuplicates(list(keys))

    def each_message_once(self, df: DataFrame) -> DataFrame:
        """Deduplicate transaction feed rows by ``message_id`` to drop redeliveries."""
        return self.each_once(df, "transaction_feed", ["message_id"])

    def stream(self, table: str, in_order_of: str | None = None) -> DataFrame:
        """Read an input table as a file stream, oldest file first; see ``landing``."""
        reader = self.spark.readStream.schema(TABLES[table])
        landing_dir = self.landing(table, in_order_of)
        max_files = self.pace.files_per_chunk or self._default_files_per_chunk(
            table, landing_dir
        )
        stream_df = reader.option("maxFilesPerTrigger", max_files).parquet(
            landing_dir.path
        )
        return stream_df.select(*TABLES[table].names)

    def is_staged(self, table: str) -> bool:
        """Return whether ``table`` is a single file that is split and staged for streaming."""
        return table_location(self.spark, self.data_dir, table).is_file()

    def landing(self, table: str, in_order_of: str | None = None) -> Location:
        """Return the source directory for streaming ``table``.

        A directory table is read in place and may receive new files at any time. A single-file
        table would yield only one micro-batch, so it is split into staged files on the first run,
        range-partitioned by the ``in_order_of`` column if given.
        """
        source = table_location(self.spark, self.data_dir, table)
        if not self.is_staged(table):
            return source
        staging_dir = self.progress / table
        if not (staging_dir / _CUT_FROM).exists():
            _split_into_files(
                self.table(table), self.progress.vacate(table), in_order_of
            )
            staging_dir.add_file(_CUT_FROM, source.version())
        elif (staging_dir / _CUT_FROM).read_text() != source.version():
            raise ValueError(
                f"{source.path} has changed. A table that grows must be a folder."
            )
        return staging_dir

    def append_to(self, table: str, plan: Plan) -> DataFrame:
        """Append a stream to an output table with exactly-once semantics and return that table."""
        path = (self.output / f"{table}.parquet").path
        stream_df = self._run(
            plan, lambda writer: writer.format("parquet").option("path", path)
        )
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def for_each_chunk(
        self,
        plan: Plan,
        write_batch: Callable[[int, DataFrame], object],
        mode: str = "append",
        upkeep: Callable[[], object] = lambda: None,
    ) -> None:
        """Pass each micro-batch to ``write_batch(batch_id, batch_df)``, which must be idempotent.

        ``upkeep`` is called every few seconds, even if no data arrives, but never during a write.
        """
        write_lock = threading.Lock()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with write_lock:
                write_batch(batch_id, batch_df)

        def run_maintenance() -> None:
            with write_lock:
                upkeep()

        self._run(
            plan,
            lambda writer: writer.outputMode(mode).foreachBatch(process_batch),
            run_maintenance,
        )

    def _default_files_per_chunk(self, table: str, landing_dir: Location) -> int:
        num_files = len(
            self.spark.read.schema(TABLES[table]).parquet(landing_dir.path).inputFiles()
        )
        if self.pace.interval or not num_files:
            return _MAX_FILES_PER_CHUNK
        return min(math.ceil(num_files / _CHUNKS_PER_BACKLOG), _MAX_FILES_PER_CHUNK)

    def _profile(self, stream_name: str, key: Column) -> KeySkewProfile:
        cache_key = (stream_name, str(key))
        if cache_key not in self._profiles:
            self._profiles[cache_key] = KeySkewProfile(
                partial(self.table, stream_name), key
            )
        return self._profiles[cache_key]

    def _run(
        self,
        plan: Plan,
        configure_sink: Callable[[DataStreamWriter], DataStreamWriter],
        upkeep: Callable[[], object] = lambda: None,
    ) -> DataFrame:
        """Run ``plan`` until it terminates and return the last streaming DataFrame executed."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint = (self.progress / "checkpoint").path
        while True:
            with self._after_run:
                self._watched.clear()
                stream_df = plan if isinstance(plan, DataFrame) else plan()
                writer = configure_sink(stream_df.writeStream).option(
                    "checkpointLocation", checkpoint
                )
                with _apply_default_settings(
                    self.spark, _get_state_store_settings(self.spark)
                ):
                    query = writer.trigger(**trigger).start()
                self._after_run.callback(query.stop)
                if self._runs_to_its_end(query, upkeep):
                    return stream_df

    def _runs_to_its_end(
        self, query: StreamingQuery, upkeep: Callable[[], object]
    ) -> bool:
        """Return True once ``query`` terminates, or False as soon as its hot keys are stale."""
        profiled_at = time.monotonic()
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            upkeep()
            if (
                self.pace.interval
                and time.monotonic() - profiled_at >= _SECONDS_BETWEEN_PROFILES
            ):
                changed_profiles = [
                    profile for profile in self._watched if profile.refresh()
                ]
                if changed_profiles and query.isActive:
                    return False
                profiled_at = time.monotonic()
        return True


def _deduplicate_arrow_batches(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate each Arrow batch by key. Streams have no built-in map-side deduplication."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def _split_into_files(
    df: DataFrame, target_dir: Location, in_order_of: str | None
) -> None:
    """Write ``df`` as enough files for several micro-batches that each use all cores."""
    num_rows = max(df.count(), 1)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = min(
        math.ceil(num_rows / _CHUNKS_PER_BACKLOG / MIN_ROWS_PER_TASK), num_cores
    )
    num_files = max(
        _CHUNKS_PER_BACKLOG * files_per_batch, num_rows // _MAX_ROWS_PER_FILE
    )
    if in_order_of:
        df.repartitionByRange(num_files, in_order_of).write.parquet(target_dir.path)
    else:
        df.write.option("maxRecordsPerFile", math.ceil(num_rows / num_files)).parquet(
            target_dir.path
        )
    # The file source reads in modification-time order, but write tasks can finish in any order.
    now_ms = int(time.time() * 1000)
    for age_ms, name in enumerate(reversed(target_dir.names())):
        (target_dir / name).set_modified(now_ms - age_ms)


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that keep state on disk, as it is unbounded without watermarks."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        # Each partition commits state per micro-batch; Spark's default of 200 overloads one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not set in the session. A query copies them at startup."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
