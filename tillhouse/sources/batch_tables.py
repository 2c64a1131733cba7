"""Parquet tables with idempotent batch writes, so retries do not duplicate rows.

Plain Parquet has no transactions, so each batch is written to its own partition directory,
``batch=N``, and a retry overwrites the previous attempt. An empty marker file in ``_batches``,
written last, commits the batch. The marker name may also encode the batch's key ranges, which lets
readers prune the partition when looking up other keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.key_ranges import (
    Ranges,
    coarsen_ranges,
    compute_key_ranges,
    ranges_overlap,
    build_range_predicate,
)
from tillhouse.schemas import COUNT, BOOLEAN, build_schema
from tillhouse.session import create_small_dataframe
from tillhouse.sources.files import Location, OwnFolder

BATCH_COL = "batch"

# Batch ID for a table's initial rows. Streaming micro-batch IDs start at 0.
INITIAL_BATCH = -1

# File in a staged batch that holds the metadata needed to publish it.
_COMMIT_FILE = "_publication.json"

_RANGES_PER_MARKER = 4


class _BatchMarker(NamedTuple):
    """Commit marker for a batch. If ``ranges`` is None, the batch may contain any key."""

    batch: int
    replaces: bool
    ranges: Ranges | None

    @classmethod
    def named(cls, name: str) -> _BatchMarker:
        batch_id, mode, *range_parts = name.split(".")
        bounds = [int(bound) for bound in "".join(range_parts).split("_")[1:]]
        ranges = list(zip(bounds[::2], bounds[1::2])) if range_parts else None
        return cls(int(batch_id), mode == "replaces", ranges)

    def name(self) -> str:
        stem = f"{self.batch}.{'replaces' if self.replaces else 'adds'}"
        if self.ranges is None:
            return stem
        coarse_ranges = coarsen_ranges(self.ranges, _RANGES_PER_MARKER)
        return f"{stem}.keys" + "".join(f"_{low}_{high}" for low, high in coarse_ranges)


class BatchTable:
    """A table in which each batch either appends to or overwrites the existing rows.

    ``sorted_by`` optionally names an integer column that files are sorted by and all ``ranges``
    refer to. After its first write, an instance assumes it is the only writer and caches markers.
    """

    def __init__(
        self, location: Location, schema: StructType, sorted_by: str | None = None
    ):
        self.location = location
        self.schema = schema
        self.sorted_by = sorted_by
        self._marker_folder = location / "_batches"
        self._staging = location / "_staged"
        self._remembered: dict[int, _BatchMarker] | None = None
        self._created: dict[int, OwnFolder] = {}

    def append(
        self, batch_id: int, df: DataFrame, ranges: Ranges | None = None
    ) -> None:
        """Append ``df`` to the table as the given batch."""
        self._write(_BatchMarker(batch_id, False, ranges), df)

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as of the given batch.

        The previous version is retained for active readers and for retries of this batch. Older
        partitions are deleted only if this instance created them.
        """
        self._write(_BatchMarker(batch_id, True, None), df)
        min_retained_id = min(self.batches(before=batch_id), default=batch_id)
        for expired_id in [
            created_id for created_id in self._created if created_id < min_retained_id
        ]:
            self._created.pop(expired_id).remove()

    def start_with(self, df: DataFrame) -> None:
        """Initialize the table with ``df``. Do nothing if it already has a batch."""
        if not self.batches():
            self.replace(INITIAL_BATCH, df)

    def stage(
        self,
        batch_id: int,
        df: DataFrame,
        ranges: Ranges | None = None,
        *,
        replaces: bool = False,
        superseding: Column | None = None,
    ) -> DataFrame:
        """Stage a batch, invisible to readers until ``publish``, and return the staged rows.

        Existing rows that match ``superseding`` are deleted on publish. Only files containing such
        rows are rewritten: their remaining rows are copied into this batch.
        """
        previous_batches, superseded_files = self.batches(before=batch_id), []
        if previous_batches and superseding is not None:
            superseded_df = self.read_batches(previous_batches).filter(superseding)
            superseded_files = (
                superseded_df.select(BATCH_COL, "_metadata.file_name")
                .distinct()
                .collect()
            )
        if superseded_files:
            existing_df = self._read(
                [self._folder(old_id) / name for old_id, name in superseded_files]
            )
            df = union_all([df, existing_df.filter(~superseding.eqNullSafe(True))])
        staging_dir = self._staging.vacate(str(batch_id))
        self._conformed(df).write.parquet(staging_dir.path)
        commit_info = {
            "marker": _BatchMarker(batch_id, replaces, ranges).name(),
            "retired": superseded_files,
        }
        staging_dir.add_file(_COMMIT_FILE, json.dumps(commit_info))
        return self._read([staging_dir])

    def publish(self, batch_id: int) -> None:
        """Commit a staged batch to the table. Safe to retry if interrupted."""
        if batch_id in self._markers():
            return
        staging_dir = self._staging / str(batch_id)
        batch_dir = self._folder(batch_id)
        is_moved = not staging_dir.exists()
        commit_info = json.loads(
            ((batch_dir if is_moved else staging_dir) / _COMMIT_FILE).read_text()
        )
        for old_id, name in commit_info["retired"]:
            self._folder(old_id).vacate(name)
        if not is_moved:
            staging_dir.move_to(self.location.vacate(f"{BATCH_COL}={batch_id}"))
        self._mark(_BatchMarker.named(commit_info["marker"]))

    def batches(
        self, before: int | None = None, ranges: Ranges | None = None
    ) -> list[int]:
        """List the committed batches that make up the table, now or before a given batch.

        If ``ranges`` is given, prune batches known to have no keys in those ranges.
        """
        batch_ids = []
        for batch_id, marker in sorted(self._markers().items(), reverse=True):
            if before is None or batch_id < before:
                if (
                    ranges is None
                    or marker.ranges is None
                    or ranges_overlap(ranges, marker.ranges)
                ):
                    batch_ids.append(batch_id)
                if marker.replaces:
                    break
        return batch_ids[::-1]

    def next_batch(self) -> int:
        """Return the ID following the last committed batch."""
        return max(self._markers(), default=INITIAL_BATCH) + 1

    def read(
        self, before: int | None = None, ranges: Ranges | None = None
    ) -> DataFrame:
        """Read the table, now or before a given batch, optionally filtered to ``ranges``."""
        return self._versions(before, ranges).drop(BATCH_COL)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        spark = self.location.spark
        schema = build_schema(self.schema, **{BATCH_COL: COUNT})
        if not batch_ids:
            return create_small_dataframe(spark, [], schema)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*[self._folder(batch_id).path for batch_id in batch_ids])

    def forget(self) -> None:
        """Invalidate the marker cache. Call this after another job writes to the table."""
        self._remembered = None

    def _versions(self, before: int | None, ranges: Ranges | None) -> DataFrame:
        df = self.read_batches(self.batches(before, ranges))
        return (
            df
            if ranges is None
            else df.filter(build_range_predicate(ranges, self.sorted_by))
        )

    def _markers(self) -> dict[int, _BatchMarker]:
        if self._remembered is not None:
            return self._remembered
        if not all(name.startswith(f"{BATCH_COL}=") for name in self.location.names()):
            raise ValueError(
                f"{self.location.path} holds data that was not written in batches."
            )
        return {
            marker.batch: marker
            for marker in map(_BatchMarker.named, self._marker_folder.names())
        }

    def _mark(self, marker: _BatchMarker) -> None:
        self._marker_folder.add_file(marker.name())
        self._remembered = self._markers()
        self._remembered[marker.batch] = marker

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"{BATCH_COL}={batch_id}"

    def _read(self, locations: list[Location]) -> DataFrame:
        paths = [location.path for location in locations]
        return self.location.spark.read.schema(self.schema).parquet(*paths)

    def _conformed(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        return (
            typed_df.sortWithinPartitions(self.sorted_by)
            if self.sorted_by
            else typed_df
        )

    def _write(self, marker: _BatchMarker, df: DataFrame) -> None:
        if previous_marker := self._markers().pop(marker.batch, None):
            self._marker_folder.vacate(previous_marker.name())
        batch_dir = self.location.vacate(f"{BATCH_COL}={marker.batch}")
        self._created[marker.batch] = OwnFolder(batch_dir)
        self._conformed(df).write.mode("append").parquet(batch_dir.path)
        self._mark(marker)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, maintained by upserts.

    A batch stores only changed rows, so write cost scales with the change rather than the table.
    Reads return the latest row per key. After ``fold_after`` batches the table is compacted to
    limit the number of partitions to read.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        keys: Sequence[str],
        fold_after: int = 16,
        sorted_by: str | None = None,
    ):
        super().__init__(location, schema, sorted_by)
        self.keys = list(keys)
        self.fold_after = fold_after

    def upsert(
        self, batch_id: int, df: DataFrame, ranges: Ranges | None = None
    ) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        previous_batches = self.batches(before=batch_id)
        if len(previous_batches) < self.fold_after:
            self.append(batch_id, df, ranges)
        else:
            updates_df = df.select(*self.schema.names, F.lit(batch_id).alias(BATCH_COL))
            self.replace(
                batch_id,
                self._fold(updates_df.unionByName(self.read_batches(previous_batches))),
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current row for each key, now or before a given batch."""
        batch_ids = self.batches(before)
        versions_df = self.read_batches(batch_ids)
        return (
            self._fold(versions_df)
            if len(batch_ids) > 1
            else versions_df.drop(BATCH_COL)
        )

    def _fold(self, versions_df: DataFrame) -> DataFrame:
        value_fields = [field for field in self.schema if field.name not in self.keys]
        agg_exprs = [
            self._merge(field.name).cast(field.dataType).alias(field.name)
            for field in value_fields
        ]
        return (
            versions_df.groupBy(*self.keys).agg(*agg_exprs).select(*self.schema.names)
        )

    def _merge(self, column: str) -> Column:
        return F.max_by(column, BATCH_COL)


class TotalsTable(KeyedTable):
    """A keyed table of running totals: an upsert adds to the key's existing values."""

    def _merge(self, column: str) -> Column:
        return F.sum(column)


class PendingTable(BatchTable):
    """A table that buffers unmatched rows and releases them together once their ``key`` is known.

    A release writes a tombstone (``released``) that hides the key's rows in earlier batches without
    rewriting them. The table is compacted only on a release after ``fold_after`` batches.
    """

    def __init__(
        self, location: Location, schema: StructType, key: str, fold_after: int = 256
    ):
        super().__init__(
            location, build_schema(schema, released=BOOLEAN), sorted_by=key
        )
        self.key = key
        self.fold_after = fold_after

    def stage_change(
        self, batch_id: int, new_df: DataFrame, released_df: DataFrame | None
    ) -> None:
        """Stage a batch that releases the keys in ``released_df`` and appends ``new_df``."""
        if released_df is None:
            self.stage(batch_id, new_df)
            return
        keys_df = released_df.select(self.key).distinct()
        if len(self.batches(before=batch_id)) < self.fold_after:
            self.stage(
                batch_id,
                union_all([new_df, keys_df.withColumn("released", F.lit(True))]),
            )
        else:
            remaining_df = lookup(
                self.read(before=batch_id), keys_df, self.key, "left_anti"
            )
            self.stage(batch_id, union_all([new_df, remaining_df]), replaces=True)

    def read(
        self, before: int | None = None, ranges: Ranges | None = None
    ) -> DataFrame:
        """Read pending rows, now or before a given batch, optionally filtered to ``ranges``."""
        versions_df = self._versions(before, ranges)
        tombstones_df = (
            versions_df.filter("released")
            .groupBy(self.key)
            .agg(F.max(BATCH_COL).alias("_left_at"))
        )
        joined_df = lookup(
            versions_df.filter(F.isnull("released")), tombstones_df, self.key, "left"
        )
        is_pending = F.col(BATCH_COL) >= F.coalesce("_left_at", BATCH_COL)
        return joined_df.filter(is_pending).select(*self.schema.names).drop("released")

    def waiting_for(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return pending rows that match a key in ``keys_df``, whose keys must be unique."""
        candidates_df = self.read(
            before, compute_key_ranges(keys_df, self.key)[self.key]
        )
        return lookup(candidates_df, keys_df.select(self.key), self.key, "left_semi")

    def _conformed(self, df: DataFrame) -> DataFrame:
        flagged_df = (
            df if "released" in df.columns else df.withColumn("released", F.lit(None))
        )
        return super()._conformed(flagged_df)
