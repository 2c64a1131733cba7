"""Track a stream's hot keys, which may change while a job runs."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import SALTS_PER_PARTITION, find_hot_keys
from tillhouse.session import get_shuffle_partitions

MIN_ROWS_PER_TASK = 20_000


class KeySkewProfile:
    """Salt counts for the hot values of ``key``, estimated from the input received so far."""

    def __init__(self, read_source: Callable[[], DataFrame], key: Column):
        self._landed = read_source
        self._key = key.alias("key")
        self._profiled = read_source()
        self._files = set(self._profiled.inputFiles())
        self._at_start = find_hot_keys(self._profiled.select(self._key), "key")
        self.salts: dict[Any, int] = self._at_start

    def is_crowded(self) -> bool:
        """Return whether the hottest key has enough rows to cause a straggler task."""
        return _is_significant_skew(max(self.salts.values(), default=0), self._profiled)

    def refresh(self) -> bool:
        """Sample newly arrived files and return whether ``salts`` changed.

        Salts are updated when a high-volume key needs over twice its current salt count. Initial
        hot keys stay salted; those from earlier refreshes are dropped so that salts don't accumulate.
        """
        source_df = self._landed()
        previous_files, self._files = self._files, set(source_df.inputFiles())
        new_filenames = [
            file.rpartition("/")[2] for file in self._files - previous_files
        ]
        if not new_filenames:
            return False
        new_df = source_df.filter(F.col("_metadata.file_name").isin(new_filenames))
        hot_keys = find_hot_keys(new_df.select(self._key), "key")
        required_salts = [
            num_salts
            for value, num_salts in hot_keys.items()
            if num_salts > 2 * self.salts.get(value, 1)
        ]
        if not _is_significant_skew(max(required_salts, default=0), new_df):
            return False
        self._profiled, self.salts = new_df, self._at_start | hot_keys
        return True


def _is_significant_skew(num_salts: int, df: DataFrame) -> bool:
    key_share = (
        num_salts / SALTS_PER_PARTITION / get_shuffle_partitions(df.sparkSession)
    )
    return key_share > 0 and key_share * df.count() >= MIN_ROWS_PER_TASK
