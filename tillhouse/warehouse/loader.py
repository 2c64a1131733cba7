"""Load transaction deliveries into the star schema with exactly-once semantics.

A load stages one batch per table, invisible to readers, and validates the keys. It then commits
to the ledger before publishing the batches. Dimensions are published before the fact table, so a
fact row is never visible before the rows it references. If a load fails before the commit, nothing
is visible and its number can be reused. If it fails afterwards, the next job finishes publishing.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.dates import parse_date
from tillhouse.operators import calendar
from tillhouse.operators.dimensions import (
    CATALOGUE_DIMENSIONS,
    get_first_sale_per_product,
    new_members,
)
from tillhouse.operators.enrichment import (
    LOADED,
    PENDING,
    REJECTED_OUTCOMES,
    classify_transactions,
)
from tillhouse.operators.integrity import (
    compute_fingerprint,
    find_foreign_key_violations,
    primary_key_violations,
)
from tillhouse.operators.joins import anti_join, lookup, prefilter_by_keys
from tillhouse.operators.key_ranges import Ranges, compute_key_ranges, rough_median
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.ranking import nulls_last
from tillhouse.session import run_concurrently, create_small_dataframe
from tillhouse.sources.batch_tables import BatchTable, PendingTable
from tillhouse.sources.files import Location
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.sources.tables import table_location
from tillhouse.warehouse.ledger import Ledger

_FACT_TABLE = "sales_fact"
_DATE_TABLE = "date_dimension"
_PENDING_TABLE = "pending_transactions"
_REJECTED_TABLE = "rejected_transactions"

# These dimensions grow with sales. They are stored sorted, so a load reads only its own key ranges.
_GROWING_DIMENSIONS = {
    "order_dimension": "order_id",
    "customer_dimension": "customer_id",
}

# Sort order for assigning ids to new fact rows and writing them. Each file then covers only a few
# days, so reports that filter by date can skip files.
_FACT_SORT_COLUMNS = (
    "order_date",
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "supplier_id",
    "sale",
)

_BOOTSTRAP_DELIVERY = "stored warehouse"


class IntegrityError(RuntimeError):
    """Staged rows violate a primary or foreign key constraint. The load was not published."""


@dataclass(frozen=True)
class Load:
    """The ledger record of a load: its metrics and the counters carried into the next load."""

    number: int = -1
    delivery: str = ""
    tables: str = ""
    started_at: float = 0.0
    finished_at: float = 0.0
    delivered_rows: int = 0
    loaded_rows: int = 0
    rejected_rows: int = 0
    waiting_rows: int = 0
    last_transaction_id: int = 0
    date_id_base: int = 0

    def successor(self, delivery: str) -> Load:
        """Create the record for the next load, carrying over the counters."""
        counter_fields = ("waiting_rows", "last_transaction_id", "date_id_base")
        counters = {name: getattr(self, name) for name in counter_fields}
        return Load(self.number + 1, delivery, started_at=time.time(), **counters)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: dt.date
    end: dt.date

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is within the period. Null dates evaluate to false."""
        return day.between(str(self.start), str(self.end)).eqNullSafe(True)


class Warehouse:
    """A folder containing the star schema, the pending and rejected transactions, and the ledger.

    Tables use the layout that ``read_table`` expects, so reports can run directly on the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.ledger = Ledger(Location(spark, self.folder) / "loads")
        get_location = partial(table_location, spark, self.folder)
        self.waiting = PendingTable(
            get_location(_PENDING_TABLE), schemas.TRANSACTIONS, "product_id"
        )
        rejected_schema = schemas.build_schema(
            schemas.TRANSACTIONS, reason=schemas.TEXT
        )
        table_schemas = {
            _REJECTED_TABLE: rejected_schema,
            **schemas.STAR_TABLES,
            _DATE_TABLE: schemas.CALENDAR,
        }
        # Tables are published in this order.
        self.tables = {_PENDING_TABLE: self.waiting} | {
            name: BatchTable(get_location(name), schema, _GROWING_DIMENSIONS.get(name))
            for name, schema in table_schemas.items()
        }
        self._loads_seen = 0

    def read(self, table_name: str) -> DataFrame:
        """Read a table as of the latest committed load."""
        return self.tables[table_name].read(before=self._next_number())

    def history(self) -> DataFrame:
        """Return one row per committed load, with the fields of ``Load``."""
        sql_types = {int: "bigint", float: "double", str: "string"}
        schema = ", ".join(
            f"{name} {sql_types[type(value)]}" for name, value in asdict(Load()).items()
        )
        if not self.ledger.location.exists():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(self.ledger.location.path)

    def recover(self) -> Load:
        """Finish publishing the latest committed load if it was interrupted, and return it."""
        latest_load = Load(**(self.ledger.record(self._next_number() - 1) or {}))
        for name in latest_load.tables.split():
            self.tables[name].publish(latest_load.number)
        return latest_load

    def has_fact(self) -> bool:
        """Return whether the fact table has been initialised by a load or by ``adopt``."""
        return bool(self.tables[_FACT_TABLE].batches(before=self.recover().number + 1))

    def adopt(self, source_tables: Mapping[str, DataFrame]) -> Load:
        """Bootstrap this warehouse by copying another one's seven tables, unless already done.

        Dimensions that already exist here keep their members, and only missing ones are added.
        """
        load = self.recover().successor(_BOOTSTRAP_DELIVERY)
        if existing_record := self.ledger.find(_BOOTSTRAP_DELIVERY):
            return Load(**existing_record)
        if self.has_fact():
            raise ValueError(
                f"{self.folder} has loads of its own and can't adopt other tables."
            )
        batches = {
            **source_tables,
            _DATE_TABLE: calendar.with_date_attributes(source_tables[_DATE_TABLE]),
        }
        for name in [name for name in batches if self.tables[name].batches()]:
            batches[name] = anti_join(
                batches[name], self.read(name), [schemas.key_column(name)]
            )
        fact = source_tables[_FACT_TABLE]
        days = batches[_DATE_TABLE].unionByName(self.read(_DATE_TABLE))
        observation = Observation()
        batches[_FACT_TABLE] = batches[_FACT_TABLE].observe(
            observation,
            F.count("*").alias("rows"),
            F.max("transaction_id").alias("highest_id"),
        )
        date_id_base, *_ = run_concurrently(
            self.spark,
            [
                partial(calendar.free_id_base, days, fact),
                *[
                    partial(self.tables[name].stage, load.number, batches[name])
                    for name in batches
                ],
            ],
        )
        row_count = observation.get["rows"]
        max_id = observation.get["highest_id"]
        updated_load = replace(
            load,
            delivered_rows=row_count,
            loaded_rows=row_count,
            date_id_base=date_id_base,
        )
        return self._finish(
            replace(updated_load, last_transaction_id=max_id or 0), batches
        )

    def add_members(
        self, members: Mapping[str, DataFrame], date_id_base: int | None = None
    ) -> Load:
        """Append new dimension members in a separate load with no fact rows.

        When adding dates, ``date_id_base`` records the base of their ids for later loads.
        """
        previous_load = self.recover()
        load = previous_load.successor(f"members {previous_load.number + 1}")
        tasks = [
            partial(self.tables[name].stage, load.number, members[name])
            for name in members
        ]
        run_concurrently(self.spark, tasks)
        if date_id_base is not None:
            load = replace(load, date_id_base=date_id_base)
        return self._finish(load, members)

    def load(
        self,
        transactions: DataFrame,
        catalogue: DataFrame,
        delivery: str | None = None,
        *,
        verify: bool = True,
        retry: bool = True,
    ) -> Load:
        """Load ``transactions`` and, with ``retry``, any pending rows priced in ``catalogue``.

        Loading the same ``delivery`` again is a no-op. An unnamed delivery is identified by a
        content fingerprint, which costs an extra pass over the data. With ``verify``, the keys of
        the staged tables are validated before the load is committed.
        """
        load = self.recover().successor(delivery or compute_fingerprint(transactions))
        if existing_record := self.ledger.find(load.delivery):
            return Load(**existing_record)
        with ScratchSpace(self.spark) as scratch:
            retry_rows = None
            if retry and load.waiting_rows:
                catalogue = scratch.store(catalogue)
                retry_rows = self._released_by(catalogue, scratch)
            staged_load = _StagedLoad(self, load, scratch, released=retry_rows)
            return self._finish(
                staged_load.stage(transactions, catalogue, verify), self.tables
            )

    def retry_pending(
        self, catalogue: DataFrame, *, verify: bool = True
    ) -> Load | None:
        """Load pending rows whose product is in ``catalogue``. Return None if there are none."""
        previous_load = self.recover()
        if not previous_load.waiting_rows:
            return None
        load = previous_load.successor(f"retry {previous_load.number + 1}")
        with ScratchSpace(self.spark) as scratch:
            catalogue = scratch.store(catalogue)
            if (retry_rows := self._released_by(catalogue, scratch)) is None:
                return None
            empty_df = create_small_dataframe(self.spark, [], schemas.TRANSACTIONS)
            staged_load = _StagedLoad(self, load, scratch, released=retry_rows)
            return self._finish(
                staged_load.stage(empty_df, catalogue, verify), self.tables
            )

    def reload(
        self, transactions: DataFrame, catalogue: DataFrame, period: Period
    ) -> Load:
        """Overwrite the loaded, pending and rejected rows in ``period`` from ``transactions``."""
        previous_load = self.recover()
        load = previous_load.successor(
            f"reload {previous_load.number + 1}: {period.start} to {period.end}"
        )
        period_rows = transactions.filter(period.holds(parse_date(F.col("order_date"))))
        with ScratchSpace(self.spark) as scratch:
            staged_load = _StagedLoad(self, load, scratch, period=period)
            return self._finish(
                staged_load.stage(period_rows, catalogue, verify=True), self.tables
            )

    def _released_by(
        self, catalogue: DataFrame, scratch: ScratchSpace
    ) -> DataFrame | None:
        rows = scratch.store(self.waiting.waiting_for(catalogue, self._next_number()))
        return None if rows.isEmpty() else rows

    def _next_number(self) -> int:
        """Return the next load number, invalidating table caches if another job has committed."""
        load_number = self.ledger.next_number()
        if load_number != self._loads_seen:
            for table in self.tables.values():
                table.forget()
            self._loads_seen = load_number
        return load_number

    def _finish(self, load: Load, staged_tables: Iterable[str]) -> Load:
        table_names = " ".join(name for name in self.tables if name in staged_tables)
        self.ledger.commit(
            asdict(replace(load, tables=table_names, finished_at=time.time()))
        )
        self._loads_seen = load.number + 1
        return self.recover()


@dataclass(frozen=True)
class _LoadStats:
    """Row counts by outcome, plus the loaded rows' years and growing-dimension key medians."""

    loaded: int
    pending: int
    rejected: int
    years: list[int]
    medians: list[int | None]


@dataclass(frozen=True)
class _StagedLoad:
    """Stages one load, optionally retrying ``released`` pending rows or replacing a ``period``."""

    warehouse: Warehouse
    load: Load
    scratch: ScratchSpace
    released: DataFrame | None = None
    period: Period | None = None

    def stage(
        self, transactions: DataFrame, catalogue: DataFrame, verify: bool
    ) -> Load:
        """Stage a batch in every table and return the load with updated counts."""
        retried_count = 0
        if self.released is not None:
            transactions = transactions.unionByName(self.released)
            retried_count = self.released.count()
        catalogue = self.scratch.ensure_stored(
            prefilter_by_keys(catalogue, transactions, ["product_id"])
        )
        rows, stats = self._store_tallied(
            classify_transactions(transactions, catalogue)
        )
        loaded_rows = rows.filter(F.col("outcome") == LOADED)
        facts, retained_count, _, days, growing_dims, catalogue_dims = run_concurrently(
            self.warehouse.spark,
            [
                partial(self._number_facts, loaded_rows),
                partial(self._stage_waiting, rows),
                partial(self._stage_rejected, rows),
                partial(self._stage_days, stats.years),
                partial(self._stage_growing_dimensions, loaded_rows, stats.medians),
                partial(self._stage_catalogue_dimensions, loaded_rows, catalogue),
            ],
        )
        staged_facts = self._stage_facts(facts, days)
        if verify:
            self._verify(
                staged_facts, {_DATE_TABLE: days, **growing_dims, **catalogue_dims}
            )
        return replace(
            self.load,
            delivered_rows=stats.loaded
            + stats.pending
            + stats.rejected
            - retried_count,
            loaded_rows=stats.loaded,
            rejected_rows=stats.rejected,
            waiting_rows=retained_count - retried_count + stats.pending,
            last_transaction_id=self.load.last_transaction_id + stats.loaded,
        )

    def _store_tallied(
        self, classified_rows: DataFrame
    ) -> tuple[DataFrame, _LoadStats]:
        """Materialise the rows in scratch space and collect load statistics in the same pass.

        No shuffle may follow the observation: Spark counts a rerun task's metrics exactly once
        only in the final stage of a job.
        """
        outcome = F.col("outcome")
        observation = Observation()
        is_loaded = outcome == LOADED
        loaded_keys = [
            F.when(is_loaded, F.col(key)) for key in _GROWING_DIMENSIONS.values()
        ]
        observed_rows = classified_rows.observe(
            observation,
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(outcome == PENDING).alias("pending"),
            F.count_if(outcome.isin(*REJECTED_OUTCOMES)).alias("rejected"),
            F.collect_set(F.when(is_loaded, F.year("order_date"))).alias("years"),
            F.array(*map(rough_median, loaded_keys)).alias("medians"),
        )
        rows = self.scratch.store(observed_rows)
        return rows, _LoadStats(**observation.get)

    def _number_facts(self, loaded_rows: DataFrame) -> DataFrame:
        facts = loaded_rows.select(*_FACT_SORT_COLUMNS)
        sort_order = nulls_last(_FACT_SORT_COLUMNS)
        last_id = self.load.last_transaction_id
        return number_rows(
            facts, sort_order, "transaction_id", after=last_id, scratch=self.scratch
        )

    def _stage_days(self, years: list[int]) -> DataFrame:
        """Stage the missing dates in ``years`` and return the full date dimension."""
        table = self.warehouse.tables[_DATE_TABLE]
        existing_days = self.warehouse.read(_DATE_TABLE)
        year_starts = [(dt.date(year, 1, 1),) for year in years]
        schema = schemas.build_schema(order_date=schemas.DATE)
        days = calendar.expand_to_full_years(
            create_small_dataframe(self.warehouse.spark, year_starts, schema)
        )
        missing_days = calendar.build_missing_calendar_rows(
            days, existing_days, self.load.date_id_base
        )
        return existing_days.unionByName(table.stage(self.load.number, missing_days))

    def _stage_growing_dimensions(
        self, loaded_rows: DataFrame, medians: list[int | None]
    ) -> dict[str, DataFrame]:
        ranges = compute_key_ranges(
            loaded_rows, *_GROWING_DIMENSIONS.values(), medians=medians
        )
        tasks = [
            partial(self._stage_members, loaded_rows, name, ranges[key])
            for name, key in _GROWING_DIMENSIONS.items()
        ]
        return dict(
            zip(_GROWING_DIMENSIONS, run_concurrently(self.warehouse.spark, tasks))
        )

    def _stage_catalogue_dimensions(
        self, loaded_rows: DataFrame, catalogue: DataFrame
    ) -> dict[str, DataFrame]:
        first_sales = self.scratch.store(
            get_first_sale_per_product(loaded_rows, catalogue)
        )
        tasks = [
            partial(self._stage_members, first_sales, name)
            for name in CATALOGUE_DIMENSIONS
        ]
        return dict(
            zip(CATALOGUE_DIMENSIONS, run_concurrently(self.warehouse.spark, tasks))
        )

    def _stage_members(
        self, loaded_rows: DataFrame, dimension: str, ranges: Ranges | None = None
    ) -> DataFrame:
        """Stage new members and return them with the existing members the load may reference."""
        table = self.warehouse.tables[dimension]
        load_number = self.load.number
        existing_members = table.read(load_number, ranges)
        return existing_members.unionByName(
            table.stage(
                load_number,
                new_members(loaded_rows, dimension, existing_members),
                ranges,
            )
        )

    def _stage_waiting(self, rows: DataFrame) -> int:
        """Stage pending rows and return the prior pending count, excluding any reloaded period."""
        table = self.warehouse.waiting
        load_number = self.load.number
        new_pending_rows = _restore_raw_order_date(
            rows.filter(F.col("outcome") == PENDING)
        )
        if not self.period:
            table.stage_change(load_number, new_pending_rows, self.released)
            return self.load.waiting_rows
        rows_outside_period = table.read(load_number).filter(~self._dated_in_period())
        observation = Observation()
        retained = rows_outside_period.observe(observation, F.count("*").alias("rows"))
        table.stage(
            load_number,
            retained.unionByName(new_pending_rows.select(*retained.columns)),
            replaces=True,
        )
        return observation.get["rows"]

    def _stage_rejected(self, rows: DataFrame) -> None:
        rejected_rows = _restore_raw_order_date(
            rows.filter(F.col("outcome").isin(*REJECTED_OUTCOMES))
        )
        self.warehouse.tables[_REJECTED_TABLE].stage(
            self.load.number,
            rejected_rows.withColumnRenamed("outcome", "reason"),
            superseding=self._dated_in_period() if self.period else None,
        )

    def _stage_facts(self, facts: DataFrame, days: DataFrame) -> DataFrame:
        """Stage the fact batch and return only the new rows, as written."""
        replace_where = None
        if self.period:
            date_id_rows = (
                days.filter(self.period.holds(F.col("order_date")))
                .select("date_id")
                .collect()
            )
            replace_where = F.col("date_id").isin([row.date_id for row in date_id_rows])
        facts_with_date_id = lookup(
            facts, calendar.get_date_ids(days), "order_date", "left"
        )
        staged = self.warehouse.tables[_FACT_TABLE].stage(
            self.load.number, facts_with_date_id, superseding=replace_where
        )
        return staged.filter(F.col("transaction_id") > self.load.last_transaction_id)

    def _dated_in_period(self) -> Column:
        return self.period.holds(parse_date(F.col("order_date")))

    def _verify(self, facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
        """Validate keys of new facts and the members they reference; prior loads cover the rest."""
        referenced_dims = {
            name: prefilter_by_keys(rows, facts, rows.columns[:1])
            for name, rows in dimensions.items()
        }
        violation_dfs = [
            primary_key_violations({**referenced_dims, _FACT_TABLE: facts}),
            find_foreign_key_violations(facts, referenced_dims),
        ]
        counts = run_concurrently(
            self.warehouse.spark, [df.count for df in violation_dfs]
        )
        for df, violation_count in zip(violation_dfs, counts):
            if violation_count:
                load_number = self.load.number
                raise IntegrityError(
                    f"Load {load_number} breaks {violation_count} keys, e.g. {df.first()}."
                )


def _restore_raw_order_date(classified_rows: DataFrame) -> DataFrame:
    return classified_rows.withColumn("order_date", F.col("date_text"))
