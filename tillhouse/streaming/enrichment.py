"""Enrich streaming order lines with master data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.enrichment import enrich, with_sale
from tillhouse.operators.joins import anti_join, lookup, union_all
from tillhouse.operators.master import get_earliest_updates, with_parsed_price
from tillhouse.reports.outliers import is_outlier, compute_product_means
from tillhouse.schemas import (
    ID,
    MASTER_UPDATES,
    TIMESTAMP,
    MONEY,
    TOTAL,
    TRANSACTION_FEED,
    build_schema,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.batch_tables import BatchTable, PendingTable
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.streaming.runner import RateLimit, StreamJob

_KNOWN_PRODUCTS_SCHEMA = build_schema(
    product_id=ID, known_at=TIMESTAMP, store_id=ID, supplier_id=ID, product_price=MONEY
)
_MATCHED_SCHEMA = build_schema(
    TRANSACTION_FEED, matched_at=TIMESTAMP, store_id=ID, supplier_id=ID, sale=TOTAL
)

_LANDED_AT_EXPR = "unix_micros(_metadata.file_modification_time)"


def stream_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Enrich the transaction stream with master data and compute each sale as it arrives."""
    job = StreamJob(spark, "enrich", data_dir, output_dir, pace)
    transactions_df = job.stream("sales_transactions")
    catalogue_df = job.catalogue()
    join = job.join_from("sales_transactions")
    return job.append_to(
        "enriched_transactions", lambda: enrich(transactions_df, catalogue_df, join)
    )


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    factor: float = 1.5,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Emit one alert per incoming sale above ``factor`` times its product's historical mean.

    Deduplication runs after the outlier filter, so the state store holds only the IDs of alerts.
    """
    job = StreamJob(spark, "outlier_alerts", data_dir, output_dir, pace)
    prices_df = job.catalogue().select("product_id", "product_price")
    baselines_df = prices_df.join(
        compute_product_means(job.table("sales_fact")), "product_id"
    )
    feed_df = job.stream("transaction_feed")
    join = job.join_from("transaction_feed")

    def build_alerts() -> DataFrame:
        outliers_df = with_sale(feed_df, baselines_df, join=join).filter(
            is_outlier(factor)
        )
        return job.each_message_once(
            outliers_df.select(
                "message_id", "product_id", "received_at", "sale", "avg_sale"
            )
        )

    return job.append_to("outlier_alerts", build_alerts)


def stream_late_master_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Join streaming order lines to late-arriving master data, buffering unmatched lines.

    Messages and master updates are unioned into one stream, so an update alone can release pending
    lines. A product's first master record is never overwritten. Returns every message that has a
    product ID as ``matched`` or ``pending``; messages without one are quarantined.
    """
    job = StreamJob(spark, "late_master_data", data_dir, output_dir, pace)
    matcher = _LateMasterDataMatcher(job)
    feed_df = job.stream("transaction_feed", in_order_of="received_at")
    updates_df = job.stream("master_updates", in_order_of="received_at")
    update_keys_df = updates_df.select(
        "product_id", F.expr(_LANDED_AT_EXPR).alias("landed_at")
    )
    job.for_each_chunk(
        lambda: union_all([job.each_message_once(feed_df), update_keys_df]),
        matcher.take,
    )

    tables_by_status = {"matched": matcher.matched, "pending": matcher.pending}
    return union_all(
        table.read().withColumn("status", F.lit(status))
        for status, table in tables_by_status.items()
    ).select(
        "message_id",
        "product_id",
        "status",
        "matched_at",
        "store_id",
        "supplier_id",
        "sale",
    )


class _LateMasterDataMatcher:
    """Maintains the state and output tables for ``stream_late_master_data``.

    Pending lines are stored in a table. A stream-stream join would retain every line in state
    indefinitely, matched or not, and put all lines for a hot product in one partition.
    """

    def __init__(self, job: StreamJob):
        self.job = job
        self.products = BatchTable(
            job.output / "known_products.parquet", _KNOWN_PRODUCTS_SCHEMA
        )
        self.matched = BatchTable(
            job.output / "matched_messages.parquet", _MATCHED_SCHEMA
        )
        self.pending = PendingTable(
            job.output / "pending_messages.parquet", TRANSACTION_FEED, "product_id"
        )
        self.rejected = BatchTable(
            job.output / "rejected_messages.parquet", TRANSACTION_FEED
        )
        self.products.start_with(job.catalogue().withColumn("known_at", F.lit(None)))

    def take(self, batch_id: int, batch_df: DataFrame) -> None:
        """Process a micro-batch containing messages and the product IDs of master updates."""
        with ScratchSpace(self.job.spark) as scratch:
            batch_df = scratch.store(batch_df)
            # The pending table is committed last, so any batch it contains is fully processed.
            if batch_id < self.pending.next_batch():
                return
            messages_df = batch_df.filter(all_not_null("message_id")).select(
                *TRANSACTION_FEED.names
            )
            valid_df = messages_df.filter(all_not_null("product_id"))
            new_products_df = self._learn_products(
                batch_id, batch_df.filter(~all_not_null("message_id"))
            )
            released_df = None
            if not new_products_df.isEmpty():
                released_df = scratch.store(
                    self.pending.waiting_for(new_products_df, batch_id)
                )

            products_df = self.products.read(before=batch_id + 1)
            lines_df = (
                valid_df if released_df is None else valid_df.unionByName(released_df)
            )
            matched_at = F.greatest("received_at", "known_at")
            matched_df = with_sale(lines_df, products_df).withColumn(
                "matched_at", matched_at
            )
            unmatched_df = lookup(valid_df, products_df, "product_id", "left_anti")
            run_concurrently(
                self.job.spark,
                [
                    partial(self.matched.append, batch_id, matched_df),
                    partial(
                        self.pending.stage_change, batch_id, unmatched_df, released_df
                    ),
                    partial(
                        self.rejected.append,
                        batch_id,
                        messages_df.filter(~all_not_null("product_id")),
                    ),
                ],
            )
            self.pending.publish(batch_id)

    def _learn_products(self, batch_id: int, update_keys_df: DataFrame) -> DataFrame:
        """Store and return the products in ``update_keys_df`` that are not yet known.

        Each product's earliest update is selected from this batch's files and the remaining
        backlog, so the result is independent of read order. Older files contain no new products.
        """
        known_df = self.products.read(before=batch_id)
        new_keys_df = anti_join(
            update_keys_df.select("product_id").distinct(), known_df, ["product_id"]
        )
        landing_dir = self.job.landing("master_updates")
        landed_df = self.job.spark.read.schema(MASTER_UPDATES).parquet(landing_dir.path)
        backlog_df = landed_df.filter(
            F.expr(_LANDED_AT_EXPR) >= update_keys_df.agg(F.min("landed_at")).first()[0]
        )
        updates_df = lookup(
            backlog_df.select(*MASTER_UPDATES.names),
            new_keys_df,
            "product_id",
            "left_semi",
        )
        earliest_df = with_parsed_price(
            get_earliest_updates(updates_df)
        ).withColumnRenamed("received_at", "known_at")
        self.products.append(batch_id, earliest_df)
        return self.products.read_batches([batch_id])
