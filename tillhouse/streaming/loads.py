"""Near-real-time warehouse loading, with throughput and backlog metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import share
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import prefilter_by_keys, union_all
from tillhouse.operators.master import product_catalogue
from tillhouse.operators.ordered import with_window_columns, partition_by_range
from tillhouse.schemas import TRANSACTIONS
from tillhouse.session import create_small_dataframe
from tillhouse.streaming.runner import RateLimit, StreamJob
from tillhouse.warehouse.loader import Warehouse
from tillhouse.warehouse.star import StarSchema

_CHUNK_PREFIX = "stream "


def stream_load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Incrementally load the transaction stream into the star schema in ``output_dir``.

    Each micro-batch goes through the same loader as ``load_warehouse``, whose ledger makes replays
    idempotent. Master data is reloaded for each batch. Pending rows are retried at startup and
    whenever master data changes, even if no transactions arrive. Returns the fact table joined to
    the date dimension.
    """
    job = StreamJob(spark, "load_warehouse", data_dir, output_dir, pace, progress_dir)
    return StarSchema(spark, _run_streaming_load(job).folder).flattened(
        "date_dimension", how="left"
    )


def stream_load_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    *,
    target_seconds: float = 60.0,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Run the streaming load and report rates and backlog per batch; see ``compute_load_progress``.

    ``arrival_rate`` is null for a single-file source, since all its rows are available at once.
    """
    job = StreamJob(spark, "load_warehouse", data_dir, output_dir, pace, progress_dir)
    warehouse = _run_streaming_load(job)
    progress_df = compute_load_progress(
        warehouse, job.landing("sales_transactions").path, target_seconds
    )
    has_arrival_rate = F.lit(not job.is_staged("sales_transactions"))
    return progress_df.withColumn(
        "arrival_rate", F.when(has_arrival_rate, F.col("arrival_rate"))
    )


def compute_load_progress(
    warehouse: Warehouse, landing_dir: str, target_seconds: float = 60.0
) -> DataFrame:
    """Compute the arrival rate, processing rate and backlog for each micro-batch.

    Reads only the ledger and the landed files, so it can monitor a load running elsewhere. A row's
    arrival time is its file's modification time. Rates are in rows per second: ``arrival_rate``
    since the previous batch ended (or since the first arrival), and ``service_rate`` while the
    batch was loading. ``backlog_rows`` counts rows that had arrived but were unread when the batch
    ended, and ``waiting_rows`` counts rows missing master data. ``suggested_chunk_rows`` is the
    batch size that would take ``target_seconds`` at this service rate.
    """
    landed_df = warehouse.spark.read.schema(TRANSACTIONS).parquet(landing_dir)
    landed_at = F.col("_metadata.file_modification_time").cast("double")
    arrivals_df = landed_df.groupBy(landed_at.alias("at")).agg(
        F.count("*").alias("arrived")
    )
    batches_df = warehouse.history().filter(F.col("delivery").startswith(_CHUNK_PREFIX))
    events_df = union_all(
        [batches_df.withColumn("at", F.col("finished_at")), arrivals_df]
    )

    # The timeline has one row per landed file and per batch, all under a constant window key.
    timeline_df = partition_by_range(
        events_df.withColumn("all", F.lit(0)), ["at", "number"]
    )
    running_sums = {
        "so_far": F.zeroifnull("arrived"),
        "taken": F.zeroifnull("delivered_rows"),
    }
    batch_totals_df = with_window_columns(timeline_df, "all", sums=running_sums).filter(
        all_not_null("number")
    )
    lag_cols = {"so_far_before": F.col("so_far"), "at_before": F.col("at")}
    arrival_count = F.col("so_far") - F.zeroifnull("so_far_before")
    arrival_seconds = F.col("at") - F.coalesce(
        "at_before", timeline_df.agg(F.min("at")).scalar()
    )
    load_seconds = F.col("finished_at") - F.col("started_at")
    service_rate = share(F.col("delivered_rows"), load_seconds)
    return with_window_columns(
        batch_totals_df, "all", sums={"chunk_no": F.lit(1)}, previous=lag_cols
    ).select(
        F.col("chunk_no").cast("int"),
        F.col("delivered_rows").alias("input_rows"),
        "loaded_rows",
        "rejected_rows",
        "waiting_rows",
        (F.col("so_far") - F.col("taken")).alias("backlog_rows"),
        load_seconds.alias("seconds"),
        share(arrival_count, arrival_seconds).alias("arrival_rate"),
        service_rate.alias("service_rate"),
        F.ceil(service_rate * target_seconds).alias("suggested_chunk_rows"),
    )


def _run_streaming_load(job: StreamJob) -> Warehouse:
    warehouse = Warehouse(job.spark, job.output.path)
    last_seen_version = None

    def build_catalogue(lines_df: DataFrame) -> DataFrame:
        return product_catalogue(
            prefilter_by_keys(job.table("master_data"), lines_df, ["product_id"])
        )

    def retry_on_new_master_data() -> None:
        nonlocal last_seen_version
        version = job.version("master_data")
        if (
            version not in (None, last_seen_version)
            and warehouse.recover().waiting_rows
        ):
            pending_df = warehouse.read("pending_transactions")
            warehouse.retry_pending(build_catalogue(pending_df), verify=False)
        last_seen_version = version

    def load_batch(batch_id: int, batch_df: DataFrame) -> None:
        # The query ID is stable across restarts and unique to each stream.
        query_id = job.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        delivery_id = f"{_CHUNK_PREFIX}{query_id}/{batch_id}"
        warehouse.load(
            batch_df, build_catalogue(batch_df), delivery_id, verify=False, retry=False
        )

    retry_on_new_master_data()
    job.for_each_chunk(
        job.stream("sales_transactions"), load_batch, upkeep=retry_on_new_master_data
    )
    retry_on_new_master_data()
    if not warehouse.has_fact():
        empty_df = create_small_dataframe(job.spark, [], TRANSACTIONS)
        warehouse.load(empty_df, job.catalogue(), "empty tables", verify=False)
    return warehouse
