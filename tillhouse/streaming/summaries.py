"""Sales summaries that are updated after every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_to_zero, total
from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.enrichment import get_loadable_transactions
from tillhouse.operators.joins import anti_join, union_all
from tillhouse.operators.ranking import top_rows
from tillhouse.reports.customers import get_customer_ranking_order
from tillhouse.reports.suppliers import supplier_months
from tillhouse.reports.views import query_view
from tillhouse.schemas import COUNT, ID, INT, TOTAL, build_schema
from tillhouse.sources.batch_tables import BatchTable, KeyedTable, TotalsTable
from tillhouse.sources.scratch import ScratchSpace
from tillhouse.streaming.runner import RateLimit, StreamJob

_STORE_TOTALS_SCHEMA = build_schema(
    store_id=ID, product_id=ID, streamed_lines=COUNT, store_total=TOTAL
)
_CUSTOMER_TOTALS_SCHEMA = build_schema(
    customer_id=ID, unique_products_purchased=COUNT, total_sales=TOTAL
)
_RANKING_SCHEMA = build_schema(build_schema(sales_rank=INT), _CUSTOMER_TOTALS_SCHEMA)

# The full customer totals table is rarely read, so compaction can be infrequent.
_CHUNKS_PER_COMPACTION = 1024


def stream_supplier_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Maintain monthly sales per supplier. Late rows update their event-time month, however old."""
    job = StreamJob(spark, "supplier_performance", data_dir, output_dir, pace)
    build_sales_stream = _build_loadable_stream(job)
    schema = supplier_months(build_sales_stream()).schema
    # The row count depends on suppliers and months, not sales volume, so each write is a full overwrite.
    summary_table = BatchTable(job.output / "supplier_months.parquet", schema)
    job.for_each_chunk(
        lambda: supplier_months(build_sales_stream()),
        summary_table.replace,
        mode="complete",
    )
    return summary_table.read()


def stream_store_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Maintain all-time sales by store and product from historical and streamed data.

    History is read on the first run only. After that, each micro-batch writes only changed totals.
    """
    job = StreamJob(spark, "store_analysis", data_dir, output_dir, pace)
    keys = ["store_id", "product_id"]
    totals_table = TotalsTable(
        job.output / "store_totals.parquet", _STORE_TOTALS_SCHEMA, keys
    )
    if not totals_table.batches():
        initial_values = {
            "streamed_lines": F.lit(0),
            "store_total": coalesce_to_zero("store_total"),
        }
        totals_table.start_with(
            query_view(spark, data_dir, "storeanalysis_vw").withColumns(initial_values)
        )

    def upsert_totals(batch_id: int, sales: DataFrame) -> None:
        measures = [
            F.count("*").alias("streamed_lines"),
            total("sale").alias("store_total"),
        ]
        totals_table.upsert(batch_id, sales.groupBy(*keys).agg(*measures))

    build_sales_stream = _build_loadable_stream(job)
    job.for_each_chunk(
        lambda: build_sales_stream()
        .filter(all_not_null("store_id"))
        .select(*keys, "sale"),
        upsert_totals,
    )
    return totals_table.read()


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = 2019,
    k: int = 5,
    reserve: int = 1000,
    pace: RateLimit | None = None,
) -> DataFrame:
    """Maintain a ranking of the top ``k`` customers for ``year``.

    Returns reduce totals, so any customer may move up and state must cover them all. Distinct
    products are counted with one state entry per customer and product instead of a growing set.

    Each micro-batch compares only its updated customers with the previous top ``k + reserve``.
    The full totals table is rescanned only once returns have exhausted that reserve.
    """
    job = StreamJob(spark, "top_customers", data_dir, output_dir, pace)
    build_sales_stream = _build_loadable_stream(job)
    purchase_keys = ["customer_id", "product_id"]

    def aggregate_by_customer() -> DataFrame:
        sales = build_sales_stream().filter(
            all_not_null("customer_id") & (F.year("order_date") == year)
        )
        distinct_purchases = job.each_once(
            sales.select(*purchase_keys), "sales_transactions", purchase_keys
        )
        combined = union_all([sales.select("customer_id", "sale"), distinct_purchases])
        return combined.groupBy("customer_id").agg(
            F.count("product_id").alias("unique_products_purchased"),
            total("sale").alias("total_sales"),
        )

    totals_table = KeyedTable(
        job.output / "customer_totals.parquet",
        _CUSTOMER_TOTALS_SCHEMA,
        ["customer_id"],
        _CHUNKS_PER_COMPACTION,
    )
    leaders_table = BatchTable(
        job.output / "customer_leaders.parquet", _CUSTOMER_TOTALS_SCHEMA
    )
    ranking_table = BatchTable(job.output / "customer_ranking.parquet", _RANKING_SCHEMA)

    def update_ranking(batch_id: int, updated_totals: DataFrame) -> None:
        with ScratchSpace(spark) as scratch:
            updated_totals = scratch.store(updated_totals)
            totals_table.upsert(batch_id, updated_totals)
            candidates = _filter_by_ranking_cutoff(
                leaders_table.read(before=batch_id), updated_totals
            )
            if candidates.count() < k:
                candidates = totals_table.read(before=batch_id + 1)
            leaders_table.replace(
                batch_id,
                candidates.orderBy(*get_customer_ranking_order()).limit(k + reserve),
            )
        ranking_table.replace(
            batch_id,
            top_rows(
                leaders_table.read(), get_customer_ranking_order(), k, "sales_rank"
            ),
        )

    job.for_each_chunk(aggregate_by_customer, update_ranking, mode="update")
    return ranking_table.read()


def _filter_by_ranking_cutoff(
    leaders: DataFrame, updated_totals: DataFrame
) -> DataFrame:
    """Return the customers at or above the lowest sort key among the previous ``leaders``.

    Unchanged non-leaders were already below that cutoff, so the result is the top of the full ranking.
    """
    sort_key = F.struct(
        "total_sales", "unique_products_purchased", F.bitwise_not("customer_id")
    )
    candidates = anti_join(leaders, updated_totals, ["customer_id"]).unionByName(
        updated_totals
    )
    return candidates.filter(sort_key >= leaders.agg(F.min(sort_key)).scalar())


def _build_loadable_stream(job: StreamJob) -> Callable[[], DataFrame]:
    transactions = job.stream("sales_transactions")
    catalogue = job.catalogue().select(
        "product_id", "product_price", "store_id", "supplier_id"
    )
    join = job.join_from("sales_transactions")
    return lambda: get_loadable_transactions(transactions, catalogue, join)
