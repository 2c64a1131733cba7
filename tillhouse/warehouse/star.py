"""Read the star schema, joining the fact table to the dimensions that a report needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.nulls import all_not_null
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.large_tables import join_large_tables
from tillhouse.schemas import DIMENSIONS, key_column
from tillhouse.sources.tables import read_table


@dataclass(frozen=True)
class StarSchema:
    """Reader for the seven warehouse tables in ``folder``.

    Foreign keys are not enforced, so an inner join to a dimension drops fact rows with a null or
    unmatched key. To avoid skew, reports aggregate the fact table by id before joining large
    dimensions, which reduces each hot product or customer key to a single row.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read ``columns`` from a table, or all columns if none are given."""
        return read_table(self.spark, self.folder, name, *columns)

    def fact(self, *columns: str) -> DataFrame:
        """Read ``columns`` from the fact table, or all columns if none are given."""
        return self.table("sales_fact", *columns)

    def days(self) -> DataFrame:
        """Return the distinct non-null ``order_date`` values in the date dimension."""
        return (
            self.table("date_dimension", "order_date")
            .filter(all_not_null("order_date"))
            .distinct()
        )

    def join(
        self,
        sales: DataFrame,
        dimension: str,
        where: Column | None = None,
        how: str = "inner",
        partitions: int | None = None,
    ) -> DataFrame:
        """Join a dimension's attributes to fact rows, first filtering it by ``where``."""
        join_key = key_column(dimension)
        dim_df = self.table(dimension)
        filtered_dim = dim_df if where is None else dim_df.filter(where)
        return lookup(
            sales,
            filtered_dim,
            join_key,
            how,
            skew_of=self.fact(join_key),
            partitions=partitions,
        )

    def flattened(self, *dimensions: str, how: str = "inner") -> DataFrame:
        """Denormalise the fact table with the attributes of ``dimensions``, dropping ``date_id``.

        Small dimensions are joined last, so that their attributes are never shuffled.
        """
        required_dims = [
            name for name in dimensions if how != "left" or len(DIMENSIONS[name]) > 1
        ]
        dims_by_key = {key_column(name): self.table(name) for name in required_dims}
        large_dims = {
            join_key: dim_df
            for join_key, dim_df in dims_by_key.items()
            if not fits_broadcast(dim_df)
        }
        joined_df = join_large_tables(self.fact(), large_dims, how)
        for join_key, dim_df in dims_by_key.items():
            if join_key not in large_dims:
                joined_df = lookup(joined_df, dim_df, join_key, how)
        dim_columns = [name for schema in DIMENSIONS.values() for name in schema.names]
        selected_columns = [
            name
            for name in dim_columns
            if name in joined_df.columns and name != "date_id"
        ]
        return joined_df.select("transaction_id", *selected_columns, "sale")

    def known(self, totals: DataFrame, *dimensions: str) -> DataFrame:
        """Filter aggregated rows to those whose keys exist in all of ``dimensions``."""
        for dimension in dimensions:
            totals = totals.join(
                self.table(dimension), key_column(dimension), "left_semi"
            )
        return totals

    def sales(
        self, *columns: str, where: Column | None = None, on_days: Column | None = None
    ) -> DataFrame:
        """Join facts to the date dimension and return ``order_date`` (nullable) and ``columns``.

        ``where`` filters the fact table and ``on_days`` filters on ``order_date``.
        """
        fact = self.fact() if where is None else self.fact().filter(where)
        projected_fact = fact.select(*dict.fromkeys(["date_id", *columns]))
        return self.join(projected_fact, "date_dimension", on_days).select(
            "order_date", *columns
        )

    def dated_sales(self, *columns: str, where: Column | None = None) -> DataFrame:
        """Return the ``sales`` with a non-null ``order_date``."""
        return self.sales(*columns, where=where, on_days=all_not_null("order_date"))

    def sales_of_year(
        self, year: int, *columns: str, where: Column | None = None
    ) -> DataFrame:
        """Return the ``sales`` for ``year``.

        The year's ``date_id`` range is looked up first and pushed down to the fact table scan,
        which then skips the files and row groups of other years.
        """
        in_year = F.year("order_date") == year
        days = self.table("date_dimension").filter(in_year)
        in_date_id_range = F.col("date_id").between(
            *days.agg(F.min("date_id"), F.max("date_id")).first()
        )
        fact_filter = in_date_id_range if where is None else in_date_id_range & where
        return self.sales(*columns, where=fact_filter, on_days=in_year)
