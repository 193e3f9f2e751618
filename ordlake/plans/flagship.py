"""Sales by state and category over the valid orders of the newest batch.

The whole daily pipeline as one plan with no writes: resolve each table's
newest snapshot, judge the batch with the three order rules, enrich the valid
rows into the sales fact, aggregate by state and category, round, and sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordlake import schemas
from ordlake.operators.metrics import gold_order, gold_metrics
from ordlake.plans.silver import ORDER_COLUMNS, silver_rows
from ordlake.sources.tables import OrderSources, at_date, newest_date


def valid_sales_by_state_category_of(sources: OrderSources) -> DataFrame:
    d = newest_date(sources.pedidos)
    if d is None:
        raise FileNotFoundError("no order batch")
    customers, products = sources.newest_dimensions()
    batch = at_date(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), d)
    silver = silver_rows(batch, customers, products)
    return gold_metrics(silver, [schemas.PARTITION]).orderBy(*gold_order())


def valid_sales_by_state_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics of the newest batch, computed in one plan without writing."""
    return valid_sales_by_state_category_of(OrderSources.from_parquet_dir(spark, tables_dir))
