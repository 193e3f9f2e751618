"""Profiling queries over the raw shop tables (orders, customers, products)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordlake import schemas
from ordlake.operators import profiling, quality
from ordlake.sources.tables import OrderSources

ORDER_COLUMNS = schemas.PEDIDOS_CORE.fieldNames()
ALL_ORDER_COLUMNS = ORDER_COLUMNS + [schemas.PARTITION, "recebido_em"]


def _sources(spark: SparkSession, tables_dir: str) -> OrderSources:
    return OrderSources.from_parquet_dir(spark, tables_dir)


def orphan_flags(sources: OrderSources) -> DataFrame:
    """Every order row with ``__rule_1_failed`` (unknown customer) and ``__rule_2_failed`` (unknown product)."""
    customers, products = sources.newest_dimensions()
    rules = quality.order_rules(customers, products)
    return quality.flag_rules(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), rules)


def orphan_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order customer keys matching no customer of the newest snapshot, with rows and dates."""
    sources = _sources(spark, tables_dir)
    return profiling.orphan_keys(sources.pedidos, "cliente_id", sources.newest_dimension("clientes"))


def orphan_product_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order product keys matching no product of the newest snapshot, with rows and dates."""
    sources = _sources(spark, tables_dir)
    return profiling.orphan_keys(sources.pedidos, "produto_id", sources.newest_dimension("produtos"))


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated in the newest customer or product snapshot (they multiply silver rows)."""
    customers, products = _sources(spark, tables_dir).newest_dimensions()
    return profiling.duplicate_keys(customers, "cliente_id", "clientes").unionByName(
        profiling.duplicate_keys(products, "produto_id", "produtos")
    )


def repeated_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows landed more than once with identical content in all seven columns."""
    return profiling.exact_repeats(_sources(spark, tables_dir).pedidos, ALL_ORDER_COLUMNS)


def conflicting_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids sent with differing content, such as corrections re-sent later."""
    content = ["cliente_id", "produto_id", "quantidade", "data_pedido"]
    return profiling.conflicting_ids(_sources(spark, tables_dir).pedidos, "pedido_id", content)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: rows landed after the UTC day they arrived, and the worst delay."""
    return profiling.late_arrivals(_sources(spark, tables_dir).pedidos)


def stale_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: orders dated over 180 days before landing, or after it."""
    return profiling.stale_dates(_sources(spark, tables_dir).pedidos)


def malformed_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order-date texts that are not real ISO dates, with their counts."""
    return profiling.malformed_dates(_sources(spark, tables_dir).pedidos)


def null_profile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: rows and nulls per order column."""
    return profiling.null_profile(_sources(spark, tables_dir).pedidos, ORDER_COLUMNS)


def busiest_customer_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date: the customer key with most rows and its share, exposing key skew."""
    return profiling.busiest_key(_sources(spark, tables_dir).pedidos, "cliente_id")

