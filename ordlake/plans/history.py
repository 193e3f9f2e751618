"""Metrics over the whole history of the silver fact and the quarantine.

The silver fact of every order date is the backfill's output. Since a run's
dimensions are fixed (each at its newest snapshot), it is computed here as a
single plan over all order rows, without writing anything, and every metric
below is one aggregation over it. Silver rows that a metric can't tell apart are
counted, not made (``__copies``). The quarantine history is read back from
a lake the backfill wrote, as the layer a data team would audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.functions.dates import readable_date
from ordlake.functions.money import round_money, to_double
from ordlake.operators.enrich import COPIES
from ordlake.operators.metrics import (
    EXACT,
    exact_sales,
    grouped_sales,
    orders_count,
    top_by_sales,
    units_sum,
)
from ordlake.plans.daily import open_lake
from ordlake.plans.silver import SilverJob, counted_silver_history
from ordlake.sources.tables import OrderSources

DATE = schemas.PARTITION
REASON_SEPARATOR = " + "


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_silver_history(OrderSources.from_parquet_dir(spark, tables_dir))


def daily_sales_by_state_of(silver: DataFrame) -> DataFrame:
    out = grouped_sales(silver.where(F.col("estado").isNotNull()), [DATE, "estado"], copies=COPIES)
    return out.select(DATE, "estado", "valor_total_vendas", "qtd_pedidos", "qtd_itens_vendidos")


def daily_sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales value, orders and units per landing date and state over the whole history."""
    return daily_sales_by_state_of(_history(spark, tables_dir))


def sales_by_order_month_of(silver: DataFrame) -> DataFrame:
    month = F.date_format(readable_date("data_pedido"), "yyyy-MM").alias("mes")
    out = grouped_sales(silver, [month], copies=COPIES)
    return out.select("mes", "valor_total_vendas", "qtd_pedidos", "qtd_itens_vendidos")


def sales_by_order_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per calendar month of the order date; unreadable or null dates form one null month."""
    return sales_by_order_month_of(_history(spark, tables_dir))


def customer_sales_summary_of(silver: DataFrame) -> DataFrame:
    # Readable dates round-trip exactly through DATE, whose min/max aggregate by hash.
    readable = readable_date("data_pedido")
    out = silver.groupBy("cliente_id").agg(
        orders_count(COPIES).alias("pedidos"),
        F.countDistinct("pedido_id").alias("pedidos_distintos"),
        units_sum(COPIES).alias("itens"),
        exact_sales(COPIES),
        F.date_format(F.min(readable), "yyyy-MM-dd").alias("primeira_data"),
        F.date_format(F.max(readable), "yyyy-MM-dd").alias("ultima_data"),
    )
    return out.select(
        "cliente_id",
        "pedidos",
        "pedidos_distintos",
        "itens",
        round_money(to_double(F.col(EXACT))).alias("valor_total_vendas"),
        "primeira_data",
        "ultima_data",
    )


def customer_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer key: orders, distinct orders, units, value, first and last readable order date."""
    return customer_sales_summary_of(_history(spark, tables_dir))


def product_sales_summary_of(silver: DataFrame) -> DataFrame:
    out = silver.groupBy("produto_id", "categoria").agg(
        orders_count(COPIES).alias("pedidos"), units_sum(COPIES).alias("itens"), exact_sales(COPIES)
    )
    return out.select(
        "produto_id",
        "categoria",
        "pedidos",
        "itens",
        round_money(to_double(F.col(EXACT))).alias("valor_total_vendas"),
    )


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (product key, category): orders, units and sales value over the whole history."""
    return product_sales_summary_of(_history(spark, tables_dir))


def top_customers_by_sales(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customer keys with the highest sales value (the top-k is the report)."""
    return top_by_sales(_history(spark, tables_dir), "cliente_id", n, {"pedidos": orders_count(COPIES)}, COPIES)


def top_products_by_sales(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` product keys with the highest sales value, with units sold."""
    return top_by_sales(_history(spark, tables_dir), "produto_id", n, {"itens": units_sum(COPIES)}, COPIES)


def category_share_by_state_of(silver: DataFrame) -> DataFrame:
    per_cat = (
        silver.where(F.col("estado").isNotNull() & F.col("categoria").isNotNull())
        .groupBy("estado", "categoria")
        .agg(exact_sales(COPIES))
    )
    # One row per (state, category): the window over a state is bounded by its categories.
    state_total = F.sum(F.col(EXACT)).over(Window.partitionBy("estado"))
    share = F.try_divide(to_double(F.col(EXACT)), to_double(state_total))
    return per_cat.select(
        "estado",
        "categoria",
        round_money(to_double(F.col(EXACT))).alias("valor_total_vendas"),
        F.when(to_double(state_total) != 0, share).alias("participacao"),
    )


def category_share_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its state's sales value over the whole history."""
    return category_share_by_state_of(_history(spark, tables_dir))


# -- quarantine history, read from the lake ---------------------------------------


def backfilled_quarantine(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Judge every order batch into a lake's quarantine and read it back."""
    lake = open_lake(spark, lake_root)
    job = SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake)
    job.write_quarantine(job.all_batch_dates())
    return lake.read_quarantine(spark)


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarantined record over all dates, with its reasons and date folder."""
    return backfilled_quarantine(spark, tables_dir).select(
        *schemas.QUARENTENA.fieldNames(), schemas.QUARANTINE_PARTITION
    )


def rejection_reasons_by_date_of(quarantine: DataFrame) -> DataFrame:
    exploded = quarantine.select(
        F.col(schemas.QUARANTINE_PARTITION).alias(DATE),
        F.explode(F.array_distinct("motivos_rejeicao")).alias("motivo"),
    )
    return exploded.groupBy(DATE, "motivo").agg(F.count(F.lit(1)).alias("linhas"))


def rejection_reasons_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined rows per date and reason; a row with several reasons counts under each."""
    return rejection_reasons_by_date_of(backfilled_quarantine(spark, tables_dir))


def reason_combinations_of(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy(
        F.array_join("motivos_rejeicao", REASON_SEPARATOR).alias("motivos"),
        F.size("motivos_rejeicao").cast("bigint").alias("n_motivos"),
    ).agg(F.count(F.lit(1)).alias("linhas"))


def reason_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each list of rejection reasons occurs across all quarantined rows."""
    return reason_combinations_of(backfilled_quarantine(spark, tables_dir))


def silver_gold_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, gold order and unit counts against the groupable silver rows."""
    from ordlake.plans.gold import GoldJob

    lake = open_lake(spark, None)
    SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake).run_all()
    gold = GoldJob(spark, lake).run_all()
    silver = lake.read_silver(spark)
    groupable = F.col("estado").isNotNull() & F.col("categoria").isNotNull()
    s = silver.groupBy(DATE).agg(
        F.count_if(groupable & F.col("pedido_id").isNotNull()).alias("pedidos_silver"),
        F.coalesce(F.sum(F.when(groupable, F.col("quantidade"))), F.lit(0)).cast("bigint").alias("itens_silver"),
    )
    g = gold.groupBy(DATE).agg(
        F.sum("qtd_pedidos").cast("bigint").alias("pedidos_gold"),
        F.sum("qtd_itens_vendidos").cast("bigint").alias("itens_gold"),
    )
    dates = spark.createDataFrame([(d,) for d in lake.silver_dates(spark)], f"{DATE} string")
    out = dates.join(s, DATE, "left").join(g, DATE, "left").select(
        DATE,
        F.coalesce("pedidos_silver", F.lit(0)).cast("bigint").alias("pedidos_silver"),
        F.coalesce("pedidos_gold", F.lit(0)).cast("bigint").alias("pedidos_gold"),
        F.coalesce("itens_silver", F.lit(0)).cast("bigint").alias("itens_silver"),
        F.coalesce("itens_gold", F.lit(0)).cast("bigint").alias("itens_gold"),
    )
    return out.withColumn(
        "bate",
        (F.col("pedidos_silver") == F.col("pedidos_gold")) & (F.col("itens_silver") == F.col("itens_gold")),
    )
