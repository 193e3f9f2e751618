"""The daily quality job over the newest shop batch together with that date's partner orders.

Shop rows (origem 'loja') and accepted partner lines landed the same date
(origem 'parceiro') form one batch, judged and enriched exactly like the
shop batch alone; the origin rides along as an extra column in both the
quarantine and the silver output, which go to their own lake tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake import schemas
from ordlake.operators import quality
from ordlake.plans.daily import open_lake
from ordlake.plans.partner import accepted_partner_orders, uploads
from ordlake.plans.silver import ORDER_COLUMNS, judge_orders, silver_rows
from ordlake.sinks import lake_writer
from ordlake.sources.lake import Lake
from ordlake.sources.tables import OrderSources, at_date, newest_date

ORIGIN = "origem"


def combined_batch(spark: SparkSession, tables_dir: str, date: str) -> DataFrame:
    sources = OrderSources.from_parquet_dir(spark, tables_dir)
    shop = at_date(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), date)
    partners = at_date(accepted_partner_orders(uploads(spark, tables_dir)), date)
    return shop.withColumn(ORIGIN, F.lit("loja")).unionByName(
        partners.select(*ORDER_COLUMNS, schemas.PARTITION).withColumn(ORIGIN, F.lit("parceiro"))
    )


def combined_daily_silver(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Quality split and silver build of the newest shop batch plus that date's partner orders."""
    sources = OrderSources.from_parquet_dir(spark, tables_dir)
    d = newest_date(sources.pedidos)
    if d is None:
        raise FileNotFoundError("no order batch")
    lake = open_lake(spark, lake_root)
    customers, products = sources.newest_dimensions()
    batch = combined_batch(spark, tables_dir, d)
    silver_path = f"{lake.root}/processed/fato_vendas_combinado"
    rejected = quality.rejected_rows(judge_orders(batch, customers, products)).select(
        *schemas.QUARENTENA.fieldNames(), ORIGIN, F.lit(d).alias(schemas.QUARANTINE_PARTITION)
    )
    lake_writer.replace_dates(
        rejected,
        f"{lake.root}/quarantine/pedidos_rejeitados_combinados",
        schemas.QUARANTINE_PARTITION,
        "json",
        [d],
        lake_writer.JSON_WRITE_OPTIONS,
    )
    silver = silver_rows(batch, customers, products)
    lake_writer.replace_dates(silver, silver_path, schemas.PARTITION, "parquet", [d], keep_empty=True)
    schema = T.StructType(schemas.SILVER.fields + [T.StructField(ORIGIN, T.StringType())])
    out = spark.read.schema(schema).parquet(Lake.leaf(silver_path, schemas.PARTITION, d))
    return out.select(*schemas.SILVER.fieldNames(), F.lit(d).alias(schemas.PARTITION), ORIGIN)
