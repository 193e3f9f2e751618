"""Daily lake runs as callable queries.

Each function takes a session and the folder holding the raw tables
(``pedidos``, ``clientes``, ``produtos`` as Parquet with their ``ingest_date``
column), runs a job, and returns a DataFrame over what the job wrote. Output
goes to ``lake_root`` when given, otherwise to a new folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.functions.money import exact_line_value, exact_sum, money_text, round_money, to_double
from ordlake.operators import quality
from ordlake.operators.metrics import gold_order
from ordlake.plans.gold import GOLD_COLUMNS, GoldJob
from ordlake.plans.silver import ORDER_COLUMNS, SilverJob, judge_orders, quarantine_rows, silver_rows
from ordlake.session import fresh_folder
from ordlake.sources.lake import Lake
from ordlake.sources.tables import OrderSources, at_date, newest_date

log = logging.getLogger(__name__)

SILVER_OUT = schemas.SILVER.fieldNames() + [schemas.PARTITION]
GOLD_OUT = GOLD_COLUMNS + [schemas.PARTITION]
RERUN_DATE = "2026-08-20"


def open_lake(spark: SparkSession, lake_root: str | None) -> Lake:
    return Lake(lake_root or fresh_folder(spark, "lake"))


def _newest_batch(sources: OrderSources) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    d = newest_date(sources.pedidos)
    if d is None:
        raise FileNotFoundError("no order batch")
    customers, products = sources.newest_dimensions()
    batch = at_date(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), d)
    return d, batch, customers, products


def silver_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run the daily quality job for the newest order batch; return the silver rows written.

    The run's report and its sales total are logged.
    """
    job = SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), open_lake(spark, lake_root))
    run = job.run_newest()
    for report in run.reports.values():
        log.info("%s", report)
    log.info("total valid sales: %s", run.total_valid_sales_text)
    return job.silver_for(run.dates).select(*SILVER_OUT)


def daily_backfill(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run the quality job for every order date; return all silver rows written."""
    job = SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), open_lake(spark, lake_root))
    run = job.run_all()
    return job.silver_for(run.dates).select(*SILVER_OUT)


def silver_as_of_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild silver and quarantine of every date with the customers and prices known when it landed.

    Dates that share their snapshots are judged together. Fails before anything is written
    if an order date has no earlier snapshot of a table.
    """
    sources, lake = OrderSources.from_parquet_dir(spark, tables_dir), open_lake(spark, lake_root)
    for dates in dates_by_snapshots(sources):
        SilverJob(spark, sources.as_of(dates[0]), lake).run_dates(dates)
    return lake.read_silver(spark).select(*SILVER_OUT)


def dates_by_snapshots(sources: OrderSources) -> list[list[str]]:
    """Order dates, those together that landed with the same customer and product snapshots.

    ``FileNotFoundError`` if an order date has no earlier snapshot of a table.
    """
    snapshots = {name: sources.dates(name) for name in ("clientes", "produtos")}
    together: dict[tuple[str, ...], list[str]] = {}
    for date in sources.dates("pedidos"):
        known = tuple(max((s for s in own if s <= date), default="") for own in snapshots.values())
        if not all(known):
            raise FileNotFoundError(f"no customer or product snapshot on or before {date}")
        together.setdefault(known, []).append(date)
    return list(together.values())


def gold_weekly_rollup(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Weekly sales per state and category, summed from the daily gold partitions."""
    daily = gold_all_dates(spark, tables_dir, lake_root)
    monday = F.date_format(F.date_trunc("week", F.to_date(schemas.PARTITION)), "yyyy-MM-dd").alias("semana")
    weekly = daily.groupBy(monday, "uf", "categoria").agg(
        F.sum(F.col("valor_total_vendas").cast("decimal(20,2)")).alias("cents"),
        F.sum("qtd_pedidos").alias("qtd_pedidos"),
        F.sum("qtd_itens_vendidos").alias("qtd_itens_vendidos"),
    )
    total = to_double(F.col("cents"))
    return weekly.select(
        "semana",
        "uf",
        "categoria",
        round_money(total).alias("valor_total_vendas"),
        "qtd_pedidos",
        "qtd_itens_vendidos",
        round_money(F.try_divide(total, F.col("qtd_pedidos").cast("double"))).alias("ticket_medio"),
    )


def silver_rerun_for_date(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None, date: str = RERUN_DATE
) -> DataFrame:
    """Rerun the quality job for one explicit date; return that date's silver rows."""
    job = SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), open_lake(spark, lake_root))
    job.run_for_date(date)
    return job.silver_for([date]).select(*SILVER_OUT)


def gold_job(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run the quality job and then gold for the newest silver date; return the gold rows."""
    lake = open_lake(spark, lake_root)
    SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake).run_newest()
    gold = GoldJob(spark, lake).run_newest()
    return gold.select(*GOLD_OUT).orderBy(*gold_order())


def gold_rerun_for_date(
    spark: SparkSession, tables_dir: str, lake_root: str | None = None, date: str = RERUN_DATE
) -> DataFrame:
    """Rebuild one explicit date's silver and gold; return that date's gold rows."""
    lake = open_lake(spark, lake_root)
    SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake).run_for_date(date)
    return GoldJob(spark, lake).run_for_date(date).select(*GOLD_OUT).orderBy(*gold_order())


def gold_all_dates(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Backfill silver, then gold for every date; return all gold rows."""
    lake = open_lake(spark, lake_root)
    SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake).run_all()
    return GoldJob(spark, lake).run_all().select(*GOLD_OUT)


def resume_after_stop(spark: SparkSession, sources: OrderSources, lake: Lake) -> DataFrame:
    """Process every order date without a silver folder; one report row per processed date.

    A date counts as done when its silver folder exists, even if empty, so
    finished dates are never touched and a second run processes nothing.
    """
    run = SilverJob(spark, sources, lake).run_missing()
    rows = [
        (d, r.linhas_lidas, r.rejeitados, r.linhas_silver)
        for d, r in sorted(run.reports.items())
    ]
    return spark.createDataFrame(
        rows, "ingest_date string, linhas_raw bigint, linhas_quarentena bigint, linhas_silver bigint"
    )


# -- newest-batch queries computed without writing -----------------------------------


def quarantine_rows_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected row of the newest order batch with all the rules it failed."""
    _, batch, customers, products = _newest_batch(OrderSources.from_parquet_dir(spark, tables_dir))
    return quarantine_rows(judge_orders(batch, customers, products))


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of the newest batch: rows read, failures per rule, rejected, valid."""
    d, batch, customers, products = _newest_batch(OrderSources.from_parquet_dir(spark, tables_dir))
    tagged = judge_orders(batch, customers, products)
    names = quality.ORDER_REPORT_NAMES
    counts = tagged.agg(
        F.count(F.lit(1)).alias("linhas_lidas"),
        *[F.count_if(F.col(f"__rule_{i}_failed")).alias(n) for i, n in enumerate(names)],
        F.count_if(F.size(quality.REASONS) > 0).alias("rejeitados"),
    )
    return counts.select(
        F.lit(d).alias("ingest_date"),
        "linhas_lidas",
        *names,
        "rejeitados",
        (F.col("linhas_lidas") - F.col("rejeitados")).alias("validos"),
    )


def dq_report_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality report of every order batch: rows read, failures per rule, rejected and valid rows."""
    sources = OrderSources.from_parquet_dir(spark, tables_dir)
    customers, products = sources.newest_dimensions()
    tagged = judge_orders(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), customers, products)
    names = quality.ORDER_REPORT_NAMES
    counts = tagged.groupBy(schemas.PARTITION).agg(
        F.count(F.lit(1)).alias("linhas_lidas"),
        *[F.count_if(F.col(f"__rule_{i}_failed")).alias(n) for i, n in enumerate(names)],
        F.count_if(F.size(quality.REASONS) > 0).alias("rejeitados"),
    )
    return counts.select(
        schemas.PARTITION,
        "linhas_lidas",
        *names,
        "rejeitados",
        (F.col("linhas_lidas") - F.col("rejeitados")).alias("validos"),
    )


def total_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the newest silver fact, as a double and as two-decimal text."""
    _, batch, customers, products = _newest_batch(OrderSources.from_parquet_dir(spark, tables_dir))
    silver = silver_rows(batch, customers, products)
    total = silver.agg(to_double(exact_sum(exact_line_value("quantidade", "preco"))).alias("valor_total"))
    return total.select("valor_total", money_text("valor_total").alias("texto"))


def silver_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid key pairs of the newest batch that produce more silver rows than order rows.

    Counts are taken per key pair on each side (valid rows, customer rows per
    key, product rows per key) and multiplied, so the fan-out is computed
    without materialising the multiplied rows.
    """
    _, batch, customers, products = _newest_batch(OrderSources.from_parquet_dir(spark, tables_dir))
    valid = quality.valid_rows(judge_orders(batch, customers, products))
    pairs = valid.groupBy("cliente_id", "produto_id").agg(F.count(F.lit(1)).alias("linhas_validas"))
    c = customers.groupBy(F.col("cliente_id").alias("__ck")).agg(F.count(F.lit(1)).alias("__nc"))
    p = products.groupBy(F.col("produto_id").alias("__pk")).agg(F.count(F.lit(1)).alias("__np"))
    out = (
        pairs.join(c, pairs["cliente_id"].eqNullSafe(c["__ck"]))
        .join(p, pairs["produto_id"].eqNullSafe(p["__pk"]))
        .withColumn("fator", (F.col("__nc") * F.col("__np")).cast("bigint"))
        .where(F.col("fator") > 1)
    )
    return out.select(
        "cliente_id",
        "produto_id",
        "linhas_validas",
        (F.col("linhas_validas") * F.col("fator")).alias("linhas_silver"),
        "fator",
    )


def snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table, the newest snapshot date a run uses, its rows, and the run's label date."""
    sources = OrderSources.from_parquet_dir(spark, tables_dir)
    label = newest_date(sources.pedidos)
    parts = []
    for name in ("pedidos", "clientes", "produtos"):
        # Rows per landing date (bounded by the calendar), then the greatest date.
        per_date = sources.table(name).groupBy(schemas.PARTITION).agg(F.count(F.lit(1)).alias("linhas"))
        newest = per_date.orderBy(F.col(schemas.PARTITION).desc_nulls_last()).limit(1)
        parts.append(newest.select(F.lit(name).alias("tabela"), schemas.PARTITION, "linhas"))
    per_table = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return per_table.withColumn("rotulo", F.lit(label).cast("string"))


def latest_partition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest order batch; fails with a not-found error when there is none."""
    sources = OrderSources.from_parquet_dir(spark, tables_dir)
    d = newest_date(sources.pedidos)
    if d is None:
        raise FileNotFoundError("no order batch")
    return at_date(sources.pedidos, d).select(*ORDER_COLUMNS, schemas.PARTITION)
