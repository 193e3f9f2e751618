"""Estimates for any period, answered from small stored summaries of each day's sales.

A day's summary holds its number of valued rows, a theta sketch of its customers and a KLL
sketch of its line values. Sketches of several days merge into one of the whole period, so
no sales row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.plans.daily import open_lake
from ordlake.plans.silver import SilverJob
from ordlake.sinks.lake_writer import replace_dates
from ordlake.sources.lake import Lake
from ordlake.sources.tables import OrderSources

DATE = schemas.PARTITION
PERIODS = [7, 28]  # days
#: Up to 2**14 customers are counted exactly; beyond, the standard error is 0.8 %.
CUSTOMER_SKETCH_SIZE = 14
#: Ranks are off by about 0.1 % of the rows; up to this many rows are kept exactly.
VALUE_SKETCH_SIZE = 4000


def summarise_days(spark: SparkSession, lake: Lake, dates: list[str]) -> None:
    """Store one summary for each silver date of ``dates``, in place of an earlier one."""
    silver = lake.read_silver(spark).where(F.col(DATE).isin(dates))
    summaries = silver.groupBy(DATE).agg(
        F.count("valor_total").alias("n"),
        F.theta_sketch_agg("cliente_id", CUSTOMER_SKETCH_SIZE).alias("clientes"),
        F.kll_sketch_agg_double("valor_total", VALUE_SKETCH_SIZE).alias("valores"),
    )
    replace_dates(summaries, lake.summaries_path, DATE, "parquet", dates)


def period_estimates(summaries: DataFrame, ends: DataFrame, periods: list[int]) -> DataFrame:
    """Per end date and length in days: valued rows, distinct customers, median and 90th percentile.

    A period without sales has 0 rows, 0 customers and null percentiles.
    """
    periods = ends.select(DATE, F.explode(F.array(*map(F.lit, periods)).cast("array<bigint>")).alias("dias"))
    days = F.sequence(F.lit(0), F.col("dias").cast("int") - 1)
    wanted = periods.select("*", F.explode(days).alias("back")).withColumn("day", F.date_sub(F.to_date(DATE), F.col("back")).cast("string"))
    of_days = summaries.withColumnRenamed(DATE, "day")
    merged = wanted.join(of_days, "day", "left").groupBy(DATE, "dias").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.theta_union_agg("clientes", CUSTOMER_SKETCH_SIZE).alias("clientes"),
        F.kll_merge_agg_double("valores", VALUE_SKETCH_SIZE).alias("valores"),
    )
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("valores", F.lit(q)))
    return merged.select(
        DATE,
        "dias",
        "n",
        F.theta_sketch_estimate("clientes").cast("double").alias("clientes"),
        quantile(0.5).alias("p50"),
        quantile(0.9).alias("p90"),
    )


def trailing_sales_estimates(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customers and typical order values of the 7 and 28 days up to each order date."""
    lake = open_lake(spark, lake_root)
    run = SilverJob(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake).run_all()
    summarise_days(spark, lake, run.dates)
    ends = spark.createDataFrame([(d,) for d in run.dates], f"{DATE} string")
    return period_estimates(lake.read_summaries(spark), ends, PERIODS)
