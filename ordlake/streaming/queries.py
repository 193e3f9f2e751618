"""Streaming jobs run to completion over the shop tables (available-now trigger).

Each function streams a table from the folder holding it, runs the job until
every available file is processed, and returns what the job's sinks hold.
Restarting a job with the same checkpoint folder continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.plans.daily import open_lake
from ordlake.session import fresh_folder
from ordlake.sources.tables import newest_snapshot, read_parquet_table
from ordlake.streaming.arrivals import PartnerUploadsStream, arrivals_per_hour_by_batch
from ordlake.streaming.current import CurrentOrders


FILES_PER_BATCH = 1000


def _dimensions(spark: SparkSession, tables_dir: str):
    """Customers and products at their newest snapshots (static sides of the stream joins)."""
    return (
        newest_snapshot(read_parquet_table(spark, tables_dir, "clientes"), schemas.CLIENTES.fieldNames()),
        newest_snapshot(read_parquet_table(spark, tables_dir, "produtos"), schemas.PRODUTOS.fieldNames()),
    )


def streaming_arrivals_per_hour(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Orders per arrival hour with a 48-hour lateness limit, one micro-batch per landing date.

    Rows dropped as too late are counted per landing date under ``root/late``.
    """
    root = root or fresh_folder(spark, "arrivals")
    hourly, dropped = arrivals_per_hour_by_batch(read_parquet_table(spark, tables_dir, "pedidos"))
    dropped.write.mode("overwrite").parquet(f"{root}/late")
    return hourly


__all__ = [
    "streaming_arrivals_per_hour",
]
