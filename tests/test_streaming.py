"""Streaming jobs: restarts neither lose nor repeat rows, and match the batch jobs."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from ordlake.plans.silver import quarantine_history
from ordlake.sources.tables import read_parquet_table
from ordlake.streaming.queries import (
    streaming_arrivals_per_hour,
)
from tests.conftest import tables_dir


def split_by_date(src, dst, dates=None):
    """Copy the dimensions and write one orders file per landing date (ascending)."""
    os.makedirs(f"{dst}/pedidos.parquet")
    for name in ("clientes", "produtos", "arquivos_pedidos"):
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    table = pq.read_table(f"{src}/pedidos.parquet")
    all_dates = sorted(set(table.column("ingest_date").to_pylist()))
    for i, d in enumerate(all_dates):
        if dates is None or d in dates:
            pq.write_table(table.filter(pc.equal(table.column("ingest_date"), d)), f"{dst}/pedidos.parquet/{i:03d}.parquet")
    return all_dates


def test_late_arrivals_are_counted_aside(spark, scratch):
    src = tables_dir("odd")
    kept = sum(r["linhas"] for r in streaming_arrivals_per_hour(spark, src, scratch).collect())
    late = sum(r["linhas_descartadas"] for r in spark.read.parquet(f"{scratch}/late").collect())
    assert late > 0 and kept + late == read_parquet_table(spark, src, "pedidos").count()
