"""Lake storage behaviour: partition choice, empty days, CSV text, reruns, catalog, audits."""

import datetime
import json
import os
import warnings

import pytest

from ordlake import schemas
from ordlake.plans.catalog import register_lake, run_sql
from ordlake.plans.silver import SilverJob
from ordlake.sources.lake import Lake, read_json_partitioned
from ordlake.sources.tables import OrderSources
from tests.edge_data import CUSTOMERS, ORDERS, PRODUCTS

ARRIVED = datetime.datetime(2026, 1, 1, 8, 0, 0)


def shop(spark, orders_by_day, customer_days, product_days):
    pedidos = spark.createDataFrame(
        [(*o, day, day, ARRIVED) for day, rows in orders_by_day.items() for o in rows],
        schemas.with_partition(schemas.PEDIDOS_CORE).add("recebido_em", "timestamp"),
    ).select(*schemas.PEDIDOS.fieldNames(), schemas.PARTITION)
    clientes = spark.createDataFrame(
        [(*c, d) for d in customer_days for c in CUSTOMERS], schemas.with_partition(schemas.CLIENTES)
    )
    produtos = spark.createDataFrame(
        [(*p, d) for d in product_days for p in PRODUCTS], schemas.with_partition(schemas.PRODUTOS)
    )
    return OrderSources(pedidos, clientes, produtos)


def test_each_table_uses_its_own_newest_snapshot(spark, scratch):
    src = shop(spark, {"2026-01-01": ORDERS[:3], "2026-01-02": ORDERS}, ["2026-01-01"], ["2026-01-03"])
    lake = Lake(scratch)
    run = SilverJob(spark, src, lake).run_newest()
    assert run.dates == ["2026-01-02"]
    assert lake.silver_dates(spark) == ["2026-01-02"]
    assert run.reports["2026-01-02"].linhas_silver == 8


def test_text_in_numeric_column_fails_the_read(spark, scratch):
    leaf = f"{scratch}/raw/clientes/ingest_date=2026-01-01"
    os.makedirs(leaf)
    with open(f"{leaf}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("cliente_id,nome,cidade,estado\n1,Ana,Recife,PE\ndois,Bia,Natal,RN\n")
    with pytest.raises(Exception):
        Lake(scratch).read_raw(spark, "clientes").collect()


def test_reordered_header_binds_by_name(spark, scratch):
    leaf = f"{scratch}/raw/clientes/ingest_date=2026-01-02"
    os.makedirs(leaf)
    with open(f"{leaf}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write('estado,nome,cliente_id,cidade\nPE,"Silva, José",7,Recife\n')
    rows = Lake(scratch).read_raw(spark, "clientes").collect()
    assert [tuple(r) for r in rows] == [(7, "Silva, José", "Recife", "PE", "2026-01-02")]


def land_customers(scratch, text, day="2026-01-03", name="part-0.csv"):
    leaf = f"{scratch}/raw/clientes/ingest_date={day}"
    os.makedirs(leaf, exist_ok=True)
    with open(f"{leaf}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_headers_of_other_writers(spark, scratch):
    land_customers(scratch, "\n\nCliente_ID,NOME,cidade,Estado\n1,Ana,Recife,PE\n", "2026-01-03")
    land_customers(scratch, '\ufeff"cliente_id","nome","cidade","estado"\r\n"2","Bia","Natal","RN"\r\n', "2026-01-04")
    land_customers(scratch, "", "2026-01-05")
    rows = Lake(scratch).read_raw(spark, "clientes").orderBy("cliente_id").collect()
    assert [tuple(r)[:4] for r in rows] == [(1, "Ana", "Recife", "PE"), (2, "Bia", "Natal", "RN")]


def test_missing_or_differing_columns_fail_the_read(spark, scratch):
    land_customers(f"{scratch}/a", "cliente_id,nome,estado\n1,Ana,PE\n")
    with pytest.raises(ValueError, match="cidade"):
        Lake(f"{scratch}/a").read_raw(spark, "clientes")
    land_customers(f"{scratch}/b", "cliente_id,nome,cidade,estado\n1,Ana,Recife,PE\n")
    land_customers(f"{scratch}/b", "nome,cliente_id,cidade,estado\nBia,2,Natal,RN\n", name="part-1.csv")
    with pytest.raises(Exception):
        Lake(f"{scratch}/b").read_raw(spark, "clientes").collect()


def test_sql_errors_follow_the_flag(spark):
    bad = "SELECT CAST(concat('x', id) AS INT) AS n FROM range(3)"
    with pytest.raises(Exception):
        run_sql(spark, bad)
    with pytest.warns(UserWarning, match="query failed"):
        assert run_sql(spark, bad, warn_on_error=True) is None
    with pytest.warns(UserWarning, match="query failed"):
        assert run_sql(spark, "SELECT 1", database="no_such_database", warn_on_error=True) is None
    assert run_sql(spark, "SELECT 1 AS n", database="default").collect()[0]["n"] == 1


def test_indented_json_array_reads_one_row_per_record(spark, scratch):
    leaf = f"{scratch}/q/data=2026-01-01"
    os.makedirs(leaf)
    records = [
        {"pedido_id": 1, "cliente_id": None, "produto_id": 2, "quantidade": -1, "data_pedido": "2026-01-01",
         "motivos_rejeicao": ["quantidade <= 0", "cliente_id inexistente"]},
        {"pedido_id": 2, "cliente_id": 5, "produto_id": 9, "quantidade": 1, "data_pedido": "",
         "motivos_rejeicao": ["produto_id inexistente"]},
    ]
    with open(f"{leaf}/rejeitados.json", "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False, indent=4)
    df = read_json_partitioned(spark, f"{scratch}/q", schemas.QUARENTENA, "data", multiline=True)
    rows = df.orderBy("pedido_id").collect()
    assert len(rows) == 2
    assert rows[0]["motivos_rejeicao"] == ["quantidade <= 0", "cliente_id inexistente"]
    assert rows[1]["data"] == "2026-01-01"


def test_rerun_without_rejects_clears_that_days_quarantine(spark, scratch):
    lake = Lake(scratch)
    first = shop(spark, {"2026-01-01": ORDERS, "2026-01-02": ORDERS}, ["2026-01-01"], ["2026-01-01"])
    SilverJob(spark, first, lake).run_all()
    assert lake.quarantine_dates(spark) == ["2026-01-01", "2026-01-02"]
    before = lake.read_quarantine(spark, "2026-01-01").count()
    clean = [o for o in ORDERS if o[0] in (1, 7, 9)]
    second = shop(spark, {"2026-01-01": ORDERS, "2026-01-02": clean}, ["2026-01-01"], ["2026-01-01"])
    SilverJob(spark, second, lake).run_for_date("2026-01-02")
    assert lake.read_quarantine(spark, "2026-01-02").count() == 0
    assert lake.read_quarantine(spark, "2026-01-01").count() == before
    assert lake.read_silver(spark, "2026-01-02").count() == 4


def test_rerun_date_is_validated_before_writing(spark, scratch):
    lake = Lake(scratch)
    src = shop(spark, {"2026-01-01": ORDERS}, ["2026-01-01"], ["2026-01-01"])
    with pytest.raises(ValueError):
        SilverJob(spark, src, lake).run_for_date("01/01/2026")
    with pytest.raises(FileNotFoundError):
        SilverJob(spark, src, lake).run_for_date("2026-01-05")
    assert not os.path.exists(f"{scratch}/processed")


def test_bad_number_fails_in_sql_as_in_the_reader(spark, scratch):
    lake = Lake(scratch)
    land_customers(scratch, "cliente_id,nome,cidade,estado\nabc,Ana,Recife,PE\n")
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # the other layers don't exist
        register_lake(spark, lake, "lake_bad_number")
    with pytest.raises(Exception, match="(?i)malformed"):
        run_sql(spark, "SELECT cliente_id FROM raw_clientes", "lake_bad_number").collect()
