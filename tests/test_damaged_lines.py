"""Raw files whose damaged lines are set aside; all lines are made up for the test."""

import os

import pytest

from ordlake.sources.damaged import set_damaged_lines_aside
from ordlake.sources.lake import Lake

FILES = {
    "2026-08-03": (
        "pedido_id,cliente_id,produto_id,quantidade,data_pedido,recebido_em\n"
        "1,10,20,2,2026-08-02,2026-08-03T08:00:00.000000Z\n"
        "2,10,20,dois,2026-08-02,2026-08-03T08:00:00.000000Z\n"
        '3,10,20,2,"um, ""dois""\ntres",2026-08-03T08:00:00.000000Z\n'
        "4,,,,,\n"
    ),
    "2026-08-04": (
        "recebido_em,data_pedido,quantidade,produto_id,cliente_id,pedido_id\n"
        "2026-08-04T08:00:00.000000Z,2026-08-04,1,20,10\n"
        '2026-08-04T08:00:00.000000Z,"2026-08-04",1,20,10,6,x\n'
        "ontem,2026-08-04,1,20,10,7\n"
        "2026-08-04T08:00:00.000000Z,2026-08-04,1,20,10,8\n"
    ),
}


@pytest.fixture
def lake(scratch):
    lake = Lake(scratch)
    for date, text in FILES.items():
        os.makedirs(folder := f"{lake.raw_path('pedidos')}/ingest_date={date}")
        with open(f"{folder}/part.csv", "w") as file:
            file.write(text)
    return lake


def test_good_lines_go_on_and_bad_ones_keep_text_file_and_reason(spark, lake):
    lines = set_damaged_lines_aside(spark, lake, "pedidos").collect()
    good = {r["pedido_id"]: r["data_pedido"] for r in lines if r["motivo"] is None}
    assert good == {1: "2026-08-02", 3: 'um, "dois"\ntres', 4: None, 8: "2026-08-04"}
    bad = {r["texto"]: r for r in lines if r["motivo"] is not None}
    assert {text: r["motivo"] for text, r in bad.items()} == {
        "2,10,20,dois,2026-08-02,2026-08-03T08:00:00.000000Z": "tipo",
        "2026-08-04T08:00:00.000000Z,2026-08-04,1,20,10": "campos",
        '2026-08-04T08:00:00.000000Z,"2026-08-04",1,20,10,6,x': "campos",
        "ontem,2026-08-04,1,20,10,7": "tipo",
    }
    for r in bad.values():
        assert r["arquivo_origem"].endswith(f"ingest_date={r['ingest_date']}/part.csv")
        assert r["pedido_id"] is None and r["cliente_id"] is None


def test_bad_lines_are_quarantined_once(spark, lake):
    for _ in range(2):
        set_damaged_lines_aside(spark, lake, "pedidos")
    stored = spark.read.json(lake.damaged_lines_path("pedidos"))
    assert sorted(r["motivo"] for r in stored.collect()) == ["campos", "campos", "tipo", "tipo"]


def test_a_table_without_files_has_no_lines(spark, scratch):
    assert set_damaged_lines_aside(spark, Lake(scratch), "pedidos").count() == 0
