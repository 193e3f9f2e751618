"""Null, duplicate-key and rounding semantics on a hand-written shop."""

from pyspark.sql import functions as F

from ordlake.operators import quality
from ordlake.operators.metrics import gold_order, gold_metrics
from ordlake.plans.flagship import valid_sales_by_state_category_of
from ordlake.plans.silver import ORDER_COLUMNS, judge_orders, silver_history
from tests.edge_data import edge_sources


def test_split_and_reasons(spark):
    src = edge_sources(spark)
    customers, products = src.newest_dimensions()
    tagged = judge_orders(src.pedidos.select(*ORDER_COLUMNS, "ingest_date"), customers, products)
    reasons = {r["pedido_id"]: r["motivos_rejeicao"] for r in quality.rejected_rows(tagged).collect()}
    assert reasons == {
        2: ["quantidade <= 0"],
        3: ["cliente_id inexistente"],
        4: ["produto_id inexistente"],
        5: ["quantidade <= 0", "cliente_id inexistente", "produto_id inexistente"],
        6: ["cliente_id inexistente"],
    }
    assert quality.valid_rows(tagged).count() == 7


def test_silver_multiplies_duplicate_keys_and_keeps_nulls(spark):
    silver = silver_history(edge_sources(spark))
    assert silver.count() == 8
    by_id = {}
    for r in silver.collect():
        by_id.setdefault(r["pedido_id"], []).append(r)
    assert len(by_id[9]) == 2
    assert by_id[7][0]["valor_total"] is None
    assert by_id[11][0]["valor_total"] is None
    assert by_id[10][0]["nome_cliente"] == "Silva, José"
    total = silver.agg(F.sum("valor_total")).first()[0]
    assert abs(total - 600.125) < 1e-9


def test_gold_rows_and_order(spark):
    gold = valid_sales_by_state_category_of(edge_sources(spark))
    rows = [tuple(r)[:6] for r in gold.collect()]
    assert rows == [
        ("PE", "Moveis", 300.0, 2, 3, 150.0),
        ("SP", "Moveis", 200.0, 2, 2, 100.0),
        ("SP", "Livros", 0.12, 1, 1, 0.12),
        ("SP", "Cozinha", 0.0, 1, 3, 0.0),
    ]


def test_zero_orders_gives_null_ticket(spark):
    silver = silver_history(edge_sources(spark)).where(F.col("pedido_id").isNull())
    row = gold_metrics(silver).orderBy(*gold_order()).first()
    assert row["qtd_pedidos"] == 0 and row["ticket_medio"] is None and row["valor_total_vendas"] == 100.0
