"""Orders without a customer or product key meet every customer or product without one."""

import pytest
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.operators.enrich import COPIES, counted_silver_rows, silver_rows
from ordlake.operators.joins import estimated_bytes
from ordlake.operators.metrics import EXACT, grouped_sales
from tests.conftest import rows_of

DATE = schemas.PARTITION


@pytest.fixture
def tables(spark):
    """Made-up orders, customers and products, many of them without a key."""
    orders = [(i, [None, 1, 2, 9][i % 4], [None, 5, 6][i % 3], i % 5, "2026-01-01", f"2026-01-0{1 + i % 2}") for i in range(60)]
    customers = [(None, f"c{i}", None, ["SP", "RJ", None][i % 3]) for i in range(7)] + [(1, "a", "x", "SP"), (1, "a", "x", "SP"), (2, None, None, None)]
    products = [(None, "p", "A", 1.5), (None, "q", "B", None), (5, "r", "A", 2.0), (6, None, None, None), (6, "s", "B", 0.1)]
    return (
        spark.createDataFrame(orders, schemas.with_partition(schemas.PEDIDOS_CORE)),
        spark.createDataFrame(customers, schemas.CLIENTES),
        spark.createDataFrame(products, schemas.PRODUTOS),
    )


def joined_plainly(orders, customers, products):
    c = customers.select(F.col("cliente_id").alias("c"), F.col("nome").alias("nome_cliente"), "cidade", "estado")
    p = products.select(F.col("produto_id").alias("p"), F.col("nome").alias("nome_produto"), "categoria", "preco")
    valid = orders.where("quantidade > 0 or quantidade is null")
    found = valid.join(c, F.expr("cliente_id <=> c")).join(p, F.expr("produto_id <=> p"))
    return found.withColumn("valor_total", F.col("quantidade") * F.col("preco"))


@pytest.mark.parametrize("together", [None, DATE])
def test_equals_plain_join(tables, together):
    got = silver_rows(*tables, together=together)
    assert rows_of(got) == rows_of(joined_plainly(*tables), got.columns) != []


def test_keyless_orders_drop_out_without_keyless_customers(tables):
    orders, customers, products = tables
    known = customers.where("cliente_id is not null")
    assert silver_rows(orders, known, products).where("cliente_id is null").count() == 0


def test_rows_are_laid_out_before_they_multiply(tables):
    plan = silver_rows(*tables, together=DATE)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("RebalancePartitions")
    assert "= __has_no___ck" in above and "= __has_no___ck" not in below


def test_only_order_columns_are_laid_out(spark, tables):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    size = max(estimated_bytes(t) for t in tables[1:])
    spark.conf.set(threshold, str(size // 2))  # small dimensions that Spark itself would not broadcast
    try:
        plan = silver_rows(*tables, together=DATE)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    above, below = plan.split("RebalancePartitions")
    assert "nome_cliente" in above and "nome_produto" in above and "Join" not in below


def test_metrics_count_equal_rows_without_making_them(tables):
    orders, customers, products = tables
    many = customers.unionByName(customers.where("cliente_id is null").crossJoin(orders.select(F.lit(1).alias("x"))).drop("x"))
    counted = counted_silver_rows(orders, many, products)
    assert counted.count() == counted_silver_rows(orders, customers, products).count()
    columns = [EXACT, "qtd_pedidos", "qtd_itens_vendidos"]
    for keys in ([DATE, "estado"], ["cliente_id"], ["produto_id", "categoria"]):
        want = grouped_sales(silver_rows(orders, many, products), keys)
        assert rows_of(grouped_sales(counted, keys, copies=COPIES), keys + columns) == rows_of(want, keys + columns)
