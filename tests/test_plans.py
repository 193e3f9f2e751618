"""Physical plan shape: pushdown, no Python in the hot path, no nested-loop joins."""

from ordlake import schemas
from ordlake.plans.flagship import valid_sales_by_state_category
from ordlake.plans.history import customer_sales_summary
from ordlake.plans.raw_profiles import conflicting_order_ids, orphan_customer_keys
from ordlake.plans.silver import ORDER_COLUMNS, judge_orders, silver_rows
from ordlake.sources.tables import OrderSources, at_date, newest_date
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_batch_filter_reaches_the_scan(spark):
    src = OrderSources.from_parquet_dir(spark, tables_dir("sf0.001"))
    d = newest_date(src.pedidos)
    batch = at_date(src.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), d)
    text = batch._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date," in text
    assert "recebido_em" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_flagship_plan_has_no_python_and_no_nested_loops(spark):
    text = plan_of(valid_sales_by_state_category(spark, tables_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text
    assert "HashAggregate" in text


def test_judging_never_multiplies_rows(spark):
    src = OrderSources.from_parquet_dir(spark, tables_dir("odd"))
    customers, products = src.newest_dimensions()
    orders = src.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    assert judge_orders(orders, customers, products).count() == orders.count()


def test_history_metrics_aggregate_partially(spark):
    text = plan_of(customer_sales_summary(spark, tables_dir("sf0.001")))
    assert text.count("HashAggregate") >= 2


def test_only_valid_quantities_are_enriched(spark):
    src = OrderSources.from_parquet_dir(spark, tables_dir("sf0.001"))
    orders = src.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    text = plan_of(silver_rows(orders, *src.newest_dimensions()))
    assert "Window" not in text and "LeftOuter" not in text
    below_joins = text[text.rindex("Join") :]
    assert "quantidade" in below_joins and "> 0" in below_joins


def test_orphan_customers_need_no_products(spark):
    text = plan_of(orphan_customer_keys(spark, tables_dir("sf0.001")))
    assert "produtos.parquet" not in text and "clientes.parquet" in text


def test_conflicting_ids_read_the_orders_once(spark):
    assert plan_of(conflicting_order_ids(spark, tables_dir("sf0.001"))).count("FileScan") == 1
