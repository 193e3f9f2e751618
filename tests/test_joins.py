"""The salted path of keyed joins gives the same rows as a plain join."""

import pytest

from ordlake import schemas
from ordlake.operators.joins import broadcast_threshold, hot_keys, keyed_join
from ordlake.plans.silver import ORDER_COLUMNS, judge_orders, silver_rows
from ordlake.sources.tables import OrderSources
from tests.conftest import rows_of, tables_dir


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")  # keys of more than a 400th of the rows are hot
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_hot_keys_finds_the_guest_customer(spark):
    orders = OrderSources.from_parquet_dir(spark, tables_dir("odd")).pedidos
    assert hot_keys(orders, "cliente_id", 100)[0] == 1


def test_broadcast_threshold_has_units(spark, no_broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100MB")
    assert broadcast_threshold(spark.range(1)) == 100 * 1024 * 1024


def test_salted_join_equals_plain_join(spark, no_broadcast):
    src = OrderSources.from_parquet_dir(spark, tables_dir("odd"))
    customers, products = src.newest_dimensions()
    orders = src.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    salted = keyed_join(orders, customers, "cliente_id", "cliente_id", "left")
    assert "__salt" not in salted.columns
    plain = orders.join(customers, orders["cliente_id"].eqNullSafe(customers["cliente_id"]), "left")
    assert rows_of(salted) == rows_of(plain)


def test_silver_and_verdicts_unchanged_when_salted(spark, no_broadcast):
    src = OrderSources.from_parquet_dir(spark, tables_dir("odd"))
    customers, products = src.newest_dimensions()
    orders = src.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    salted_silver = rows_of(silver_rows(orders, customers, products))
    salted_flags = rows_of(judge_orders(orders, customers, products))
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # no key holds more than all rows
    assert salted_silver == rows_of(silver_rows(orders, customers, products))
    assert salted_flags == rows_of(judge_orders(orders, customers, products))
