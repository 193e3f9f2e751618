"""Current orders don't depend on how their versions arrive."""

import random

from ordlake.sources.tables import read_parquet_table
from ordlake.streaming.current import ORDER_COLUMNS, CurrentOrders, newest_versions
from tests.conftest import rows_of, tables_dir


def test_any_order_batch_size_and_replay_give_the_same_orders(spark, scratch):
    orders = read_parquet_table(spark, tables_dir("odd"), "pedidos").select(*ORDER_COLUMNS)
    rows = orders.collect()
    random.Random(5).shuffle(rows)
    current = CurrentOrders(spark, f"{scratch}/current", fan_in=2)
    assert current.orders().count() == 0
    step = -(-len(rows) // 7)
    for batch in range(7):
        part = spark.createDataFrame(rows[batch * step : (batch + 1) * step], orders.schema)
        current(part, batch)
        if batch in (3, 6):  # a restart repeats the last batch
            CurrentOrders(spark, f"{scratch}/current", fan_in=2)(part, batch)
    assert len(current.parts()) == 3  # four, two and one batches
    assert rows_of(current.orders()) == rows_of(newest_versions(orders))


def test_stopped_merge_is_read_from_its_parts(spark, scratch, monkeypatch):
    current = CurrentOrders(spark, f"{scratch}/current", fan_in=2)
    orders = read_parquet_table(spark, tables_dir("odd"), "pedidos").select(*ORDER_COLUMNS)
    for batch in range(2):
        current(orders.where(f"pedido_id % 2 = {batch}"), batch)
    complete = current.complete
    monkeypatch.setattr(current, "complete", lambda first, batches: batches == 1 and complete(first, 1))
    assert len(current.parts()) == 2
    assert rows_of(current.orders()) == rows_of(newest_versions(orders))
