"""A hand-written shop with the cases generated batches never show.

Names and places are made up for the tests.
"""

from ordlake import schemas
from ordlake.sources.tables import OrderSources

DAY = "2026-01-01"

CUSTOMERS = [
    (1, "Ana", "Recife", "PE"),
    (2, "Silva, José", "Santos", "SP"),
    (3, "Bia", "Natal", None),
    (4, "Dup A", "Bauru", "SP"),
    (4, "Dup B", "Bauru", "SP"),
]

PRODUCTS = [
    (10, "Mesa", "Moveis", 100.0),
    (11, "Livro", "Livros", 0.125),
    (12, "Panela", "Cozinha", None),
]

# (pedido_id, cliente_id, produto_id, quantidade)
ORDERS = [
    (1, 1, 10, 2),
    (2, 1, 10, 0),
    (3, 99, 10, 1),
    (4, 1, 99, 1),
    (5, 99, 99, -1),
    (6, None, 10, 1),
    (7, 1, 10, None),
    (8, 3, 10, 1),
    (9, 4, 10, 1),
    (10, 2, 11, 1),
    (11, 2, 12, 3),
    (None, 1, 10, 1),
]


def edge_sources(spark, day: str = DAY) -> OrderSources:
    import datetime

    arrived = datetime.datetime(2025, 12, 31, 12, 0, 0)
    pedidos = spark.createDataFrame(
        [(*o, day, day, arrived) for o in ORDERS],
        schemas.with_partition(schemas.PEDIDOS_CORE).add("recebido_em", "timestamp"),
    ).select(*schemas.PEDIDOS.fieldNames(), schemas.PARTITION)
    clientes = spark.createDataFrame([(*c, day) for c in CUSTOMERS], schemas.with_partition(schemas.CLIENTES))
    produtos = spark.createDataFrame([(*p, day) for p in PRODUCTS], schemas.with_partition(schemas.PRODUTOS))
    return OrderSources(pedidos, clientes, produtos)
