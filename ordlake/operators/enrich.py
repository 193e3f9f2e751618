"""Star enrichment of order rows with their customer and product attributes.

Keys match null-safely and duplicated dimension keys multiply rows, exactly
like a relational equi join; nothing is deduplicated. Clashing dimension
columns are renamed (``nome`` becomes ``nome_cliente`` / ``nome_produto``) and
the output column order is fixed with a final ``select``. The order rules are
judged in the same joins (:func:`judge_and_enrich`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake import schemas
from ordlake.functions.money import line_value
from ordlake.operators import quality
from ordlake.operators.joins import fits_tasks, keyed_join

SILVER_COLUMNS = schemas.SILVER.fieldNames()


def customer_side(customers: DataFrame, *also: str) -> DataFrame:
    return customers.select(
        F.col("cliente_id").alias("__ck"),
        F.col("nome").alias("nome_cliente"),
        "cidade",
        "estado",
        *also,
    )


def product_side(products: DataFrame, *also: str) -> DataFrame:
    return products.select(
        F.col("produto_id").alias("__pk"),
        F.col("nome").alias("nome_produto"),
        "categoria",
        "preco",
        *also,
    )


def keyless_apart(side: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``side`` with one blank row for all its rows without a key, and those rows by themselves.

    The second frame has ``__<column>`` for each attribute and ``__has_no_<key>``. A blank row
    in it lets rows with a key pass a join on that flag.
    """
    attributes = [c for c in side.columns if c != key]
    blank = side.sparkSession.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in side.schema])

    def flagged(rows: DataFrame, has_none: bool) -> DataFrame:
        return rows.select(F.lit(has_none).alias(f"__has_no_{key}"), *[F.col(c).alias(f"__{c}") for c in attributes])

    known, keyless = side.where(F.col(key).isNotNull()), side.where(F.col(key).isNull())
    return known.unionByName(blank), flagged(keyless, True).unionByName(flagged(blank, False))


def silver_rows(
    orders: DataFrame, customers: DataFrame, products: DataFrame, key_source: DataFrame | None = None, together: str | None = None
) -> DataFrame:
    """Silver rows of ``orders``: valid rows joined to every matching customer and product row.

    A quantity filter and two inner joins decide what is valid, so rejected rows are
    never enriched. Columns that the silver fact doesn't have ride along.
    ``key_source`` is a static frame with the keys of a streaming fact.

    Every order without a key meets every customer (or product) without one, so these rows
    grow with the product of both. They are made last, where they are used, and never
    shuffled. ``together`` lays the rows out by that column before, for a partitioned write.
    Names and other attributes of a small dimension are added after that too, so that only
    the orders' own columns cross the network.
    """
    extra = [c for c in orders.columns if c not in SILVER_COLUMNS]
    valid = orders.where(F.coalesce(F.col("quantidade") > 0, F.lit(True)))
    source = valid if key_source is None else key_source
    joined, sides = valid, [("cliente_id", "__ck", customer_side(customers)), ("produto_id", "__pk", product_side(products))]
    small, later = [], []
    for key, dim_key, side in sides:
        known, keyless = keyless_apart(side, dim_key)
        if together and fits_tasks(known):
            small.append((key, dim_key, known))
        else:
            joined = keyed_join(joined, known, key, dim_key, "inner", key_source=source)
        later.append((key, dim_key, keyless))
    if together:
        joined = joined.hint("rebalance", F.col(together))
    for key, dim_key, known in small:
        joined = joined.join(F.broadcast(known), F.col(key).eqNullSafe(F.col(dim_key)))
    for key, dim_key, keyless in later:
        attributes = keyless.columns[1:]
        joined = joined.join(F.broadcast(keyless), F.col(key).isNull() == F.col(f"__has_no_{dim_key}"))
        joined = joined.withColumns({c[2:]: F.coalesce(c, c[2:]) for c in attributes})
    return joined.withColumn("valor_total", line_value("quantidade", "preco")).select(*SILVER_COLUMNS, *extra)


COPIES = "__copies"


def counted_silver_rows(
    orders: DataFrame, customers: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """What sales metrics need of :func:`silver_rows`: no names or cities, and equal rows once.

    ``__copies`` tells how many silver rows a row stands for. An order without a customer key
    gives one row per state here, not one per customer without a key.
    """
    count = F.count(F.lit(1))
    c = customers.groupBy(F.col("cliente_id").alias("__ck"), "estado").agg(count.alias("__c"))
    p = products.groupBy(F.col("produto_id").alias("__pk"), "categoria", "preco").agg(count.alias("__p"))
    valid = orders.where(F.coalesce(F.col("quantidade") > 0, F.lit(True)))
    source = valid if key_source is None else key_source
    joined = keyed_join(valid, c, "cliente_id", "__ck", "inner", key_source=source)
    joined = keyed_join(joined, p, "produto_id", "__pk", "inner", key_source=source)
    return joined.select(*orders.columns, "estado", "categoria", "preco", (F.col("__c") * F.col("__p")).alias(COPIES))


FIRST = "__first"


def _ranked(dim: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Dimension rows with ``__rank`` 1..n among the rows sharing a key (nulls share one)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return dim.withColumn("__rank", F.row_number().over(w))


def judge_and_enrich(
    orders: DataFrame, customers: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Judge orders by the three order rules and enrich them, with one join per dimension.

    Each order row is left-joined to *all* customer rows with its key, then
    to all product rows with its key. An unmatched side marks the foreign-key
    failure; matched sides carry the attributes. Valid rows therefore come
    out already multiplied into their silver rows, while ``__first`` marks
    exactly one representative output row per input order row (the one that
    met the first-ranked row of each duplicated key), so rejected rows and
    row counts are taken without duplicates. Compared with checking keys and
    enriching in separate joins, the fact crosses the network half as often
    when the dimensions are too large to broadcast.
    """
    c = _ranked(customer_side(customers), "__ck", ["nome_cliente", "cidade", "estado"]).withColumnRenamed(
        "__rank", "__c_rank"
    )
    p = _ranked(product_side(products), "__pk", ["nome_produto", "categoria", "preco"]).withColumnRenamed(
        "__rank", "__p_rank"
    )
    joined = keyed_join(orders, c, "cliente_id", "__ck", "left", key_source=key_source)
    joined = keyed_join(joined, p, "produto_id", "__pk", "left", key_source=orders if key_source is None else key_source)
    f_q = F.coalesce(F.col("quantidade") <= F.lit(0), F.lit(False))
    f_c = F.col("__c_rank").isNull()
    f_p = F.col("__p_rank").isNull()
    reasons = F.array_compact(
        F.array(
            F.when(f_q, F.lit(quality.LABEL_QUANTITY)),
            F.when(f_c, F.lit(quality.LABEL_CUSTOMER)),
            F.when(f_p, F.lit(quality.LABEL_PRODUCT)),
        )
    ).cast(T.ArrayType(T.StringType()))
    first = (F.coalesce(F.col("__c_rank"), F.lit(1)) == 1) & (F.coalesce(F.col("__p_rank"), F.lit(1)) == 1)
    extra = [col for col in orders.columns if col not in SILVER_COLUMNS]
    return joined.select(
        *[F.col(col) for col in SILVER_COLUMNS if col != "valor_total"],
        line_value("quantidade", "preco").alias("valor_total"),
        *extra,
        f_q.alias("__rule_0_failed"),
        f_c.alias("__rule_1_failed"),
        f_p.alias("__rule_2_failed"),
        reasons.alias(quality.REASONS),
        first.alias(FIRST),
    )
