"""Sales metrics over the silver fact.

Every money total is an exact decimal sum of ``quantidade * preco``, turned
into the nearest double and rounded to cents with :func:`round_money`.
Aggregations are plain ``groupBy().agg()``, which Spark runs as a partial
(map-side) aggregate, a hash exchange of the partial rows and a final
aggregate, so a hot group (the guest-checkout customer, a popular product)
is pre-aggregated in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ordlake.functions.money import exact_line_value, exact_sum, round_money, to_double

EXACT = "__valor_exato"


def exact_sales(copies: str | None = None) -> Column:
    """Exact decimal sum of non-null line values, 0 when none (aggregate).

    Here and below, ``copies`` names a column that tells how many silver rows a row stands for.
    """
    value = exact_line_value("quantidade", "preco")
    return exact_sum(value * F.col(copies).cast("decimal(20,0)") if copies else value).alias(EXACT)


def orders_count(copies: str | None = None) -> Column:
    """Rows with a non-null ``pedido_id``; repeats count, not distinct."""
    if copies is None:
        return F.count("pedido_id")
    return F.coalesce(F.sum(F.when(F.col("pedido_id").isNotNull(), F.col(copies))), F.lit(0)).cast("bigint")


def units_sum(copies: str | None = None) -> Column:
    """Sum of non-null quantities, 0 when none."""
    units = F.col("quantidade") * F.col(copies) if copies else F.col("quantidade")
    return F.coalesce(F.sum(units), F.lit(0)).cast("bigint")


def gold_metrics(silver: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Sales per (estado, categoria) as gold columns, optionally per extra keys too.

    Rows with a null state or category are left out; groups compare text
    exactly. ``ticket_medio`` divides the unrounded total by the order count
    and is null when the count is 0.
    """
    keys = list(extra_keys or [])
    grouped = (
        silver.where(F.col("estado").isNotNull() & F.col("categoria").isNotNull())
        .groupBy(*keys, F.col("estado").alias("uf"), "categoria")
        .agg(
            exact_sales(),
            orders_count().alias("qtd_pedidos"),
            units_sum().alias("qtd_itens_vendidos"),
        )
    )
    total = to_double(F.col(EXACT))
    return grouped.select(
        "uf",
        "categoria",
        round_money(total).alias("valor_total_vendas"),
        F.col("qtd_pedidos"),
        F.col("qtd_itens_vendidos"),
        round_money(F.try_divide(total, F.col("qtd_pedidos").cast("double"))).alias("ticket_medio"),
        *keys,
    )


def gold_order() -> list[Column]:
    """Gold row order: state ascending, sales descending, category ascending."""
    return [F.col("uf").asc(), F.col("valor_total_vendas").desc(), F.col("categoria").asc()]


def grouped_sales(
    silver: DataFrame, keys: list[str | Column], units: bool = True, orders: bool = True, copies: str | None = None
) -> DataFrame:
    """Rounded sales total per group, with order count and units when asked."""
    aggs = [exact_sales(copies)]
    if orders:
        aggs.append(orders_count(copies).alias("qtd_pedidos"))
    if units:
        aggs.append(units_sum(copies).alias("qtd_itens_vendidos"))
    out = silver.groupBy(*keys).agg(*aggs)
    return out.withColumn("valor_total_vendas", round_money(to_double(F.col(EXACT))))


def top_by_sales(
    silver: DataFrame,
    key: str,
    n: int,
    extra: dict[str, Column],
    copies: str | None = None,
) -> DataFrame:
    """The ``n`` keys with the largest exact sales total; ties go to the smaller key.

    Totals are aggregated per key first (partial aggregation absorbs hot
    keys); the ranking then runs over one row per key. ``orderBy().limit()``
    plans as a top-k that keeps only ``n`` rows per task before the final
    merge, so no task ever holds all keys.
    """
    per_key = (
        silver.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(exact_sales(copies), *[expr.alias(name) for name, expr in extra.items()])
    )
    top = per_key.orderBy(F.col(EXACT).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(EXACT).desc(), F.col(key).asc())
    return top.select(
        F.row_number().over(w).cast("bigint").alias("posicao"),
        key,
        round_money(to_double(F.col(EXACT))).alias("valor_total_vendas"),
        *extra.keys(),
    )
