"""Reference SQL (DuckDB) for the history metrics in :mod:`ordlake.plans.history`."""

from __future__ import annotations

from ordlake.plans.judged_orders_sql import (
    ALL_BATCHES,
    EXACT_SALES,
    READABLE_DATE,
    gold_select,
    money,
    with_judged,
)

SALES_PER_LANDING_DATE_AND_STATE = with_judged(
    ALL_BATCHES,
    f"""
SELECT ingest_date, estado, {money(EXACT_SALES)} AS valor_total_vendas,
       count(pedido_id) AS qtd_pedidos, CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS qtd_itens_vendidos
FROM silver WHERE estado IS NOT NULL GROUP BY ingest_date, estado
""",
)

SALES_PER_ORDER_MONTH = with_judged(
    ALL_BATCHES,
    f"""
SELECT mes, {money(EXACT_SALES)} AS valor_total_vendas,
       count(pedido_id) AS qtd_pedidos, CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS qtd_itens_vendidos
FROM (SELECT *, CASE WHEN {READABLE_DATE} THEN substr(data_pedido, 1, 7) END AS mes FROM silver)
GROUP BY mes
""",
)

SALES_PER_CUSTOMER = with_judged(
    ALL_BATCHES,
    f"""
SELECT cliente_id, count(pedido_id) AS pedidos, count(DISTINCT pedido_id) AS pedidos_distintos,
       CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS itens,
       {money(EXACT_SALES)} AS valor_total_vendas,
       min(CASE WHEN {READABLE_DATE} THEN data_pedido END) AS primeira_data,
       max(CASE WHEN {READABLE_DATE} THEN data_pedido END) AS ultima_data
FROM silver GROUP BY cliente_id
""",
)

SALES_PER_PRODUCT_AND_CATEGORY = with_judged(
    ALL_BATCHES,
    f"""
SELECT produto_id, categoria, count(pedido_id) AS pedidos,
       CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS itens, {money(EXACT_SALES)} AS valor_total_vendas
FROM silver GROUP BY produto_id, categoria
""",
)

TOP_10_CUSTOMERS_BY_SALES = with_judged(
    ALL_BATCHES,
    f"""
SELECT posicao, cliente_id, {money("total")} AS valor_total_vendas, pedidos FROM (
  SELECT cliente_id, total, pedidos,
         CAST(row_number() OVER (ORDER BY total DESC, cliente_id ASC) AS BIGINT) AS posicao
  FROM (SELECT cliente_id, {EXACT_SALES} AS total, count(pedido_id) AS pedidos
        FROM silver WHERE cliente_id IS NOT NULL GROUP BY cliente_id))
WHERE posicao <= 10
""",
)

TOP_20_PRODUCTS_BY_SALES = with_judged(
    ALL_BATCHES,
    f"""
SELECT posicao, produto_id, {money("total")} AS valor_total_vendas, itens FROM (
  SELECT produto_id, total, itens,
         CAST(row_number() OVER (ORDER BY total DESC, produto_id ASC) AS BIGINT) AS posicao
  FROM (SELECT produto_id, {EXACT_SALES} AS total, CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS itens
        FROM silver WHERE produto_id IS NOT NULL GROUP BY produto_id))
WHERE posicao <= 20
""",
)

CATEGORY_SHARE_OF_STATE_SALES = with_judged(
    ALL_BATCHES,
    f"""
SELECT estado, categoria, {money("total")} AS valor_total_vendas,
       CASE WHEN CAST(state_total AS DOUBLE) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(state_total AS DOUBLE) END AS participacao
FROM (SELECT estado, categoria, total, sum(total) OVER (PARTITION BY estado) AS state_total
      FROM (SELECT estado, categoria, {EXACT_SALES} AS total FROM silver
            WHERE estado IS NOT NULL AND categoria IS NOT NULL GROUP BY estado, categoria))
""",
)

QUARANTINE_OF_EVERY_BATCH = with_judged(ALL_BATCHES, "SELECT * FROM quarantine")

REJECTIONS_PER_DATE_AND_REASON = with_judged(
    ALL_BATCHES,
    """
SELECT data AS ingest_date, motivo, count(*) AS linhas
FROM (SELECT data, unnest(motivos_rejeicao) AS motivo FROM quarantine)
GROUP BY data, motivo
""",
)

REASON_LIST_FREQUENCIES = with_judged(
    ALL_BATCHES,
    """
SELECT array_to_string(motivos_rejeicao, ' + ') AS motivos,
       CAST(len(motivos_rejeicao) AS BIGINT) AS n_motivos, count(*) AS linhas
FROM quarantine GROUP BY ALL
""",
)

SILVER_AGAINST_GOLD_PER_DATE = with_judged(
    ALL_BATCHES,
    f"""
SELECT * FROM (
WITH dates AS (SELECT DISTINCT ingest_date FROM pedidos),
g AS ({gold_select("silver", with_date=True)}),
s AS (SELECT ingest_date,
             count_if(estado IS NOT NULL AND categoria IS NOT NULL AND pedido_id IS NOT NULL) AS ps,
             sum(CASE WHEN estado IS NOT NULL AND categoria IS NOT NULL THEN quantidade END) AS qs
      FROM silver GROUP BY ingest_date),
gs AS (SELECT ingest_date, sum(qtd_pedidos) AS pg, sum(qtd_itens_vendidos) AS qg FROM g GROUP BY ingest_date)
SELECT d.ingest_date,
       CAST(coalesce(ps, 0) AS BIGINT) AS pedidos_silver, CAST(coalesce(pg, 0) AS BIGINT) AS pedidos_gold,
       CAST(coalesce(qs, 0) AS BIGINT) AS itens_silver, CAST(coalesce(qg, 0) AS BIGINT) AS itens_gold,
       coalesce(ps, 0) = coalesce(pg, 0) AND coalesce(qs, 0) = coalesce(qg, 0) AS bate
FROM dates d LEFT JOIN s USING (ingest_date) LEFT JOIN gs USING (ingest_date))
""",
)

GOLD_OVER_ALL_SILVER = with_judged(ALL_BATCHES, gold_select("silver", with_date=False))
