"""Reference SQL (DuckDB) for the raw-table profiles in :mod:`ordlake.plans.raw_profiles`."""

from __future__ import annotations

from ordlake.plans.judged_orders_sql import ALL_BATCHES, READABLE_DATE, with_judged

ORPHAN_CUSTOMER_KEYS_OVER_ALL_DATES = with_judged(
    ALL_BATCHES,
    """
SELECT cliente_id, count(*) AS linhas, min(ingest_date) AS primeira_data, max(ingest_date) AS ultima_data
FROM judged WHERE f_c GROUP BY cliente_id
""",
)

ORPHAN_PRODUCT_KEYS_OVER_ALL_DATES = with_judged(
    ALL_BATCHES,
    """
SELECT produto_id, count(*) AS linhas, min(ingest_date) AS primeira_data, max(ingest_date) AS ultima_data
FROM judged WHERE f_p GROUP BY produto_id
""",
)

REPEATED_KEYS_IN_NEWEST_SNAPSHOTS = with_judged(
    ALL_BATCHES,
    """
SELECT 'clientes' AS tabela, cliente_id AS chave, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS versoes
FROM (SELECT cliente_id, nome, cidade, estado, count(*) AS n FROM dc GROUP BY ALL)
GROUP BY cliente_id HAVING sum(n) > 1
UNION ALL
SELECT 'produtos', produto_id, CAST(sum(n) AS BIGINT), count(*)
FROM (SELECT produto_id, nome, categoria, preco, count(*) AS n FROM dp GROUP BY ALL)
GROUP BY produto_id HAVING sum(n) > 1
""",
)

IDENTICAL_ORDER_ROWS = """
SELECT pedido_id, cliente_id, produto_id, quantidade, data_pedido, ingest_date, recebido_em,
       count(*) AS copias
FROM pedidos GROUP BY ALL HAVING count(*) > 1
"""

ORDER_IDS_WITH_SEVERAL_CONTENTS = """
WITH v AS (
  SELECT pedido_id, cliente_id, produto_id, quantidade, data_pedido, count(*) AS n
  FROM pedidos WHERE pedido_id IS NOT NULL GROUP BY ALL),
ids AS (SELECT pedido_id, count(*) AS versoes, CAST(sum(n) AS BIGINT) AS linhas
        FROM v GROUP BY pedido_id HAVING count(*) > 1),
d AS (SELECT pedido_id, list_sort(list(DISTINCT ingest_date)) AS datas
      FROM pedidos WHERE pedido_id IS NOT NULL GROUP BY pedido_id)
SELECT ids.pedido_id, versoes, linhas, datas FROM ids JOIN d USING (pedido_id)
"""

LATE_ROWS_PER_LANDING_DATE = """
SELECT ingest_date, count(*) AS linhas, CAST(count_if(delay >= 1) AS BIGINT) AS atrasadas,
       CAST(coalesce(max(CASE WHEN delay >= 1 THEN delay END), 0) AS BIGINT) AS atraso_max_dias
FROM (SELECT ingest_date,
             date_diff('day', CAST(timezone('UTC', recebido_em) AS DATE), CAST(ingest_date AS DATE)) AS delay
      FROM pedidos)
GROUP BY ingest_date
"""

STALE_ORDER_DATES_PER_LANDING_DATE = f"""
SELECT ingest_date, CAST(count_if(readable) AS BIGINT) AS legiveis,
       CAST(count_if(dias > 180) AS BIGINT) AS antigas, CAST(count_if(dias < 0) AS BIGINT) AS futuras
FROM (SELECT ingest_date, {READABLE_DATE} AS readable,
             CASE WHEN {READABLE_DATE}
                  THEN date_diff('day', TRY_CAST(data_pedido AS DATE), CAST(ingest_date AS DATE)) END AS dias
      FROM pedidos)
GROUP BY ingest_date
"""

UNREADABLE_ORDER_DATE_TEXTS = f"""
SELECT data_pedido AS valor, count(*) AS linhas FROM pedidos
WHERE data_pedido IS NOT NULL AND NOT {READABLE_DATE}
GROUP BY data_pedido
"""

NULLS_PER_ORDER_COLUMN_AND_DATE = """
SELECT ingest_date, count(*) AS linhas,
       CAST(count_if(pedido_id IS NULL) AS BIGINT) AS nulos_pedido_id,
       CAST(count_if(cliente_id IS NULL) AS BIGINT) AS nulos_cliente_id,
       CAST(count_if(produto_id IS NULL) AS BIGINT) AS nulos_produto_id,
       CAST(count_if(quantidade IS NULL) AS BIGINT) AS nulos_quantidade,
       CAST(count_if(data_pedido IS NULL) AS BIGINT) AS nulos_data_pedido
FROM pedidos GROUP BY ingest_date
"""

BUSIEST_CUSTOMER_PER_LANDING_DATE = """
WITH per AS (SELECT ingest_date, cliente_id, count(*) AS n FROM pedidos GROUP BY ALL),
tot AS (SELECT ingest_date, sum(n) AS total FROM per GROUP BY ingest_date),
best AS (SELECT ingest_date, cliente_id, n FROM (
           SELECT *, row_number() OVER (PARTITION BY ingest_date ORDER BY n DESC, cliente_id ASC) AS rn
           FROM per WHERE cliente_id IS NOT NULL) WHERE rn = 1)
SELECT tot.ingest_date, best.cliente_id, CAST(coalesce(best.n, 0) AS BIGINT) AS linhas,
       CAST(coalesce(best.n, 0) AS DOUBLE) / CAST(tot.total AS DOUBLE) AS participacao
FROM tot LEFT JOIN best USING (ingest_date)
"""
