"""Reference SQL (DuckDB) for the newest-batch and per-date jobs in :mod:`ordlake.plans.daily`."""

from __future__ import annotations

from ordlake.plans.judged_orders_sql import (
    ALL_BATCHES,
    EXACT_SALES,
    NEWEST_BATCH,
    batch_of,
    gold_select,
    with_judged,
)

RERUN_DATE = "2026-08-20"

SILVER_OF_NEWEST_BATCH = with_judged(NEWEST_BATCH, "SELECT * FROM silver")

SILVER_OF_EVERY_BATCH = with_judged(ALL_BATCHES, "SELECT * FROM silver")

SILVER_OF_RERUN_DATE = with_judged(batch_of(RERUN_DATE), "SELECT * FROM silver")

GOLD_OF_NEWEST_BATCH = with_judged(NEWEST_BATCH, gold_select("silver", with_date=True))

GOLD_OF_RERUN_DATE = with_judged(batch_of(RERUN_DATE), gold_select("silver", with_date=True))

GOLD_OF_EVERY_BATCH = with_judged(ALL_BATCHES, gold_select("silver", with_date=True))

QUARANTINE_OF_NEWEST_BATCH = with_judged(NEWEST_BATCH, "SELECT * FROM quarantine")

QUALITY_REPORT_OF_NEWEST_BATCH = with_judged(
    NEWEST_BATCH,
    """
SELECT (SELECT max(ingest_date) FROM pedidos) AS ingest_date,
       count(*) AS linhas_lidas,
       CAST(count_if(f_q) AS BIGINT) AS quantidade_invalida,
       CAST(count_if(f_c) AS BIGINT) AS cliente_inexistente,
       CAST(count_if(f_p) AS BIGINT) AS produto_inexistente,
       CAST(count_if(f_q OR f_c OR f_p) AS BIGINT) AS rejeitados,
       CAST(count_if(NOT (f_q OR f_c OR f_p)) AS BIGINT) AS validos
FROM judged
""",
)

QUALITY_REPORT_PER_BATCH_DATE = with_judged(
    ALL_BATCHES,
    """
SELECT ingest_date,
       count(*) AS linhas_lidas,
       CAST(count_if(f_q) AS BIGINT) AS quantidade_invalida,
       CAST(count_if(f_c) AS BIGINT) AS cliente_inexistente,
       CAST(count_if(f_p) AS BIGINT) AS produto_inexistente,
       CAST(count_if(f_q OR f_c OR f_p) AS BIGINT) AS rejeitados,
       CAST(count_if(NOT (f_q OR f_c OR f_p)) AS BIGINT) AS validos
FROM judged GROUP BY ingest_date
""",
)

TOTAL_SALES_OF_NEWEST_SILVER = with_judged(
    NEWEST_BATCH,
    f"""
SELECT CAST({EXACT_SALES} AS DOUBLE) AS valor_total,
       printf('%.2f', CAST({EXACT_SALES} AS DOUBLE)) AS texto
FROM silver
""",
)

FANOUT_OF_NEWEST_BATCH = with_judged(
    NEWEST_BATCH,
    """
SELECT * FROM (
WITH pairs AS (
  SELECT cliente_id, produto_id, count(*) AS linhas_validas
  FROM judged WHERE NOT (f_q OR f_c OR f_p) GROUP BY ALL),
s AS (SELECT cliente_id, produto_id, count(*) AS linhas_silver FROM silver GROUP BY ALL)
SELECT p.cliente_id, p.produto_id, p.linhas_validas, s.linhas_silver,
       CAST(s.linhas_silver // p.linhas_validas AS BIGINT) AS fator
FROM pairs p JOIN s
  ON p.cliente_id IS NOT DISTINCT FROM s.cliente_id AND p.produto_id IS NOT DISTINCT FROM s.produto_id
WHERE s.linhas_silver > p.linhas_validas)
""",
)

NEWEST_SNAPSHOT_PER_TABLE = """
SELECT tabela, ingest_date, linhas, (SELECT max(ingest_date) FROM pedidos) AS rotulo FROM (
  SELECT 'pedidos' AS tabela, ingest_date, count(*) AS linhas FROM pedidos
  WHERE ingest_date = (SELECT max(ingest_date) FROM pedidos) GROUP BY ingest_date
  UNION ALL
  SELECT 'clientes', ingest_date, count(*) FROM clientes
  WHERE ingest_date = (SELECT max(ingest_date) FROM clientes) GROUP BY ingest_date
  UNION ALL
  SELECT 'produtos', ingest_date, count(*) FROM produtos
  WHERE ingest_date = (SELECT max(ingest_date) FROM produtos) GROUP BY ingest_date)
"""

NEWEST_ORDER_BATCH = """
SELECT pedido_id, cliente_id, produto_id, quantidade, data_pedido, ingest_date
FROM pedidos WHERE ingest_date = (SELECT max(ingest_date) FROM pedidos)
"""
