"""Reference SQL (DuckDB) for the lake audits and landing in :mod:`ordlake.plans.audit`."""

from __future__ import annotations

from ordlake.plans.judged_orders_sql import ALL_BATCHES, gold_select, with_judged

ROWS_LANDED_PER_TABLE_AND_DATE = """
SELECT 'clientes' AS tabela, ingest_date, count(*) AS linhas FROM clientes GROUP BY ingest_date
UNION ALL SELECT 'produtos', ingest_date, count(*) FROM produtos GROUP BY ingest_date
UNION ALL SELECT 'pedidos', ingest_date, count(*) FROM pedidos GROUP BY ingest_date
"""

LANDED_ORDERS_READ_BACK = """
SELECT pedido_id, cliente_id, produto_id, quantidade, nullif(data_pedido, '') AS data_pedido,
       ingest_date, recebido_em
FROM pedidos
"""

LAYER_TOTALS = with_judged(
    ALL_BATCHES,
    """
SELECT r.n AS total_raw, s.n AS total_silver, q.n AS total_quarentena,
       s.n + q.n AS silver_mais_quarentena, r.n = s.n + q.n AS bate
FROM (SELECT count(*) AS n FROM pedidos) r,
     (SELECT count(*) AS n FROM silver) s,
     (SELECT count(*) AS n FROM quarantine) q
""",
)

LAYER_TOTALS_PER_DATE = with_judged(
    ALL_BATCHES,
    """
SELECT * FROM (
WITH r AS (SELECT ingest_date, count(*) AS n FROM pedidos GROUP BY ingest_date),
s AS (SELECT ingest_date, count(*) AS n FROM silver GROUP BY ingest_date),
q AS (SELECT data AS ingest_date, count(*) AS n FROM quarantine GROUP BY data)
SELECT r.ingest_date, r.n AS total_raw, coalesce(s.n, 0) AS total_silver,
       coalesce(q.n, 0) AS total_quarentena,
       r.n = coalesce(s.n, 0) + coalesce(q.n, 0) AS bate
FROM r LEFT JOIN s USING (ingest_date) LEFT JOIN q USING (ingest_date))
""",
)

ROWS_PER_LAYER_FOLDER = with_judged(
    ALL_BATCHES,
    f"""
SELECT * FROM (
WITH dates AS (SELECT DISTINCT ingest_date FROM pedidos),
gold AS ({gold_select("silver", with_date=True)})
SELECT 'raw' AS camada, ingest_date, count(*) AS linhas FROM pedidos GROUP BY ingest_date
UNION ALL
SELECT 'quarentena', data, count(*) FROM quarantine GROUP BY data
UNION ALL
SELECT 'silver', d.ingest_date, count(s.ingest_date)
FROM dates d LEFT JOIN silver s USING (ingest_date) GROUP BY d.ingest_date
UNION ALL
SELECT 'gold', d.ingest_date, count(g.ingest_date)
FROM dates d LEFT JOIN gold g USING (ingest_date) GROUP BY d.ingest_date)
""",
)
