"""Reference SQL (DuckDB) for the streaming jobs' final state in :mod:`ordlake.streaming.queries`."""

from __future__ import annotations

ARRIVALS_PER_HOUR_WITH_48H_LATENESS = """
WITH per_batch AS (SELECT ingest_date, max(recebido_em) AS m FROM pedidos GROUP BY ingest_date),
marks AS (SELECT ingest_date,
                 max(m) OVER (ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - INTERVAL 48 HOUR AS wm
          FROM per_batch)
SELECT CAST(date_trunc('hour', timezone('UTC', p.recebido_em)) AS TIMESTAMP) AS janela_inicio,
       count(*) AS linhas
FROM pedidos p JOIN marks USING (ingest_date)
WHERE marks.wm IS NULL OR p.recebido_em >= marks.wm
GROUP BY 1
"""

ROWS_LANDED_PER_DATE = "SELECT ingest_date, count(*) AS linhas FROM pedidos GROUP BY ingest_date"

LATEST_VERSION_PER_ORDER = """
SELECT pedido_id, cliente_id, produto_id, quantidade, data_pedido, ingest_date, recebido_em
FROM pedidos WHERE pedido_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY recebido_em DESC, ingest_date DESC, cliente_id DESC NULLS LAST,
        produto_id DESC NULLS LAST, quantidade DESC NULLS LAST, data_pedido DESC NULLS LAST) = 1
"""
