"""Reference SQL for the repairs of the stored history in :mod:`ordlake.plans.repairs`."""

from __future__ import annotations

from ordlake.plans.changes_sql import SILVER_AS_EACH_BATCH_LANDED
from ordlake.plans.judged_orders_sql import with_judged

# Orders that failed by the snapshots known when they landed.
_REJECTED_AT_LANDING = """(
SELECT o.* FROM pedidos o
WHERE coalesce(o.quantidade <= 0, false)
   OR NOT EXISTS (SELECT 1 FROM clientes c WHERE c.cliente_id IS NOT DISTINCT FROM o.cliente_id
                  AND c.ingest_date = (SELECT max(s.ingest_date) FROM clientes s WHERE s.ingest_date <= o.ingest_date))
   OR NOT EXISTS (SELECT 1 FROM produtos p WHERE p.produto_id IS NOT DISTINCT FROM o.produto_id
                  AND p.ingest_date = (SELECT max(s.ingest_date) FROM produtos s WHERE s.ingest_date <= o.ingest_date)))"""

SILVER_OF_ORDERS_THAT_PASS_ONLY_NOW = with_judged(_REJECTED_AT_LANDING, "SELECT * FROM silver")

ROWS_OF_REMOVED_CUSTOMERS = f"""
WITH gone AS (
  SELECT DISTINCT cliente_id FROM clientes WHERE cliente_id IS NOT NULL
  EXCEPT SELECT cliente_id FROM clientes WHERE ingest_date = (SELECT max(ingest_date) FROM clientes))
SELECT 'raw' AS camada, ingest_date, count(*) AS linhas FROM clientes JOIN gone USING (cliente_id) GROUP BY ALL
UNION ALL
SELECT 'silver', ingest_date, count(*) FROM ({SILVER_AS_EACH_BATCH_LANDED}) JOIN gone USING (cliente_id) GROUP BY ALL
"""
