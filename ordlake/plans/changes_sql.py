"""Reference SQL for re-sent orders, snapshot changes and the history as each day knew it."""

from __future__ import annotations

from ordlake.plans.daily_sql import GOLD_OF_EVERY_BATCH
from ordlake.plans.judged_orders_sql import ALL_BATCHES, EXACT_SALES, money, with_judged

RESENT_ORDERS_WITH_SALES_DELTA = with_judged(
    ALL_BATCHES,
    f"""
SELECT k.pedido_id, k.cliente_id, k.produto_id, k.quantidade, k.data_pedido, k.ingest_date, k.recebido_em, k.linhas,
       {money("coalesce(c.v, 0)")} AS valor_contado, {money("coalesce(m.v, 0)")} AS valor_mantido,
       {money("(coalesce(m.v, 0) - coalesce(c.v, 0))")} AS delta
FROM (
  SELECT *, row_number() OVER (PARTITION BY pedido_id ORDER BY recebido_em DESC, ingest_date DESC, cliente_id DESC NULLS LAST,
           produto_id DESC NULLS LAST, quantidade DESC NULLS LAST, data_pedido DESC NULLS LAST) AS place,
         count(*) OVER (PARTITION BY pedido_id) AS linhas,
         min(ingest_date) OVER (PARTITION BY pedido_id) <> max(ingest_date) OVER (PARTITION BY pedido_id) AS resent
  FROM pedidos WHERE pedido_id IS NOT NULL) k
LEFT JOIN (SELECT pedido_id, {EXACT_SALES} AS v FROM silver GROUP BY pedido_id) c USING (pedido_id)
LEFT JOIN LATERAL (
  SELECT sum(CAST(k.quantidade AS DECIMAL(20,0)) * CAST(dp.preco AS DECIMAL(24,6))) AS v FROM dc, dp
  WHERE dc.cliente_id IS NOT DISTINCT FROM k.cliente_id AND dp.produto_id IS NOT DISTINCT FROM k.produto_id
    AND coalesce(k.quantidade > 0, true)) m ON true
WHERE k.place = 1 AND k.resent
""",
)


def _changes(table: str, key: str, column: str) -> str:
    text = "now, was" if column != "preco" else "NULL, NULL"
    price = "now, was" if column == "preco" else "NULL, NULL"
    (text_now, text_was), (price_now, price_was) = text.split(", "), price.split(", ")
    return f"""
SELECT '{table}' AS tabela, chave, '{column}' AS campo, ingest_date, data_anterior,
       CAST({text_was} AS VARCHAR[]) AS texto_antes, CAST({text_now} AS VARCHAR[]) AS texto_depois,
       CAST({price_was} AS DOUBLE[]) AS preco_antes, CAST({price_now} AS DOUBLE[]) AS preco_depois
FROM (
  SELECT a.chave, a.ingest_date, b.ingest_date AS data_anterior, a.v AS now, b.v AS was
  FROM (SELECT {key} AS chave, ingest_date, list_sort(list(DISTINCT {column}), 'ASC', 'NULLS FIRST') AS v
        FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) a
  JOIN (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS before
        FROM (SELECT DISTINCT ingest_date FROM {table})) d USING (ingest_date)
  JOIN (SELECT {key} AS chave, ingest_date, list_sort(list(DISTINCT {column}), 'ASC', 'NULLS FIRST') AS v
        FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL) b ON b.chave = a.chave AND b.ingest_date = d.before)
WHERE now IS DISTINCT FROM was"""


CHANGES_BETWEEN_SNAPSHOTS = " UNION ALL ".join(
    _changes(table, key, column)
    for table, key, columns in (("clientes", "cliente_id", ("cidade", "estado")), ("produtos", "produto_id", ("preco", "categoria")))
    for column in columns
)


def _versions(table: str, key: str, columns: str, shown: str) -> str:
    return f"""
SELECT '{table}' AS tabela, {key} AS chave, {shown}, copias, min(ingest_date) AS valido_de,
       CASE WHEN max(place) < max(newest) THEN max(following) END AS valido_ate
FROM (
  SELECT *, place - row_number() OVER (PARTITION BY {columns}, copias ORDER BY place) AS run
  FROM (SELECT {columns}, ingest_date, count(*) AS copias FROM {table} GROUP BY ALL)
  JOIN (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS place, count(*) OVER () AS newest,
               lead(ingest_date) OVER (ORDER BY ingest_date) AS following
        FROM (SELECT DISTINCT ingest_date FROM {table})) USING (ingest_date))
GROUP BY {columns}, copias, run"""


VERSIONS_WITH_PERIODS = " UNION ALL ".join(
    [
        _versions("clientes", "cliente_id", "cliente_id, nome, cidade, estado", "nome, cidade, estado, NULL AS categoria, NULL AS preco"),
        _versions("produtos", "produto_id", "produto_id, nome, categoria, preco", "nome, NULL AS cidade, NULL AS estado, categoria, preco"),
    ]
)

SILVER_AS_EACH_BATCH_LANDED = """
SELECT o.pedido_id, o.cliente_id, o.produto_id, o.quantidade, o.data_pedido, c.nome AS nome_cliente, c.cidade, c.estado,
       p.nome AS nome_produto, p.categoria, p.preco, o.quantidade * p.preco AS valor_total, o.ingest_date
FROM pedidos o
JOIN (SELECT day, (SELECT max(ingest_date) FROM clientes WHERE ingest_date <= day) AS customers,
             (SELECT max(ingest_date) FROM produtos WHERE ingest_date <= day) AS products
      FROM (SELECT DISTINCT ingest_date AS day FROM pedidos)) s ON o.ingest_date = s.day
JOIN clientes c ON c.ingest_date = s.customers AND c.cliente_id IS NOT DISTINCT FROM o.cliente_id
JOIN produtos p ON p.ingest_date = s.products AND p.produto_id IS NOT DISTINCT FROM o.produto_id
WHERE coalesce(o.quantidade > 0, true)
"""

_WEEK_TOTAL = "sum(CAST(valor_total_vendas AS DECIMAL(20,2)))"
WEEKLY_GOLD = f"""
SELECT strftime(date_trunc('week', CAST(ingest_date AS DATE)), '%Y-%m-%d') AS semana, uf, categoria,
       {money(_WEEK_TOTAL)} AS valor_total_vendas, CAST(sum(qtd_pedidos) AS BIGINT) AS qtd_pedidos,
       CAST(sum(qtd_itens_vendidos) AS BIGINT) AS qtd_itens_vendidos,
       CASE WHEN sum(qtd_pedidos) > 0 THEN {money(f"(CAST({_WEEK_TOTAL} AS DOUBLE) / sum(qtd_pedidos))")} END AS ticket_medio
FROM ({GOLD_OF_EVERY_BATCH}) GROUP BY ALL
"""


def _run_log(run: int, known: str) -> str:
    """What a run wrote per date if it used the newest snapshots that are ``known`` on that date."""
    return f"""
SELECT {run} AS execucao, ingest_date, count(DISTINCT line) AS linhas_raw,
       count(DISTINCT line) - count(DISTINCT line) FILTER (valid) AS rejeitados, count(*) FILTER (valid) AS linhas_silver,
       count(DISTINCT (estado, categoria)) FILTER (valid AND estado IS NOT NULL AND categoria IS NOT NULL) AS linhas_gold,
       CAST({EXACT_SALES} AS DOUBLE) AS valor_total_vendas
FROM (
  SELECT o.*, c.estado, p.categoria, coalesce(o.quantidade > 0, true) AND c.ingest_date IS NOT NULL AND p.ingest_date IS NOT NULL AS valid,
         CASE WHEN valid THEN p.preco END AS preco
  FROM (SELECT *, row_number() OVER () AS line FROM pedidos) o
  JOIN (SELECT day, (SELECT max(ingest_date) FROM clientes WHERE {known}) AS customers,
               (SELECT max(ingest_date) FROM produtos WHERE {known}) AS products
        FROM (SELECT DISTINCT ingest_date AS day FROM pedidos)) s ON o.ingest_date = s.day
  LEFT JOIN clientes c ON c.ingest_date = s.customers AND c.cliente_id IS NOT DISTINCT FROM o.cliente_id
  LEFT JOIN produtos p ON p.ingest_date = s.products AND p.produto_id IS NOT DISTINCT FROM o.produto_id)
GROUP BY ingest_date"""


LOG_OF_BOTH_HISTORY_RUNS = f"{_run_log(1, 'ingest_date <= day')} UNION ALL {_run_log(2, 'true')}"
