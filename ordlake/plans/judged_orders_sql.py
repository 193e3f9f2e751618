"""Reference SQL (DuckDB dialect) for the judged-orders CTEs shared by the lake queries.

The queries run over the raw tables registered as views ``pedidos``,
``clientes``, ``produtos`` and ``arquivos_pedidos``. They restate what the
Spark plans compute, row for row, so tests can compare the two.

CTEs provided by :func:`with_judged`:

* ``dc`` / ``dp``: customers and products at their own newest snapshot;
* ``judged``: the batch with one failure flag per rule (f_q, f_c, f_p);
* ``silver``: valid rows joined to every matching customer and product row;
* ``quarantine``: rejected rows with their reasons in rule order and ``data``.
"""

from __future__ import annotations

NEWEST_BATCH = "(SELECT * FROM pedidos WHERE ingest_date = (SELECT max(ingest_date) FROM pedidos))"
ALL_BATCHES = "pedidos"


def batch_of(date: str) -> str:
    return f"(SELECT * FROM pedidos WHERE ingest_date = '{date}')"


# Exact decimal sales total of a group and its rounding to cents (ties to even).
EXACT_SALES = "coalesce(sum(CAST(quantidade AS DECIMAL(20,0)) * CAST(preco AS DECIMAL(24,6))), 0)"


def money(exact: str) -> str:
    return f"round_even(CAST({exact} AS DOUBLE) * 100, 0) / 100"


READABLE_DATE = (
    "(data_pedido IS NOT NULL AND regexp_full_match(data_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(data_pedido, '%Y-%m-%d') IS NOT NULL)"
)


def with_judged(batch: str, body: str) -> str:
    """``WITH`` the shared CTEs over ``batch``, followed by ``body``."""
    return f"""
WITH dc AS (
  SELECT cliente_id, nome, cidade, estado FROM clientes
  WHERE ingest_date = (SELECT max(ingest_date) FROM clientes)),
dp AS (
  SELECT produto_id, nome, categoria, preco FROM produtos
  WHERE ingest_date = (SELECT max(ingest_date) FROM produtos)),
ck AS (SELECT DISTINCT cliente_id AS k, true AS hit FROM dc),
pk AS (SELECT DISTINCT produto_id AS k, true AS hit FROM dp),
judged AS (
  SELECT o.pedido_id, o.cliente_id, o.produto_id, o.quantidade, o.data_pedido, o.ingest_date,
         coalesce(o.quantidade <= 0, false) AS f_q,
         ck.hit IS NULL AS f_c,
         pk.hit IS NULL AS f_p
  FROM {batch} o
  LEFT JOIN ck ON o.cliente_id IS NOT DISTINCT FROM ck.k
  LEFT JOIN pk ON o.produto_id IS NOT DISTINCT FROM pk.k),
silver AS (
  SELECT j.pedido_id, j.cliente_id, j.produto_id, j.quantidade, j.data_pedido,
         dc.nome AS nome_cliente, dc.cidade, dc.estado,
         dp.nome AS nome_produto, dp.categoria, dp.preco,
         j.quantidade * dp.preco AS valor_total, j.ingest_date
  FROM judged j
  JOIN dc ON j.cliente_id IS NOT DISTINCT FROM dc.cliente_id
  JOIN dp ON j.produto_id IS NOT DISTINCT FROM dp.produto_id
  WHERE NOT (j.f_q OR j.f_c OR j.f_p)),
quarantine AS (
  SELECT pedido_id, cliente_id, produto_id, quantidade, data_pedido,
         list_filter([CASE WHEN f_q THEN 'quantidade <= 0' END,
                      CASE WHEN f_c THEN 'cliente_id inexistente' END,
                      CASE WHEN f_p THEN 'produto_id inexistente' END], lambda x: x IS NOT NULL)
           AS motivos_rejeicao,
         ingest_date AS data
  FROM judged WHERE f_q OR f_c OR f_p)
{body}
"""


def gold_select(source: str, with_date: bool) -> str:
    """Gold rows of ``source`` (a silver relation), per date when ``with_date``."""
    date_col = ", ingest_date" if with_date else ""
    return f"""
SELECT estado AS uf, categoria,
       {money(EXACT_SALES)} AS valor_total_vendas,
       count(pedido_id) AS qtd_pedidos,
       CAST(coalesce(sum(quantidade), 0) AS BIGINT) AS qtd_itens_vendidos,
       CASE WHEN count(pedido_id) = 0 THEN NULL
            ELSE round_even(CAST({EXACT_SALES} AS DOUBLE) / count(pedido_id) * 100, 0) / 100
       END AS ticket_medio{date_col}
FROM {source}
WHERE estado IS NOT NULL AND categoria IS NOT NULL
GROUP BY estado, categoria{date_col}
"""
