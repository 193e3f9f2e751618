"""Reference SQL (DuckDB) for :mod:`ordlake.plans.partner` where no parsing is involved."""

from __future__ import annotations

IDENTICAL_PARTNER_UPLOADS = """
SELECT first(caminho ORDER BY recebido_em, caminho) AS primeiro_caminho,
       CAST(count(*) - 1 AS BIGINT) AS copias,
       list_sort(list(caminho)) AS caminhos
FROM arquivos_pedidos GROUP BY conteudo HAVING count(*) > 1
"""
