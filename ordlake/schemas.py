"""Fixed schemas of the lake tables.

One ``StructType`` per table drives readers, writers and catalog DDL. Integer
columns are ``bigint`` everywhere, dates are ISO text and never parsed into
``date`` values, and the partition column is text held in the folder name.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARTITION = "ingest_date"
QUARANTINE_PARTITION = "data"

ORDER_KEY_COLUMNS = ["pedido_id", "cliente_id", "produto_id", "quantidade", "data_pedido"]

CLIENTES = T.StructType(
    [
        T.StructField("cliente_id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
    ]
)

PRODUTOS = T.StructType(
    [
        T.StructField("produto_id", T.LongType()),
        T.StructField("nome", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("preco", T.DoubleType()),
    ]
)

# The five order fields every source of orders carries.
PEDIDOS_CORE = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("cliente_id", T.LongType()),
        T.StructField("produto_id", T.LongType()),
        T.StructField("quantidade", T.LongType()),
        T.StructField("data_pedido", T.StringType()),
    ]
)

PEDIDOS = T.StructType(PEDIDOS_CORE.fields + [T.StructField("recebido_em", T.TimestampType())])

QUARENTENA = T.StructType(
    PEDIDOS_CORE.fields + [T.StructField("motivos_rejeicao", T.ArrayType(T.StringType()))]
)

SILVER = T.StructType(
    PEDIDOS_CORE.fields
    + [
        T.StructField("nome_cliente", T.StringType()),
        T.StructField("cidade", T.StringType()),
        T.StructField("estado", T.StringType()),
        T.StructField("nome_produto", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("preco", T.DoubleType()),
        T.StructField("valor_total", T.DoubleType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("uf", T.StringType()),
        T.StructField("categoria", T.StringType()),
        T.StructField("valor_total_vendas", T.DoubleType()),
        T.StructField("qtd_pedidos", T.LongType()),
        T.StructField("qtd_itens_vendidos", T.LongType()),
        T.StructField("ticket_medio", T.DoubleType()),
    ]
)

# One day's sales in small: exact row count, sketches of customers and of line values.
RESUMO = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("clientes", T.BinaryType()),
        T.StructField("valores", T.BinaryType()),
    ]
)

# What a run of the whole history did for one order date.
EXECUCAO = T.StructType(
    [
        T.StructField("linhas_raw", T.LongType()),
        T.StructField("rejeitados", T.LongType()),
        T.StructField("linhas_silver", T.LongType()),
        T.StructField("linhas_gold", T.LongType()),
        T.StructField("valor_total_vendas", T.DoubleType()),
    ]
)

ARQUIVOS = T.StructType(
    [
        T.StructField("caminho", T.StringType()),
        T.StructField("ingest_date", T.StringType()),
        T.StructField("recebido_em", T.TimestampType()),
        T.StructField("conteudo", T.StringType()),
    ]
)


def changes_of(dimension: T.StructType) -> T.StructType:
    """A dimension's row version with its copies, and whether it begins or ends."""
    return T.StructType([*dimension.fields, T.StructField("copias", T.LongType()), T.StructField("comeca", T.BooleanType())])


def with_partition(schema: T.StructType, column: str = PARTITION) -> T.StructType:
    """The schema plus its text partition column, as read back from a partitioned folder."""
    return T.StructType(schema.fields + [T.StructField(column, T.StringType())])


def ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, e.g. ``pedido_id BIGINT, nome STRING``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
