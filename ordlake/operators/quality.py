"""Row-level quality rules: value rules and foreign-key existence rules.

Rules are checked in order and every failed rule's label is kept, so a row
carries the full list of reasons it was rejected. Both the valid and the
rejected side come from one tagged frame, which guarantees that each input
row lands on exactly one side.

Null handling follows the shop's semantics:

* a value rule that evaluates to null passes (``null <= 0`` is not a failure);
* a foreign key matches a dimension key with null-safe equality, so a null
  key is an orphan unless the dimension itself holds a null key.

The existence check joins to the *distinct* dimension keys, so it never
multiplies fact rows. It is a hash join on the null-safe key: broadcast when
the key set is small, otherwise shuffled with the fact's hot keys salted
over several tasks (see :mod:`ordlake.operators.joins`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake.operators.joins import keyed_join

REASONS = "motivos_rejeicao"

# Rejection labels of the order rules, in rule order.
LABEL_QUANTITY = "quantidade <= 0"
LABEL_CUSTOMER = "cliente_id inexistente"
LABEL_PRODUCT = "produto_id inexistente"
ORDER_RULE_LABELS = (LABEL_QUANTITY, LABEL_CUSTOMER, LABEL_PRODUCT)


@dataclass(frozen=True)
class ValueRule:
    """Fails a row when ``failed`` is true; null counts as passing."""

    label: str
    failed: Column


@dataclass(frozen=True)
class KeyRule:
    """Fails a row whose ``column`` has no null-safe match in ``dimension[dim_column]``."""

    label: str
    column: str
    dimension: DataFrame
    dim_column: str


Rule = ValueRule | KeyRule


def _flag_name(i: int) -> str:
    return f"__rule_{i}_failed"


def flag_rules(fact: DataFrame, rules: list[Rule], key_source: DataFrame | None = None) -> DataFrame:
    """Add one boolean ``__rule_i_failed`` column per rule (never null)."""
    out = fact
    for i, rule in enumerate(rules):
        flag = _flag_name(i)
        if isinstance(rule, ValueRule):
            out = out.withColumn(flag, F.coalesce(rule.failed, F.lit(False)))
        else:
            key = f"__rule_{i}_key"
            hit = f"__rule_{i}_hit"
            keys = (
                rule.dimension.select(F.col(rule.dim_column).alias(key))
                .distinct()
                .withColumn(hit, F.lit(True))
            )
            out = (
                keyed_join(out, keys, rule.column, key, "left", key_source=fact if key_source is None else key_source)
                .withColumn(flag, F.col(hit).isNull())
                .drop(key, hit)
            )
    return out


def tag(fact: DataFrame, rules: list[Rule], reasons: str = REASONS, key_source: DataFrame | None = None) -> DataFrame:
    """Add ``reasons``: the labels of all failed rules, in rule order (empty when valid).

    The per-rule flags stay on the frame (``__rule_i_failed``) for reports;
    :func:`drop_flags` removes them.
    """
    flagged = flag_rules(fact, rules, key_source)
    labels = [F.when(F.col(_flag_name(i)), F.lit(r.label)) for i, r in enumerate(rules)]
    return flagged.withColumn(
        reasons, F.array_compact(F.array(*labels)).cast(T.ArrayType(T.StringType()))
    )


def drop_flags(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__rule_")])


def valid_rows(tagged: DataFrame, reasons: str = REASONS) -> DataFrame:
    """Rows that failed no rule, without the reasons and flags."""
    return drop_flags(tagged.where(F.size(reasons) == 0).drop(reasons))


def rejected_rows(tagged: DataFrame, reasons: str = REASONS) -> DataFrame:
    """Rows that failed at least one rule, keeping their reasons."""
    return drop_flags(tagged.where(F.size(reasons) > 0))


def order_rules(customers: DataFrame, products: DataFrame) -> list[Rule]:
    """The three order rules: positive quantity, known customer, known product."""
    return [
        ValueRule(LABEL_QUANTITY, F.col("quantidade") <= F.lit(0)),
        KeyRule(LABEL_CUSTOMER, "cliente_id", customers, "cliente_id"),
        KeyRule(LABEL_PRODUCT, "produto_id", products, "produto_id"),
    ]


ORDER_REPORT_NAMES = ["quantidade_invalida", "cliente_inexistente", "produto_inexistente"]
