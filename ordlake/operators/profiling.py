"""Profiles of the raw tables: repeats, conflicts, orphans, nulls, lateness and skew.

Every profile is an aggregation. Where a result needs both a per-key and a
per-group view, the rows are first reduced to one row per (group, key) with a
count, so hot keys (the guest-checkout customer holds a large share of all
orders) are collapsed map-side before any shuffle and no group is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordlake.functions.dates import readable_date, utc_date

DATE = "ingest_date"


def exact_repeats(df: DataFrame, columns: list[str], count_name: str = "copias") -> DataFrame:
    """Sets of identical rows (nulls equal) with more than one member, with their size."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def conflicting_ids(df: DataFrame, id_column: str, content: list[str], date_column: str = DATE) -> DataFrame:
    """Ids whose rows show more than one distinct content (nulls equal).

    versoes = distinct contents, linhas = rows, datas = distinct dates sorted.
    """
    # Repeats are counted away first, so an id has one row per content and date.
    versions = df.where(F.col(id_column).isNotNull()).groupBy(id_column, *content, date_column).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy(id_column).agg(
        F.count_distinct(F.struct(*content)).alias("versoes"),
        F.sum("__n").cast("bigint").alias("linhas"),
        F.array_sort(F.collect_set(date_column)).alias("datas"),
    )
    return per_id.where(F.col("versoes") > 1)


def orphan_keys(fact: DataFrame, key: str, dimension: DataFrame, date_column: str = DATE) -> DataFrame:
    """Per key value without a match in ``dimension`` (null included): rows, first and last landing date.

    Rows are counted per key and date before the keys are looked up, so a hot key is
    a few rows by then.
    """
    per_date = fact.groupBy(key, date_column).agg(F.count(F.lit(1)).alias("__n"))
    known = dimension.select(F.col(key).alias("__key")).distinct()
    return per_date.join(known, F.col(key).eqNullSafe(F.col("__key")), "left_anti").groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("linhas"),
        F.min(date_column).alias("primeira_data"),
        F.max(date_column).alias("ultima_data"),
    )


def duplicate_keys(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys occurring in more than one row of a snapshot, with rows and distinct row versions."""
    versions = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = versions.groupBy(key).agg(
        F.sum("__n").cast("bigint").alias("linhas"), F.count(F.lit(1)).alias("versoes")
    )
    return per_key.where(F.col("linhas") > 1).select(
        F.lit(table_name).alias("tabela"), F.col(key).alias("chave"), "linhas", "versoes"
    )


def null_profile(df: DataFrame, columns: list[str], by: str = DATE) -> DataFrame:
    """Per group: rows and, for each column, the rows where it is null."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("linhas"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulos_{c}") for c in columns],
    )


def late_arrivals(df: DataFrame, arrival: str = "recebido_em", by: str = DATE) -> DataFrame:
    """Per landing date: rows, rows landed a day or more after their UTC arrival day, worst delay."""
    delay = F.datediff(F.to_date(F.col(by)), utc_date(arrival))
    late = delay >= 1
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(late).alias("atrasadas"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("bigint").alias("atraso_max_dias"),
    )


def stale_dates(df: DataFrame, date_text: str = "data_pedido", by: str = DATE, max_age_days: int = 180) -> DataFrame:
    """Per landing date: readable order dates, those older than ``max_age_days``, future ones."""
    d = readable_date(date_text)
    days = F.datediff(F.to_date(F.col(by)), d)
    return df.groupBy(by).agg(
        F.count_if(d.isNotNull()).alias("legiveis"),
        F.count_if(days > max_age_days).alias("antigas"),
        F.count_if(days < 0).alias("futuras"),
    )


def malformed_dates(df: DataFrame, date_text: str = "data_pedido") -> DataFrame:
    """Distinct non-null date texts that are not real ISO dates, with their row counts."""
    bad = df.where(F.col(date_text).isNotNull() & readable_date(date_text).isNull())
    return bad.groupBy(F.col(date_text).alias("valor")).agg(F.count(F.lit(1)).alias("linhas"))


def busiest_key(df: DataFrame, key: str, by: str = DATE) -> DataFrame:
    """Per group: the key with most rows (ties to the smaller key), its rows and share of all rows."""
    per_key = df.groupBy(by, key).agg(F.count(F.lit(1)).alias("__n"))
    keyed = per_key.where(F.col(key).isNotNull())
    # Per group: all rows, and the largest key count (one row per group, a bounded table).
    totals = per_key.groupBy(by).agg(F.sum("__n").alias("__total"))
    top = keyed.groupBy(by).agg(F.max("__n").alias("__n"))
    best = keyed.join(F.broadcast(top), [by, "__n"]).groupBy(by).agg(
        F.min(key).alias(key), F.first("__n").alias("__n")
    )
    out = totals.join(best, by, "left")
    linhas = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return out.select(
        by,
        F.col(key),
        linhas.alias("linhas"),
        (linhas / F.col("__total")).cast("double").alias("participacao"),
    )
