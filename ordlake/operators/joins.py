"""Null-safe key joins of a large fact to a dimension, with a size check and hot-key salting.

* When the optimizer's size estimate of the dimension side is within
  ``spark.sql.autoBroadcastJoinThreshold`` the join is left to Spark, which
  broadcasts it (and adaptive execution re-checks with measured sizes).
* Beyond that the fact must be shuffled by key, and one key may hold a large
  share of all fact rows (the guest-checkout customer does). The fact's hot
  keys are found with one partially aggregated count over the key column;
  rows of a hot key are spread over ``salt_buckets`` tasks by a hash of the
  row, and only the dimension rows of hot keys are replicated once per
  bucket. Keys below the threshold join as usual.

A key is hot when it holds more rows than an even share of the shuffle partitions,
so there are never more hot keys than partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 64
SALT = "__salt"
FEW_ROWS = 500_000  # rows of a dimension that every task can hold; some 100 MB
FEW_ROWS_SIZE = 8  # what Spark may estimate for them, in broadcast thresholds


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes, whatever unit it is set in."""
    return df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    limit = broadcast_threshold(df)
    return limit > 0 and estimated_bytes(df) <= limit


def fits_tasks(dim: DataFrame) -> bool:
    """Whether ``dim`` has so few rows that sending it to every task costs less than shuffling a fact.

    Spark's estimate covers all dates of a table, so a dimension somewhat above the broadcast
    threshold is counted. Without broadcasts in the session nothing fits.
    """
    limit = broadcast_threshold(dim)
    return limit > 0 and estimated_bytes(dim) <= FEW_ROWS_SIZE * limit and dim.count() <= FEW_ROWS


def hot_keys(fact: DataFrame, key: str, min_rows: int | None = None) -> list:
    """Key values (null included) holding over ``min_rows`` fact rows, largest first.

    By default that is an even share of the shuffle partitions.
    """
    if min_rows is None:
        min_rows = fact.count() // int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > min_rows)
    return [r[0] for r in counts.orderBy(F.col("__n").desc()).collect()]


def _is_hot(col, keys: list):
    non_null = [k for k in keys if k is not None]
    cond = col.isin(non_null) if non_null else F.lit(False)
    if any(k is None for k in keys):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))


def keyed_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    how: str = "left",
    hot_key_rows: int | None = None,
    salt_buckets: int = SALT_BUCKETS,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """``fact`` joined to ``dim`` on ``fact_key <=> dim_key`` (null matches null).

    ``key_source`` is a cheaper frame with the same key distribution (such as
    the fact before earlier joins) used to count hot keys. A streaming fact can't
    be counted: it needs a static ``key_source``, else it joins plainly.
    """
    source = fact if key_source is None else key_source
    if source.isStreaming or fits_broadcast(dim):
        return fact.join(dim, fact[fact_key].eqNullSafe(dim[dim_key]), how)
    keys = hot_keys(source.select(fact_key), fact_key, hot_key_rows)
    if not keys:
        return fact.join(dim, fact[fact_key].eqNullSafe(dim[dim_key]), how)
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.withColumn(
        SALT, F.when(_is_hot(F.col(fact_key), keys), F.pmod(row_hash, F.lit(salt_buckets))).otherwise(F.lit(0))
    )
    buckets = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    salted_dim = dim.withColumn(
        SALT, F.explode(F.when(_is_hot(F.col(dim_key), keys), buckets).otherwise(F.array(F.lit(0))))
    )
    cond = salted_fact[fact_key].eqNullSafe(salted_dim[dim_key]) & (salted_fact[SALT] == salted_dim[SALT])
    return salted_fact.join(salted_dim, cond, how).drop(salted_fact[SALT]).drop(salted_dim[SALT])
