"""Reproducible global shuffle of a corpus into shards of equal row counts.

Rows are numbered 0..n-1 in document order, and a keyed Feistel permutation of
those numbers decides where each row goes. Shard and slot follow from the row's
number by arithmetic alone, so nothing is shuffled at random and the same seed
gives the same training order on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordlake.llm.tables import settle

ROUNDS = 4
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def number_rows(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add the gapless row number ``name`` in the order of the columns ``order``.

    Every partition of the sorted rows numbers its own rows; the partitions'
    starting numbers come from a table of one count per partition.
    """
    placed = rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = settle(placed)
    part = F.shiftright("_at", _LOCAL_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (  # one row per partition, so small enough to broadcast
        placed.groupBy(part.alias("_part"))
        .agg(F.count("*").alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    )
    local = F.col("_at").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(first), "_part")
        .withColumn(name, F.col("_first") + local)
        .drop("_part", "_first", "_at")
    )


def permute(df: DataFrame, column: str, left: int, right: int, seed: int) -> DataFrame:
    """One pass of the Feistel network over numbers below ``left * right``.

    A number is split into a pair (l, r) with l < left and r < right. Rounds add
    a hash of one half to the other, modulo its size, so each round can be undone
    and the whole is a permutation.
    """
    df = df.withColumn("_l", F.col(column) % left).withColumn("_r", F.floor(F.col(column) / left))
    for i in range(ROUNDS):
        half, other, size = ("_l", "_r", left) if i % 2 == 0 else ("_r", "_l", right)
        shift = F.pmod(F.xxhash64(other, F.lit(seed * ROUNDS + i)), F.lit(size))
        df = df.withColumn(half, (F.col(half) + shift) % size)
    return df.withColumn(column, F.col("_r") * left + F.col("_l")).drop("_l", "_r")


def shuffled_positions(df: DataFrame, column: str, n: int, seed: int) -> DataFrame:
    """Replace the row numbers 0..n-1 in ``column`` by a permutation of 0..n-1.

    The network covers the smallest rectangle of at least n numbers. Rows that it sends
    to n or beyond, fewer than sqrt(n) + 1, walk on along their cycle until they are
    below n again.
    """
    if n == 0:
        return df
    left = math.isqrt(n - 1) + 1
    right = -(-n // left)
    moved = permute(df, column, left, right, seed)
    placed = moved.where(F.col(column) < n)
    while left * right > n:
        outside = settle(moved.where(F.col(column) >= n))
        if outside.isEmpty():
            break
        moved = permute(outside, column, left, right, seed)
        placed = placed.unionByName(moved.where(F.col(column) < n))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 7) -> DataFrame:
    """Give every row of ``docs`` (doc_id, text) a shard and a gapless slot in it.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32,
    shard and slot. Row counts of the shards differ by one at most. A null text
    counts as empty; a null doc_id sorts first; repeated rows each get a slot of
    their own; an empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digests = settle(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    numbered = number_rows(digests, ["doc_id", "text_crc32", "size"], "_position")
    placed = shuffled_positions(numbered, "_position", digests.count(), seed)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("_position") % shards).cast("int").alias("shard"),
        F.floor(F.col("_position") / shards).alias("slot"),
    )
