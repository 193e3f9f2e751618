"""Near-duplicate texts by SimHash fingerprints.

A fingerprint is a 64-bit summary of a text's word shingles; texts that share
most shingles differ in few bits. Pairs of fingerprints are compared through a
table of their Hamming distances to fixed reference fingerprints (pivots): by
the triangle inequality two fingerprints are at least as far apart as their
distances to any pivot differ, so most pairs are discarded from the table alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordlake.llm.components import connected_components
from ordlake.llm.tables import hand_over_few_texts, settle

SEED = 42
CHUNK = 1 << 16  # shingles hashed at a time, which bounds memory on very long texts
PIVOTS = np.random.default_rng(SEED).integers(0, 1 << 64, size=16, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned fingerprint of the words of ``text``; 0 when it has none.

    Only A-Z are lower-cased and only ASCII white space parts words. Fewer words
    than ``shingle`` make one shingle. A bit is set when over half of the shingle
    hashes have it set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(partial(xxh64_intdigest, seed=SEED), shingles), dtype=np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column | str, shingle: int) -> Column:
    """Fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def byte_masks(max_bits: int) -> list[int]:
    """Masks (signed 64-bit) that each blank out ``max_bits`` of the eight bytes.

    Fingerprints with at most that many differing bits agree under one of them.
    """
    masks = [((1 << 64) - 1) & ~sum(0xFF << 8 * b for b in blank) for blank in combinations(range(8), max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_within_cells(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Link near fingerprints among rows of equal (mask, cell), which arrive in sequence.

    Emits each linked fingerprint with the smallest one it is connected to within
    its cell, so a dense cell yields no more rows than it holds.
    """
    kept = None
    for batch in batches:
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        last = (batch["mask"] == batch["mask"].iat[-1]) & (batch["cell"] == batch["cell"].iat[-1]) if len(batch) else []
        kept = batch[last]
        if len(kept) < len(batch):
            yield near_in_cells(batch[~last], max_bits)
    if kept is not None and len(kept):
        yield near_in_cells(kept, max_bits)


def near_in_cells(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    mask, cell = rows["mask"].to_numpy(), rows["cell"].to_numpy()
    prints = rows["fp"].to_numpy()
    same = np.zeros(len(rows), dtype=bool)
    same[:-1] = (mask[1:] == mask[:-1]) & (cell[1:] == cell[:-1])
    in_company = same.copy()
    in_company[1:] |= same[:-1]
    prints, group = prints[in_company], np.cumsum(~np.concatenate([[False], same[:-1]]))[in_company]
    bits = prints.view(np.uint64)
    distances = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
    first, second = [], []
    left = np.arange(len(prints) - 1)
    for step in range(1, len(prints)):
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            break
        near = left
        for pivot in distances.T:
            near = near[np.abs(pivot[near] - pivot[near + step]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        first.append(near)
        second.append(near + step)
    label = np.arange(len(prints))
    if first:
        a, b = np.concatenate(first), np.concatenate(second)
        while (label[a] != label[b]).any():
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
    moved = label != np.arange(len(prints))
    return pd.DataFrame({"a": prints[moved], "b": prints[label[moved]]})


def grouped_prints(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprint of each row (doc_id, fp), and group of each fingerprint (fp, first, root).

    ``first`` is the smallest doc_id with the fingerprint, ``root`` the smallest
    fingerprint of the group.
    """
    hand_over_few_texts(docs.sparkSession)
    prints = settle(docs.select("doc_id", fingerprints("text", shingle).alias("fp")))
    classes = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    masks = F.explode(F.array(*map(F.lit, byte_masks(max_bits)))).alias("mask")
    cells = classes.select("fp", masks).withColumn("cell", F.col("fp").bitwiseAND(F.col("mask")))
    links = (
        cells.repartition("mask", "cell")
        .sortWithinPartitions("mask", "cell")
        .mapInPandas(partial(linked_within_cells, max_bits=max_bits), "a long, b long")
    )
    groups = connected_components(links)
    named = classes.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    return prints, named.select("fp", "first", F.coalesce("component", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns doc_id, fingerprint (signed 64-bit) and component_id, the smallest
    doc_id reachable over links, one row per input row. Equal fingerprints are
    compared once however many documents carry them. The work is dealt out by
    fingerprints that agree in all but ``max_bits`` bytes; such a cell can hold
    only 256 ** max_bits different fingerprints, whatever the corpus holds.

    Null and empty texts have fingerprint 0 and are linked like any other. A null
    doc_id is never a component_id unless its group has no other id. Other columns
    are ignored; an empty table gives no rows.
    """
    prints, named = grouped_prints(docs, shingle, max_bits)
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = settle(named.join(smallest, "root").select("fp", "component_id"))
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    All columns of ``docs`` come back unchanged. Rows that repeat a doc_id are judged by
    their texts: of near-duplicates one row stays, different texts stay each. Rows
    without a doc_id can't be told apart and stay.
    """
    prints, named = grouped_prints(docs, shingle, max_bits)
    kept = named.where("first is not null").groupBy("root").agg(F.min(F.struct("first", "fp")).alias("kept"))
    kept = kept.select(F.col("kept.first").alias("doc_id"), F.col("kept.fp").alias("_kept"))
    several = prints.groupBy("doc_id").agg((F.min("fp") != F.max("fp")).alias("_several"))
    # Only texts that share their doc_id with others need their fingerprint again.
    own = fingerprints(F.when(F.col("_several"), F.col("text")), shingle)
    rows = docs.join(settle(kept.join(several, "doc_id")), "doc_id").where(~F.col("_several") | (own == F.col("_kept")))
    rows = rows.dropDuplicates(["doc_id", "_kept"]).drop("_kept", "_several")
    return docs.where("doc_id is null").unionByName(rows)
