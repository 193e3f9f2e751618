"""How the vocabulary of each source differs from the other sources of its language.

Terms travel as 64-bit digests. Each task counts its own terms and writes each once per
language, with its counts by source; shuffles read the digests alone. The smallest and the largest
term of a digest show whether two terms share it, in which case they get new ones. Terms
are joined back only for digests that stay, and shown only for the rows of the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordlake.llm.tables import hand_over_few_texts, settle

COUNTED_TERMS = 1_000_000  # distinct terms that a task counts before it hands them on
SCALE = 1_000_000_000  # shares are whole numbers of this part

GROUP = ["lang", "source"]
# Letters of ASCII in lower case and all bytes of other characters; the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters; only A-Z are lower-cased."""
    return text.encode().translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences (n) and documents (docs) of every term per language in a task, and its occurrences by source."""
    found: dict[str, dict[str, Counter]] = {}
    docs: dict[str, Counter] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, sources in found.items():
            if terms := list(docs[lang]):
                place = dict(zip(terms, range(len(terms)))).__getitem__
                at = np.concatenate([np.fromiter(map(place, n), np.int32, len(n)) for n in sources.values()])
                order = np.argsort(at, kind="stable")
                starts = np.append(0, np.cumsum(np.bincount(at))).astype(np.int32)
                n = np.concatenate([np.fromiter(n.values(), np.int64, len(n)) for n in sources.values()])[order]
                source = np.repeat(np.arange(len(sources)), [len(n) for n in sources.values()])[order]
                by_source = pa.StructArray.from_arrays([pa.array(list(sources), pa.string()).take(pa.array(source)), pa.array(n)], ["source", "n"])
                columns = {
                    "lang": pa.array([lang] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()).cast(pa.string()),
                    "n": pa.array(np.add.reduceat(n, starts[:-1])),
                    "docs": pa.array(np.fromiter(docs[lang].values(), np.int64, len(terms))),
                    "by_source": pa.ListArray.from_arrays(pa.array(starts), by_source),
                }
                yield pa.record_batch(list(columns.values()), names=list(columns))
        found.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = terms_of(text)
            found.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
            docs.setdefault(lang, Counter()).update(set(terms))
        if sum(len(n) for sources in found.values() for n in sources.values()) > COUNTED_TERMS:
            yield from counts()
    yield from counts()


def kept_terms(counts: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Keep the terms in at least ``least_docs`` documents of a language.

    Returns the counts with their final digests, the kept (lang, digest, n), and the term of
    each kept digest. Digests that stand for several terms are replaced until none does.
    """
    turn = 0
    while True:
        sums = counts.groupBy("lang", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        kept = settle(sums.where(F.col("docs") >= least_docs).drop("docs"))
        known = counts.select("lang", "digest", "term").join(kept.select("lang", "digest"), ["lang", "digest"], "left_semi")
        known = known.select("digest", "term").distinct()  # terms are grouped by hash, but compared only after a sort
        terms = settle(known.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
        shared = terms.where("term <> last").select("digest", F.lit(True).alias("shared"))
        if shared.isEmpty():
            return counts, kept, terms.drop("last")
        turn += 1
        new = F.when(F.col("shared"), F.xxhash64("term", F.lit(turn))).otherwise(F.col("digest"))
        counts = settle(counts.join(shared, "digest", "left").withColumn("digest", new).drop("shared"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * terms)), exact for every count."""
    exact = lambda column: column.cast("decimal(27,0)")
    return F.call_function("div", (exact(n) + 2) * F.lit(SCALE), exact(total) + exact(terms) * 2) + 1


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def add_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum the distances of all pairs of sources over the terms of a task.

    A row is a term: the places and shares of the sources that hold it, and the share
    that each source of the language gives to a term it lacks.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            absent = np.asarray(rows["absent"].iloc[0], np.int64)
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            shares = np.tile(absent, (len(rows), 1))
            row = np.repeat(np.arange(len(rows)), [len(at) for at in rows["at"]])
            shares[row, np.concatenate(rows["at"].to_list())] = np.concatenate(rows["p"].to_list())
            for i in range(len(absent) - 1):
                own, others = shares[:, i : i + 1], shares[:, i + 1 :]
                total[i, i + 1 :] += ((own - others) ** 2 // (own + others)).sum(axis=0)
    for lang, total in sums.items():
        i, j = np.triu_indices(len(total), 1)
        yield pd.DataFrame({"lang": lang, "i": i, "j": j, "value": total[i, j]})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, digest_bits: int = 64) -> DataFrame:
    """Compare the term shares of every (lang, source) group of ``docs``.

    A language keeps the terms in at least ``least_docs`` of its documents. A group's share
    of a term is smoothed by two occurrences and counted in billionths; the distance of two
    shares p and q is floor((p - q)^2 / (p + q)). Returns lang, source, part, item, value and
    rank. In part ``pair`` the items are the other sources of the language, ranked by the
    sum of distances over all kept terms. In part ``term`` they are the ``top`` terms
    that the group uses more than its language does, ranked by distance. Equal values are
    ranked by item.

    Null lang, source and text count as empty. Groups without terms are compared too; a
    language without kept terms gives pairs of value 0; an empty table gives no rows; repeated
    rows count each time; other columns are ignored. Sources are compared in a matrix per
    language and task, so their number must suit one, like the pairs asked for.
    """
    spark = docs.sparkSession
    hand_over_few_texts(spark)
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*GROUP, "text")))
    counts = texts.mapInArrow(count_terms, "lang string, term string, n long, docs long, by_source array<struct<source: string, n: long>>")
    counts = settle(counts.withColumn("digest", F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits)))
    counts, kept, terms = kept_terms(counts, least_docs)

    own = counts.select("lang", "digest", "by_source").join(kept.select("lang", "digest"), ["lang", "digest"], "left_semi")
    own = settle(own.select("lang", "digest", F.inline("by_source")).groupBy(*GROUP, "digest").agg(F.sum("n").alias("n")))
    of_lang = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    totals = texts.select(*GROUP).distinct().join(own.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
    by_source = Window.partitionBy("lang").orderBy("source")
    groups = settle(
        totals.join(of_lang, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("at", F.row_number().over(by_source) - 1)
    )
    shares = own.join(groups, GROUP).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))

    absent = groups.where("terms > 0").select("lang", F.struct("at", share(F.lit(0), F.col("total"), F.col("terms")).alias("p")).alias("absent"))
    absent = absent.groupBy("lang").agg(F.sort_array(F.collect_list("absent"))["p"].alias("absent"))
    by_term = shares.groupBy("lang", "digest").agg(F.collect_list(F.struct("at", "p")).alias("found"))
    rows = by_term.join(absent, "lang").select("lang", F.col("found.at").alias("at"), F.col("found.p").alias("p"), "absent")
    sums = rows.mapInPandas(add_pairs, "lang string, i int, j int, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    both = sums.unionByName(sums.select("lang", F.col("i").alias("j"), F.col("j").alias("i"), "value"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("at").alias("j"))
    pairs = groups.select(*GROUP, F.col("at").alias("i")).join(other, "lang").where("i <> j").join(both, ["lang", "i", "j"], "left")
    pairs = pairs.select(*GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    usual = kept.select("lang", "digest", F.col("n").alias("lang_n"))
    q = share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    marked = shares.join(usual, ["lang", "digest"]).withColumn("q", q).where("p > q")
    marked = marked.select(*GROUP, "digest", distance(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    marked = marked.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    marked = marked.join(terms, "digest").select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")

    ranked = F.row_number().over(Window.partitionBy(*GROUP, "part").orderBy(F.desc("value"), "item"))
    found = pairs.unionByName(marked).withColumn("rank", ranked)
    return found.where((F.col("part") == "pair") | (F.col("rank") <= top))
