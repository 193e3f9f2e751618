"""The corpus operators applied to the tables of a data folder.

Every query takes (spark, folder) and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake.llm.contamination import leaked_passages
from ordlake.llm.credentials import find_secrets, listed
from ordlake.llm.divergence import source_divergence
from ordlake.llm.licenses import license_texts
from ordlake.llm.packing import pack_documents
from ordlake.llm.phrases import collocations
from ordlake.llm.pieces import encode_texts
from ordlake.llm.quality import learn_quality
from ordlake.llm.sharding import assign_shards
from ordlake.llm.simhash import near_duplicates
from ordlake.llm.tables import table
from ordlake.llm.toxicity import toxic_texts
from ordlake.llm.vectors import near_duplicate_vectors


def held_out() -> Column:
    """Whether a document's labels are kept for testing and never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    pieces = pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "tier", "step_group"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    placed = assign_shards(table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash fingerprints at most two bits apart."""
    groups = near_duplicates(table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence text or statement."""
    return license_texts(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the basic findings, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    labels = table(spark, folder, "labels").where(~held_out())
    docs = table(spark, folder, "documents")
    scored = docs.select("doc_id", learn_quality(docs, labels)("text").alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents judged toxic, with the probability of each toxicity category."""
    labels = table(spark, folder, "labels").where(~held_out())
    return toxic_texts(table(spark, folder, "documents"), labels)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, whole or slightly edited, and where."""
    return leaked_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.95)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's SentencePiece ids, and a digest of the text decoded from them."""
    encoded = encode_texts(table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of a language's sources lie apart, and the terms that mark each source."""
    return source_divergence(table(spark, folder, "documents"), least_docs=10, top=10)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words per language that stick together most."""
    return collocations(table(spark, folder, "documents"), least=10, longest=3, top=2000)
