"""A corpus cleaned and packed for training, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame; the folder holds the
labels and the benchmark. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordlake.llm.contamination import drop_contaminated
from ordlake.llm.credentials import redact_secrets
from ordlake.llm.packing import pack_documents
from ordlake.llm.quality import learn_quality
from ordlake.llm.queries import held_out
from ordlake.llm.simhash import drop_near_duplicates
from ordlake.llm.tables import table
from ordlake.session import checkpoint_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the nearest labelled texts vote to be of low quality."""
    labels = table(spark, folder, "labels").where(~held_out())
    return docs.where(learn_quality(docs, labels)("text") >= 0.5)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, folder, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near-duplicates", keep_distinct_texts),
    ("benchmark leaks", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        path = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
