"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation,
    and Spark plans their joins with the table's real size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_texts(docs: DataFrame, labels: DataFrame, columns: list[str], most: int, longest: int = 200_000) -> pd.DataFrame:
    """A bounded, repeatable sample of labelled texts for fitting a model on the driver.

    At most ``most`` labelled documents, chosen by a hash of doc_id; texts of over
    ``longest`` characters are not learned from. Labels that are null in any of
    ``columns`` don't count, and of a repeated doc_id one row does.
    """
    known = labels.select("doc_id", *columns).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= longest)
    found = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    return found.toPandas().sort_values("doc_id", ignore_index=True)


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Spark hand at most 1,000 rows or 64 MB at a time to Python workers in this session.

    By default it hands over 10,000 rows whatever their length, too much memory for whole texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= 1000:
        spark.conf.set(key, 1000)
