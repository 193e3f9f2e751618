"""Writers of the lake layers.

Each write replaces the dates it writes and leaves every other date alone:
partitioned writes use dynamic partition overwrite, and a single date is
written straight to its leaf folder in overwrite mode. A date whose new
output is empty is overwritten with an empty result, so a rerun never keeps
stale files from an earlier run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake import schemas
from ordlake.sources.lake import Lake, data_files_by_date, path_exists

# CSV options that round-trip text: quotes doubled, spaces kept, null and
# empty text both written as an empty field (read back as null), timestamps
# as ISO-8601 UTC with microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


DATES_OF_A_TASK = 8  # files that a task keeps open; rows that lie together by date seldom need more


def write_partitioned(
    df: DataFrame,
    table_path: str,
    column: str,
    fmt: str,
    options: dict | None = None,
) -> None:
    """Write ``df`` under ``column=`` folders, replacing only the values present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**(options or {}))
        .partitionBy(column)
        .format(fmt)
        .save(table_path)
    )


def write_leaf(df: DataFrame, leaf: str, fmt: str, options: dict | None = None) -> None:
    """Replace one partition folder with ``df`` (which has no partition column)."""
    df.write.mode("overwrite").options(**(options or {})).format(fmt).save(leaf)


@contextmanager
def files_open_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write up to ``most`` dates side by side; only a task with more sorts its rows by date."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, most)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def replace_dates(
    df: DataFrame,
    table_path: str,
    column: str,
    fmt: str,
    dates: list[str],
    options: dict | None = None,
    keep_empty: bool = False,
    order: list[Column] | None = None,
    laid_out: bool = False,
) -> None:
    """Replace the folders of ``dates`` by the rows of ``df``, about one file per date.

    With ``order`` it is exactly one file, sorted; only for dates of few rows. Rows that are
    ``laid_out`` lie together by date already and are written where they are.
    A date without rows loses what an earlier run wrote for it. It gets a folder only if
    it had one or with ``keep_empty`` (a silver day exists even with zero rows).

    New rows are complete before any old ones go: a job that is stopped leaves each date as it
    was, or new, or, for the moment in which its folders change places, missing. It never
    leaves one empty that has rows.
    """
    spark = df.sparkSession
    before = data_files_by_date(spark, table_path, column, dates)
    if order:
        df = df.repartition(F.col(column)).sortWithinPartitions(column, *order)
    elif not laid_out:
        df = df.hint("rebalance", F.col(column))
    with files_open_at_once(spark, 0 if order else DATES_OF_A_TASK):
        write_partitioned(df, table_path, column, fmt, options)
    nothing = spark.createDataFrame([], T.StructType([f for f in df.schema if f.name != column]))
    for date, files in data_files_by_date(spark, table_path, column, dates).items():
        leaf = Lake.leaf(table_path, column, date)
        # File names are new with each write, so a date whose files stayed got no rows.
        if files and files == before[date] or keep_empty and not files and not path_exists(spark, leaf):
            write_leaf(nothing, leaf, fmt, options)


JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


def write_raw_csv(df: DataFrame, lake: Lake, table: str) -> None:
    """Land rows (with ``ingest_date``) as header CSV under ``raw/<table>/ingest_date=D/``."""
    write_partitioned(df, lake.raw_path(table), schemas.PARTITION, "csv", CSV_WRITE_OPTIONS)


def write_quarantine(df: DataFrame, lake: Lake, dates: list[str]) -> None:
    """Rejected rows with ``motivos_rejeicao`` as JSON lines under ``data=D/``.

    Nulls are written out, so every record names all columns.
    """
    replace_dates(df, lake.quarantine_path, schemas.QUARANTINE_PARTITION, "json", dates, JSON_WRITE_OPTIONS)


def write_silver(df: DataFrame, lake: Lake, dates: list[str], laid_out: bool = False) -> None:
    options = {"compression": "snappy"}
    replace_dates(df, lake.silver_path, schemas.PARTITION, "parquet", dates, options, keep_empty=True, laid_out=laid_out)


def write_gold(df: DataFrame, lake: Lake, dates: list[str], order: list[Column]) -> None:
    replace_dates(df, lake.gold_path, schemas.PARTITION, "parquet", dates, {"compression": "snappy"}, keep_empty=True, order=order)


def write_dimension_changes(df: DataFrame, lake: Lake, table: str, dates: list[str]) -> None:
    """Versions that begin or end with each snapshot; one that changes nothing gets an empty folder."""
    replace_dates(df, lake.dimension_changes_path(table), schemas.PARTITION, "parquet", dates, keep_empty=True)
