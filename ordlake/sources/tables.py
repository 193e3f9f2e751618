"""Snapshot tables that carry their landing date as a column.

A table here is any DataFrame with an ``ingest_date`` text column: the raw
Parquet exports of the shop, or a landed lake folder read back with its
partition column. "Newest snapshot" means the greatest ``ingest_date``,
compared as text (ISO dates sort by date).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas

TABLE_NAMES = ("pedidos", "clientes", "produtos")
DIMENSIONS = {"clientes": schemas.CLIENTES, "produtos": schemas.PRODUTOS}


def read_parquet_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def newest_date(df: DataFrame, column: str = schemas.PARTITION) -> str | None:
    """Greatest value of ``column`` (one scalar aggregate), or None for an empty table."""
    return df.agg(F.max(column).alias("d")).first()["d"]


def dates_of(df: DataFrame, column: str = schemas.PARTITION) -> list[str]:
    """Distinct non-null values of a date column, ascending (bounded by the calendar)."""
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def at_date(df: DataFrame, date: str, column: str = schemas.PARTITION) -> DataFrame:
    """Rows of one snapshot, filtered on the (pushed-down) date column."""
    return df.where(F.col(column) == F.lit(date))


@dataclass
class OrderSources:
    """The three raw tables of a run: orders, customers and products."""

    pedidos: DataFrame
    clientes: DataFrame
    produtos: DataFrame
    # The lake the tables were read from; its folder names give dates without reading rows.
    lake: object | None = None

    @classmethod
    def from_parquet_dir(cls, spark: SparkSession, tables_dir: str) -> "OrderSources":
        """The three tables of a folder."""
        return cls(*(read_parquet_table(spark, tables_dir, name) for name in TABLE_NAMES))

    @classmethod
    def from_lake(cls, spark: SparkSession, lake) -> "OrderSources":
        """The landed raw CSV layer of a lake, every date, with ``ingest_date`` as text."""
        return cls(*(lake.read_raw(spark, n) for n in TABLE_NAMES), lake=lake)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dates(self, name: str) -> list[str]:
        """Landing dates of a table, ascending: folder names in a lake, else a distinct scan."""
        if self.lake is not None:
            return self.lake.raw_dates(self.table(name).sparkSession, name)
        return dates_of(self.table(name))

    def newest(self, name: str) -> str | None:
        """Newest landing date of a table (folder listing in a lake, else one aggregate)."""
        if self.lake is not None:
            found = self.dates(name)
            return found[-1] if found else None
        return newest_date(self.table(name))

    def as_of(self, date: str) -> "OrderSources":
        """The same orders with only the customer and product snapshots known on ``date``."""
        known = F.col(schemas.PARTITION) <= F.lit(date)
        return OrderSources(self.pedidos, self.clientes.where(known), self.produtos.where(known))

    def newest_dimension(self, name: str) -> DataFrame:
        """Customers or products at their newest snapshot, without the date column."""
        columns, date, df = DIMENSIONS[name].fieldNames(), self.newest(name), self.table(name)
        if date is None:
            return df.select(*columns).limit(0)
        if self.lake is not None:  # only the newest folder is listed and read
            return self.lake.read_raw(df.sparkSession, name, date).select(*columns)
        return at_date(df, date).select(*columns)

    def newest_dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Customers and products, each at its own newest snapshot."""
        return self.newest_dimension("clientes"), self.newest_dimension("produtos")


def newest_snapshot(df: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of the greatest ``ingest_date``, keeping ``columns``.

    The date is resolved first (one small aggregate), so the scan of the rows
    gets a literal filter that Parquet can push down.
    """
    d = newest_date(df)
    if d is None:
        return df.select(*columns).limit(0)
    return at_date(df, d).select(*columns)
