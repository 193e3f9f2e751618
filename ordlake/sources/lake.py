"""The layered lake on a Hadoop-compatible file system.

Layout under one root (any Hadoop URI)::

    raw/<table>/ingest_date=D/             header CSV, one folder per landing date
    quarantine/pedidos_rejeitados/data=D/  JSON lines with motivos_rejeicao
    processed/fato_vendas/ingest_date=D/   Parquet sales fact (silver)
    gold/vendas_por_uf_categoria/ingest_date=D/  Parquet metrics, one sorted file

"Newest" partitions are found by listing folder names, not by reading rows,
so an empty day still counts and no data is scanned to find it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake import schemas

FOLDER_READERS = 16  # folders listed or peeked into at a time

RAW_SCHEMAS = {
    "pedidos": schemas.PEDIDOS,
    "clientes": schemas.CLIENTES,
    "produtos": schemas.PRODUTOS,
}

# CSV options that keep text exactly: doubled quotes, no trimming, columns
# bound by header name, and a failed read instead of silently nulled numbers.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; [] if it is missing."""
    fs, hpath = _hadoop_fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Sizes in bytes of the data files in ``folder``, by name; {} if it is missing."""
    fs, hpath = _hadoop_fs(spark, folder)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    sizes = {status.getPath().getName(): status.getLen() for status in found if status.isFile()}
    return {name: size for name, size in sizes.items() if not name.startswith(("_", "."))}


def data_files_by_date(spark: SparkSession, table_path: str, column: str, dates: list[str]) -> dict[str, dict[str, int]]:
    """:func:`data_files` of each date's folder."""
    with ThreadPoolExecutor(max_workers=FOLDER_READERS) as pool:
        return dict(zip(dates, pool.map(lambda d: data_files(spark, Lake.leaf(table_path, column, d)), dates)))


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; readers see all of it or none."""
    fs, hpath = _hadoop_fs(spark, f"{path}.part")
    stream = fs.create(hpath, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    move_file(spark, f"{path}.part", path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    fs, hpath = _hadoop_fs(spark, source)
    to = _hadoop_fs(spark, target)[1]
    fs.mkdirs(to.getParent())
    if not fs.rename(hpath, to):
        raise OSError(f"can't move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself."""
    fs, hpath = _hadoop_fs(spark, folder)
    fs.delete(hpath, True)


def list_partitions(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """Values of ``column=`` sub-folders of ``table_path``, ascending; [] if it is missing.

    One metadata listing of a single directory level; the file system pages
    through entries itself, so large histories are listed completely.
    """
    fs, hpath = _hadoop_fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(unquote(name[len(prefix):]))
    return sorted(values)


def latest_partition(spark: SparkSession, table_path: str, column: str) -> str:
    """Greatest partition value by text order; ``FileNotFoundError`` when there is none."""
    values = list_partitions(spark, table_path, column)
    if not values:
        raise FileNotFoundError(f"no {column}= partition under {table_path}")
    return values[-1]


@dataclass(frozen=True)
class Lake:
    """Paths and typed readers of the lake layers under ``root``."""

    root: str

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/pedidos_rejeitados"

    def damaged_lines_path(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}_linhas"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/processed/fato_vendas"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold/vendas_por_uf_categoria"

    def run_log_path(self, run: int) -> str:
        return f"{self.root}/log/execucao={run}"

    def dimension_changes_path(self, table: str) -> str:
        return f"{self.root}/history/{table}"

    @property
    def summaries_path(self) -> str:
        return f"{self.root}/gold/resumos_diarios"

    @staticmethod
    def leaf(table_path: str, column: str, value: str) -> str:
        return f"{table_path}/{column}={value}"

    # -- partition discovery -------------------------------------------------

    def raw_dates(self, spark: SparkSession, table: str) -> list[str]:
        return list_partitions(spark, self.raw_path(table), schemas.PARTITION)

    def silver_dates(self, spark: SparkSession) -> list[str]:
        return list_partitions(spark, self.silver_path, schemas.PARTITION)

    def quarantine_dates(self, spark: SparkSession) -> list[str]:
        return list_partitions(spark, self.quarantine_path, schemas.QUARANTINE_PARTITION)

    def gold_dates(self, spark: SparkSession) -> list[str]:
        return list_partitions(spark, self.gold_path, schemas.PARTITION)

    def dimension_change_dates(self, spark: SparkSession, table: str) -> list[str]:
        return list_partitions(spark, self.dimension_changes_path(table), schemas.PARTITION)

    # -- readers -------------------------------------------------------------

    def read_raw(self, spark: SparkSession, table: str, date: str | None = None, also: tuple[Column, ...] = ()) -> DataFrame:
        """Landed CSV rows with the fixed schema and ``ingest_date`` as text.

        With ``date`` only that folder is listed and read. ``also`` adds columns made from
        those of the files, such as their ``_metadata``.
        """
        return read_csv_partitioned(
            spark, self.raw_path(table), RAW_SCHEMAS[table], schemas.PARTITION, date, also=also
        )

    def read_quarantine(self, spark: SparkSession, date: str | None = None) -> DataFrame:
        return read_json_partitioned(
            spark, self.quarantine_path, schemas.QUARENTENA, schemas.QUARANTINE_PARTITION, date
        )

    def read_silver(self, spark: SparkSession, date: str | None = None) -> DataFrame:
        return read_parquet_partitioned(
            spark, self.silver_path, schemas.SILVER, schemas.PARTITION, date
        )

    def read_silver_of_changes(self, spark: SparkSession, changes: list[str]) -> DataFrame:
        """Only the silver rows that the named changes added."""
        if not changes or not self.silver_dates(spark):
            return _empty(spark, schemas.SILVER, schemas.PARTITION)
        reader = _partitioned_reader(spark, schemas.SILVER, schemas.PARTITION).option("basePath", self.silver_path)
        return reader.option("pathGlobFilter", f"{{{','.join(changes)}}}-*").parquet(f"{self.silver_path}/{schemas.PARTITION}=*")

    def read_gold(self, spark: SparkSession, date: str | None = None) -> DataFrame:
        return read_parquet_partitioned(spark, self.gold_path, schemas.GOLD, schemas.PARTITION, date)

    def read_run_log(self, spark: SparkSession, run: int) -> DataFrame:
        return read_parquet_partitioned(spark, self.run_log_path(run), schemas.EXECUCAO, schemas.PARTITION)

    def read_dimension_changes(self, spark: SparkSession, table: str) -> DataFrame:
        return read_parquet_partitioned(
            spark, self.dimension_changes_path(table), schemas.changes_of(RAW_SCHEMAS[table]), schemas.PARTITION
        )

    def read_summaries(self, spark: SparkSession) -> DataFrame:
        return read_parquet_partitioned(spark, self.summaries_path, schemas.RESUMO, schemas.PARTITION)


def _partitioned_reader(spark: SparkSession, schema: T.StructType, column: str):
    return spark.read.schema(schemas.with_partition(schema, column))


def _empty(spark: SparkSession, schema: T.StructType, column: str) -> DataFrame:
    return spark.createDataFrame([], schemas.with_partition(schema, column))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names on the first line of a CSV file that isn't blank; () if all are."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        while line is not None and not line.strip("\ufeff \r"):
            line = reader.readLine()
    finally:
        stream.close()
    return tuple(name.strip().strip('"') for name in (line or "").strip("\ufeff\r").split(",") if line)


def folder_header(spark: SparkSession, folder: str) -> tuple[str, ...]:
    """Header of the first data file in ``folder`` that has one; () if none does."""
    fs, hpath = _hadoop_fs(spark, folder)
    for status in fs.listStatus(hpath):
        path = status.getPath()
        if status.isFile() and status.getLen() and not path.getName().startswith(("_", ".")):
            if header := csv_header(spark, path.toString()):
                return header
    return ()


def folders_by_header(spark: SparkSession, table_path: str, column: str, date: str | None = None) -> dict[tuple[str, ...], list[str]]:
    """The ``column=`` folders (or only that of ``date``) that hold rows, by the header of their files."""
    dates = list_partitions(spark, table_path, column)
    folders = [Lake.leaf(table_path, column, d) for d in dates if date is None or d == date]
    with ThreadPoolExecutor(max_workers=FOLDER_READERS) as pool:
        headers = list(pool.map(lambda folder: folder_header(spark, folder), folders))
    by_header: dict[tuple[str, ...], list[str]] = {}
    for folder, header in zip(folders, headers):
        if header:
            by_header.setdefault(header, []).append(folder)
    return by_header


def header_positions(header: tuple[str, ...], schema: T.StructType, folder: str) -> dict[str, int]:
    """Where each lower-case column name stands in ``header``; ``ValueError`` if one of ``schema`` is missing."""
    at = {name.lower(): i for i, name in enumerate(header)}
    if missing := [f.name for f in schema.fields if f.name.lower() not in at]:
        raise ValueError(f"{folder}: no column {', '.join(missing)} in the header {', '.join(header)}")
    return at


def read_csv_partitioned(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    column: str,
    date: str | None = None,
    options: dict | None = None,
    also: tuple[Column, ...] = (),
) -> DataFrame:
    """Header CSV under ``column=`` folders, columns bound by header name in any case.

    Spark's CSV reader binds columns by position, so one file of each folder
    shows the folder's layout, and folders of equal layout are read together. A
    folder that lacks a column fails the read, as does a file whose header
    differs from its folder's or a non-numeric value in a numeric column:
    nothing becomes null silently. Other columns are left out, but for those of ``also``.
    The partition column is text, so ``2026-08-03`` is never turned into a date.
    """
    opts = CSV_READ_OPTIONS | (options or {})
    by_layout = folders_by_header(spark, table_path, column, date)
    out = _empty(spark, schema, column)
    if also and not by_layout:
        out = spark.read.schema(out.schema).csv([]).select("*", *also)
    for number, (header, own) in enumerate(sorted(by_layout.items())):
        at = header_positions(header, schema, own[0])
        types = {f.name.lower(): f.dataType for f in schema.fields}
        layout = T.StructType(
            [T.StructField(name, types.get(name.lower(), T.StringType())) for name in header]
            + [T.StructField(column, T.StringType())]
        )
        df = spark.read.schema(layout).options(**opts).option("basePath", table_path).csv(own)
        bound = [(F.col(f"`{header[at[f.name.lower()]]}`"), f) for f in schema.fields]
        # Some writers quote empty text, which Spark would tell from an empty field.
        df = df.select(*[(F.nullif(c, F.lit("")) if f.dataType == T.StringType() else c).alias(f.name) for c, f in bound], column, *also)
        out = df if number == 0 else out.unionByName(df)
    return out


def read_json_partitioned(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    column: str,
    date: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """JSON records under ``column=`` folders; ``multiline`` reads one JSON array per file."""
    reader_opts = {"multiLine": "true" if multiline else "false", "encoding": "UTF-8", "mode": "FAILFAST"}
    if date is not None:
        leaf = Lake.leaf(table_path, column, date)
        if not path_exists(spark, leaf):
            return _empty(spark, schema, column)
        return spark.read.schema(schema).options(**reader_opts).json(leaf).withColumn(column, F.lit(date))
    if not list_partitions(spark, table_path, column):
        return _empty(spark, schema, column)
    return (
        _partitioned_reader(spark, schema, column)
        .options(**reader_opts)
        .option("basePath", table_path)
        .json(f"{table_path}/{column}=*")
    )


def read_parquet_partitioned(
    spark: SparkSession,
    table_path: str,
    schema: T.StructType,
    column: str,
    date: str | None = None,
) -> DataFrame:
    """Parquet under ``column=`` folders with the partition column as text."""
    if date is not None:
        leaf = Lake.leaf(table_path, column, date)
        if not path_exists(spark, leaf):
            return _empty(spark, schema, column)
        return spark.read.schema(schema).parquet(leaf).withColumn(column, F.lit(date))
    if not list_partitions(spark, table_path, column):
        return _empty(spark, schema, column)
    return (
        _partitioned_reader(spark, schema, column)
        .option("basePath", table_path)
        .parquet(f"{table_path}/{column}=*")
    )
