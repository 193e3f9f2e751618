"""Raw CSV files with damaged lines: good lines become rows, bad ones are set aside.

The strict reader (:func:`ordlake.sources.lake.read_csv_partitioned`) stops at the first bad
line. This one goes on and keeps every bad line's text, file and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordlake import schemas
from ordlake.session import fresh_folder
from ordlake.sinks import lake_writer
from ordlake.sources.lake import CSV_READ_OPTIONS, RAW_SCHEMAS, Lake, folders_by_header, header_positions

DATE = schemas.PARTITION
FIELD_COUNT, FIELD_TYPE = "campos", "tipo"
BAD_LINE = "__bad_line"
TOLERANT = CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BAD_LINE}
#: Options that apply to whole files, not to the text of one record.
OF_FILES = ("header", "enforceSchema", "multiLine", "encoding")


def judge_lines(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """One row per data line of a raw table: its values, or its text and what is wrong with it.

    ``motivo`` is ``campos`` if the line has more or fewer fields than its header, ``tipo`` if
    a field doesn't fit its column's type, null for a good line. Store the result before
    selecting columns: Spark judges only those fields of a line that a query asks for.
    """
    schema = RAW_SCHEMAS[table]
    types = {f.name.lower(): f.dataType for f in schema.fields}
    bad_line = T.StructField(BAD_LINE, T.StringType())
    layouts = folders_by_header(spark, lake.raw_path(table), DATE)
    judged = []
    for header, folders in sorted(layouts.items()):
        at = header_positions(header, schema, folders[0])
        fields = [T.StructField(name, types.get(name.lower(), T.StringType())) for name in header]
        layout = T.StructType([*fields, bad_line, T.StructField(DATE, T.StringType())])
        lines = spark.read.schema(layout).options(**TOLERANT).option("basePath", lake.raw_path(table)).csv(folders)
        # Read again as text alone, only a wrong number of fields can spoil a line.
        as_text = T.StructType([*(T.StructField(f"c{i}", T.StringType()) for i in range(len(header))), bad_line])
        record_options = {k: v for k, v in TOLERANT.items() if k not in OF_FILES}
        miscounted = F.from_csv(BAD_LINE, schemas.ddl(as_text), record_options)[BAD_LINE].isNotNull()
        good = F.col(BAD_LINE).isNull()
        values = [(F.col(f"`{header[at[f.name.lower()]]}`"), f) for f in schema.fields]
        judged.append(
            lines.select(
                *(F.when(good, F.nullif(c, F.lit("")) if f.dataType == T.StringType() else c).alias(f.name) for c, f in values),
                DATE,
                F.when(~good, F.when(miscounted, FIELD_COUNT).otherwise(FIELD_TYPE)).alias("motivo"),
                F.col("_metadata.file_path").alias("arquivo_origem"),
                F.col(BAD_LINE).alias("texto"),
            )
        )
    if not judged:
        told = [T.StructField(name, T.StringType()) for name in (DATE, "motivo", "arquivo_origem", "texto")]
        return spark.createDataFrame([], T.StructType([*schema.fields, *told]))
    out = judged[0]
    for more in judged[1:]:
        out = out.unionByName(more)
    return out


def set_damaged_lines_aside(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Judge the lines of a raw table and store the bad ones in the lake's quarantine.

    The files are parsed once. Bad lines go to ``quarantine/<table>_linhas`` by date, with file,
    reason and text, in place of what an earlier run set aside. Returns all lines as judged.
    """
    stored = fresh_folder(spark, f"{table}-lines")
    judge_lines(spark, lake, table).write.parquet(stored)
    lines = spark.read.parquet(stored)
    bad = lines.where("motivo is not null").select("arquivo_origem", "motivo", "texto", F.col(DATE).alias(schemas.QUARANTINE_PARTITION))
    dates = lake.raw_dates(spark, table)
    lake_writer.replace_dates(
        bad, lake.damaged_lines_path(table), schemas.QUARANTINE_PARTITION, "json", dates, lake_writer.JSON_WRITE_OPTIONS
    )
    return lines
