"""One history of all customer and product versions, with the period in which each was valid.

A version is a distinct row; ``copias`` tells how often a snapshot holds it. Only changes are
stored: a folder per snapshot with the versions that begin there and those that end, so a
snapshot equal to the one before takes no room. Periods, and any day's snapshot, follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.functions.money import line_value
from ordlake.operators.enrich import customer_side, product_side
from ordlake.plans.daily import open_lake
from ordlake.sinks.journal import apply_change, finish_changes
from ordlake.sources.lake import Lake
from ordlake.sources.tables import DIMENSIONS, OrderSources

DATE = schemas.PARTITION
KEYS = {"clientes": "cliente_id", "produtos": "produto_id"}
FROM, UNTIL, COPIES, BEGINS = "valido_de", "valido_ate", "copias", "comeca"


def changes_between(snapshots: DataFrame, dates: list[str], version: list[str]) -> DataFrame:
    """Versions that begin or end at each of ``dates``, all but the first being judged.

    ``snapshots`` holds each version once per snapshot, with its copies. A change of their
    number ends a version and begins it anew.
    """
    spark = snapshots.sparkSession
    around = list(zip(dates, [None, *dates], [*dates[1:], None]))
    calendar = spark.createDataFrame(around, f"{DATE} string, before string, after string")
    own = Window.partitionBy(*version).orderBy(DATE)
    state = F.struct(F.col(DATE).alias("date"), COPIES)
    seen = snapshots.withColumns({"last": F.lag(state).over(own), "next": F.lead(state).over(own)}).join(F.broadcast(calendar), DATE)
    same = lambda other, date: F.coalesce((F.col(other)["date"] == F.col(date)) & (F.col(other)[COPIES] == F.col(COPIES)), F.lit(False))
    begun = seen.where(F.col("before").isNotNull() & ~same("last", "before")).select(*version, COPIES, F.lit(True).alias(BEGINS), DATE)
    ended = seen.where(F.col("after").isNotNull() & ~same("next", "after"))
    return begun.unionByName(ended.select(*version, COPIES, F.lit(False).alias(BEGINS), F.col("after").alias(DATE)))


def periods(changes: DataFrame, version: list[str]) -> DataFrame:
    """Each version's periods: from its beginning to the end that follows, null if still valid."""
    following = F.lead(DATE).over(Window.partitionBy(*version, COPIES).orderBy(DATE))
    return changes.withColumn(UNTIL, following).where(BEGINS).select(*version, COPIES, F.col(DATE).alias(FROM), UNTIL)


def read_history(spark: SparkSession, lake: Lake, table: str, known_on: str | None = None) -> DataFrame:
    """The stored versions of ``clientes`` or ``produtos``, now or as ``known_on`` a date."""
    changes = lake.read_dimension_changes(spark, table)
    known = changes if known_on is None else changes.where(F.col(DATE) <= known_on)
    return periods(known, DIMENSIONS[table].fieldNames())


def record_snapshots(spark: SparkSession, sources: OrderSources, lake: Lake, since: str | None = None) -> None:
    """Bring the stored history up to date with the snapshots that landed after its last one.

    ``since`` takes the snapshots from that date on anew, for one that landed again with
    other rows. Older snapshots aren't read: the stored versions tell what held before.
    """
    finish_changes(spark, lake)
    rows, dates = {}, {}
    for table, schema in DIMENSIONS.items():
        version, recorded = schema.fieldNames(), lake.dimension_change_dates(spark, table)
        kept = [d for d in recorded if since is None or d < since]
        new = [d for d in sources.dates(table) if not kept or d > kept[-1]]
        if not new:
            continue
        start = kept[-1] if kept else ""
        landed = sources.table(table).where(F.col(DATE).isin(new))
        counted = landed.groupBy(*version, DATE).agg(F.count(F.lit(1)).alias(COPIES))
        held = read_history(spark, lake, table, known_on=start).where(F.col(UNTIL).isNull())
        snapshots = counted.unionByName(held.select(*version, COPIES, F.lit(start).alias(DATE)))
        layer = f"{table}_changes"
        rows[layer], dates[layer] = changes_between(snapshots, [start, *new], version), sorted({*new, *recorded} - {*kept})
    if rows:
        apply_change(spark, lake, rows, dates)


def valid_on(history: DataFrame, date: str) -> DataFrame:
    """The snapshot in force on ``date``, repeated rows included."""
    valid = history.where((F.col(FROM) <= date) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > date)))
    return repeated(valid).drop(COPIES, FROM, UNTIL)


def repeated(history: DataFrame) -> DataFrame:
    """One row per copy of each version."""
    return history.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(COPIES))))


def silver_with_valid_versions(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Silver rows of all ``orders`` by the customer and product versions valid when each landed.

    ``customers`` and ``products`` are stored histories. One plan serves the whole history:
    versions are joined by key and held against their period. Orders older than the first
    snapshot find no version and give no row.
    """
    valid = orders.where(F.coalesce(F.col("quantidade") > 0, F.lit(True)))
    in_force = (F.col(FROM) <= F.col(DATE)) & (F.col(UNTIL).isNull() | (F.col(UNTIL) > F.col(DATE)))
    sides = (("cliente_id", "__ck", customer_side(customers, COPIES, FROM, UNTIL)), ("produto_id", "__pk", product_side(products, COPIES, FROM, UNTIL)))
    for order_key, key, versions in sides:
        joined = valid.join(versions, F.col(order_key).eqNullSafe(F.col(key)) & in_force)
        valid = repeated(joined).drop(key, COPIES, FROM, UNTIL)
    return valid.withColumn("valor_total", line_value("quantidade", "preco")).select(*schemas.SILVER.fieldNames(), DATE)


def dimension_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Record all snapshots of customers and products and return every version with its period."""
    lake = open_lake(spark, lake_root)
    record_snapshots(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake)
    told = {"nome": "string", "cidade": "string", "estado": "string", "categoria": "string", "preco": "double"}
    parts = []
    for table, key in KEYS.items():
        history = read_history(spark, lake, table)
        values = [(F.col(c) if c in history.columns else F.lit(None).cast(kind)).alias(c) for c, kind in told.items()]
        parts.append(history.select(F.lit(table).alias("tabela"), F.col(key).alias("chave"), *values, COPIES, FROM, UNTIL))
    return parts[0].unionByName(parts[1])
