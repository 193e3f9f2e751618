"""Catalog registration of the lake layers and SQL over them.

Six partitioned tables are registered over the lake folders with fixed
schemas (integers as ``bigint``): three raw CSV tables, the JSON quarantine
and the Parquet silver and gold tables. Registration is idempotent
(``IF NOT EXISTS``) and partitions are recovered from the folders; a layer
whose folder does not exist yet only produces a warning.
"""

from __future__ import annotations

import logging
import warnings
import zlib
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.session import checkpoint_root
from ordlake.sources.lake import CSV_READ_OPTIONS, Lake, path_exists

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "lake_vendas"


def _options(opts: dict[str, str]) -> str:
    return ", ".join(f"'{k}' '{v}'" if "'" not in v else f"'{k}' \"{v}\"" for k, v in opts.items())


def table_specs(lake: Lake) -> list[tuple[str, object, str, str, dict]]:
    """(name, schema, partition column, format, options) of every layer table."""
    return [
        ("raw_pedidos", schemas.PEDIDOS, schemas.PARTITION, "csv", {**CSV_READ_OPTIONS, "path": lake.raw_path("pedidos")}),
        ("raw_clientes", schemas.CLIENTES, schemas.PARTITION, "csv", {**CSV_READ_OPTIONS, "path": lake.raw_path("clientes")}),
        ("raw_produtos", schemas.PRODUTOS, schemas.PARTITION, "csv", {**CSV_READ_OPTIONS, "path": lake.raw_path("produtos")}),
        (
            "quarentena_pedidos_rejeitados",
            schemas.QUARENTENA,
            schemas.QUARANTINE_PARTITION,
            "json",
            {"mode": "FAILFAST", "path": lake.quarantine_path},
        ),
        ("silver_fato_vendas", schemas.SILVER, schemas.PARTITION, "parquet", {"path": lake.silver_path}),
        ("gold_vendas_uf_categoria", schemas.GOLD, schemas.PARTITION, "parquet", {"path": lake.gold_path}),
    ]


def create_table_sql(database: str, name: str, schema, partition: str, fmt: str, opts: dict) -> str:
    columns = schemas.ddl(schemas.with_partition(schema, partition))
    location = opts["path"]
    other = {k: v for k, v in opts.items() if k != "path"}
    options = f" OPTIONS ({_options(other)})" if other else ""
    return (
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING {fmt}{options} "
        f"PARTITIONED BY (`{partition}`) LOCATION '{location}'"
    )


def register_lake(spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE) -> list[str]:
    """Create the database and the six tables if missing, then recover their partitions.

    Returns the tables whose partitions were recovered; a missing layer
    folder is reported with a warning and left for a later run.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake.root}/_catalog/{database}.db'"
    )
    ready = []
    for name, schema, partition, fmt, opts in table_specs(lake):
        spark.sql(create_table_sql(database, name, schema, partition, fmt, opts))
        if not path_exists(spark, opts["path"]):
            msg = f"{database}.{name}: location {opts['path']} does not exist yet; partitions not recovered"
            warnings.warn(msg, stacklevel=2)
            log.warning(msg)
            continue
        spark.sql(f"ALTER TABLE `{database}`.`{name}` RECOVER PARTITIONS")
        ready.append(name)
    return ready


def catalog_summary(spark: SparkSession, lake: Lake, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per registered table: partitions registered and rows the table shows."""
    rows = []
    for name, *_ in table_specs(lake):
        qualified = f"`{database}`.`{name}`"
        partitions = spark.sql(f"SHOW PARTITIONS {qualified}").count()
        rows.append((name, partitions, spark.table(f"{database}.{name}").count()))
    return spark.createDataFrame(rows, "tabela string, particoes bigint, linhas bigint")


def run_sql(
    spark: SparkSession,
    sql: str,
    database: str | None = None,
    warn_on_error: bool = False,
) -> DataFrame | None:
    """Run SQL text against the lake tables, optionally in ``database``, and keep its result.

    The statement runs to its end here, so errors in the data count as well as errors in
    the text. On error it raises, or with ``warn_on_error`` logs a warning and returns None.
    The session's current database stays what it was.
    """
    checkpoint_root(spark)
    current = spark.catalog.currentDatabase()
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        return spark.sql(sql).checkpoint()
    except PySparkException as exc:
        if not warn_on_error:
            raise
        msg = f"query failed: {exc}"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return None
    finally:
        spark.catalog.setCurrentDatabase(current)


@dataclass(frozen=True)
class Statement:
    """One statement of a script; an error stops the script unless ``warn_on_error`` is set."""

    sql: str
    warn_on_error: bool = False


class ScriptError(RuntimeError):
    """A statement failed that must not; tells which one and why."""


def run_script(spark: SparkSession, script: list[Statement], database: str | None = None) -> DataFrame:
    """Run SQL statements one after the other and report the status and row count of each.

    Every statement runs to its end, all columns of all rows, before the next starts; results
    aren't kept. A failed one raises :class:`ScriptError`, or warns with the cause and lets
    the script go on. The session's current database is the same afterwards.
    """
    current, report = spark.catalog.currentDatabase(), []
    try:
        if database:
            spark.catalog.setCurrentDatabase(database)
        for position, statement in enumerate(script, 1):
            rows = Observation()
            try:
                result = spark.sql(statement.sql).observe(rows, F.count(F.lit(1)).alias("rows"))
                result.write.format("noop").mode("overwrite").save()
                report.append((position, "SUCCEEDED", rows.get["rows"]))
            except PySparkException as exc:
                told = f"statement {position} failed: {exc}\n{statement.sql}"
                if not statement.warn_on_error:
                    raise ScriptError(told) from exc
                warnings.warn(told, stacklevel=2)
                log.warning(told)
                report.append((position, "FAILED", None))
    finally:
        spark.catalog.setCurrentDatabase(current)
    return spark.createDataFrame(report, "posicao bigint, estado string, linhas bigint")


def catalog_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw tables, run the daily silver and gold jobs, then register the lake."""
    lake, database = build_registered_lake(spark, tables_dir)
    register_lake(spark, lake, database)
    return catalog_summary(spark, lake, database)


def build_registered_lake(spark: SparkSession, tables_dir: str) -> tuple[Lake, str]:
    """A new lake with all raw tables and the newest day's silver and gold, and its database."""
    from ordlake.plans.daily import open_lake
    from ordlake.plans.gold import GoldJob
    from ordlake.plans.landing import land_all
    from ordlake.plans.silver import SilverJob
    from ordlake.sources.tables import OrderSources

    lake = open_lake(spark, None)
    land_all(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake)
    SilverJob(spark, OrderSources.from_lake(spark, lake), lake).run_newest()
    GoldJob(spark, lake).run_newest()
    database = f"{DEFAULT_DATABASE}_{lake.root.rsplit('-', 1)[-1]}"
    register_lake(spark, lake, database)
    return lake, database


#: A look at the lake that tolerates a missing table and text where numbers are expected.
LAKE_SCRIPT_EXAMPLE = [
    Statement("SELECT * FROM raw_clientes", warn_on_error=True),
    Statement("SELECT * FROM raw_fornecedores", warn_on_error=True),
    Statement("SELECT sum(CAST(nome AS BIGINT)) FROM raw_clientes", warn_on_error=True),
    Statement("SELECT * FROM silver_fato_vendas", warn_on_error=True),
]


def lake_sql_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the example script in a new lake's database; one row per statement."""
    _, database = build_registered_lake(spark, tables_dir)
    return run_script(spark, LAKE_SCRIPT_EXAMPLE, database)


def daily_lake_run(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Run the newest day from landing to audit and return its report as one row.

    Lands the newest batch of each table, splits the orders into quarantine and silver, builds
    gold, registers the layers as tables and checks that raw = silver + quarantined rows.
    """
    from ordlake.plans.daily import open_lake
    from ordlake.plans.gold import GoldJob
    from ordlake.plans.landing import land_table
    from ordlake.plans.silver import SilverJob
    from ordlake.sources.tables import TABLE_NAMES, OrderSources, at_date

    sources, lake = OrderSources.from_parquet_dir(spark, tables_dir), open_lake(spark, lake_root)
    for name in TABLE_NAMES:
        land_table(at_date(sources.table(name), sources.newest(name)), lake, name)
    run = SilverJob(spark, OrderSources.from_lake(spark, lake), lake).run_newest()
    gold = GoldJob(spark, lake).run_newest().count()
    register_lake(spark, lake, f"{DEFAULT_DATABASE}_{zlib.crc32(lake.root.encode()):08x}")
    report = run.reports[run.dates[0]]
    counts = (report.linhas_lidas, report.quantidade_invalida, report.cliente_inexistente, report.produto_inexistente)
    balanced = report.linhas_lidas == report.linhas_silver + report.rejeitados
    row = (report.ingest_date, *counts, report.rejeitados, report.validos, report.linhas_silver, gold, run.total_valid_sales, balanced)
    return spark.createDataFrame(
        [row],
        "ingest_date string, linhas_raw bigint, quantidade_invalida bigint, cliente_inexistente bigint, "
        "produto_inexistente bigint, rejeitados bigint, validos bigint, linhas_silver bigint, linhas_gold bigint, "
        "valor_total_vendas double, bate boolean",
    )


LAKE_SQL_EXAMPLE = (
    "SELECT ingest_date, count(*) AS linhas, count(DISTINCT pedido_id) AS pedidos_distintos "
    "FROM raw_pedidos GROUP BY ingest_date"
)


def lake_sql(spark: SparkSession, tables_dir: str, sql: str = LAKE_SQL_EXAMPLE) -> DataFrame:
    """Register a freshly landed lake and run ``sql`` in its database."""
    from ordlake.plans.daily import open_lake
    from ordlake.plans.landing import land_all
    from ordlake.sources.tables import OrderSources

    lake = open_lake(spark, None)
    land_all(spark, OrderSources.from_parquet_dir(spark, tables_dir), lake)
    database = f"{DEFAULT_DATABASE}_{lake.root.rsplit('-', 1)[-1]}"
    register_lake(spark, lake, database)
    return run_sql(spark, sql, database=database)


__all__ = ["catalog_setup", "catalog_summary", "daily_lake_run", "lake_sql", "lake_sql_script", "register_lake", "run_script", "run_sql"]
