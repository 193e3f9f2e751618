"""Partner CSV uploads: ingest, validation report, duplicates, quality and sales.

The uploads table holds one row per uploaded file (path, landing date,
upload time, whole text). Parsing is per row, with the uploads dealt out over
the tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.operators import partner, quality
from ordlake.operators.enrich import COPIES, counted_silver_rows
from ordlake.operators.metrics import EXACT, exact_sales, orders_count, units_sum
from ordlake.functions.money import round_money, to_double
from ordlake.plans.daily import open_lake
from ordlake.plans.silver import judge_orders
from ordlake.session import fresh_folder
from ordlake.sinks import lake_writer
from ordlake.sources.lake import Lake
from ordlake.sources.tables import OrderSources, dates_of, read_parquet_table

PARTNER_ORDER_COLUMNS = ["caminho", "linha"] + schemas.PEDIDOS_CORE.fieldNames() + [schemas.PARTITION]


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet_table(spark, tables_dir, "arquivos_pedidos").select(
        *schemas.ARQUIVOS.fieldNames()
    )


def accepted_partner_orders(files: DataFrame) -> DataFrame:
    """Order rows from accepted lines of first uploads (re-uploads read once).

    Lines are kept only when their upload is the first with its text.
    """
    return partner.accepted_orders(partner.keep_first_uploads(partner.parse_lines(files), files))


class PartnerIngest:
    """Parse uploads into the lake: accepted orders, rejected lines and rejected files."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.lake = lake

    @property
    def orders_path(self) -> str:
        return f"{self.lake.root}/raw/parceiros_pedidos"

    @property
    def rejected_lines_path(self) -> str:
        return f"{self.lake.root}/quarantine/parceiros_linhas"

    @property
    def rejected_files_path(self) -> str:
        return f"{self.lake.root}/quarantine/parceiros_arquivos"

    def run(self, files: DataFrame) -> DataFrame:
        """Parse ``files``; write accepted orders and both quarantines; return the orders."""
        dates = dates_of(files)
        # Each text is hashed once; re-uploads, the few, are left out before anything is parsed.
        repeated = fresh_folder(self.spark, "repeated-uploads")
        partner.upload_status(files).where("reenvio").select("caminho").write.parquet(repeated)
        firsts = files.join(self.spark.read.parquet(repeated), "caminho", "left_anti").select(*files.columns)
        lines = partner.parse_lines(firsts)
        for rows, path, fmt in (
            (partner.rejected_files(firsts), self.rejected_files_path, "json"),
            (partner.rejected_lines(lines), self.rejected_lines_path, "json"),
            (partner.accepted_orders(lines), self.orders_path, "parquet"),
        ):
            lake_writer.replace_dates(rows, path, schemas.PARTITION, fmt, dates)
        return self.read_orders()

    def read_orders(self) -> DataFrame:
        return (
            self.spark.read.option("basePath", self.orders_path)
            .schema(
                "caminho string, linha bigint, pedido_id bigint, cliente_id bigint, produto_id bigint, "
                "quantidade bigint, data_pedido string, ingest_date string"
            )
            .parquet(self.orders_path)
            .select(*PARTNER_ORDER_COLUMNS)
        )


def partner_files_ingest(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Parse partner uploads into order rows, quarantining bad files and lines."""
    return PartnerIngest(spark, open_lake(spark, lake_root)).run(uploads(spark, tables_dir))


def partner_quarantine_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected partner files and lines per shop, landing date and reason (first uploads only)."""
    return partner_quarantine_of(uploads(spark, tables_dir))


def partner_quarantine_of(files: DataFrame) -> DataFrame:
    """Per (loja, ingest_date, motivo): rejected files or lines among the first uploads."""
    lines = partner.keep_first_uploads(partner.parse_lines(files), files)
    bad_lines = partner.rejected_lines(lines).select("caminho", "ingest_date", "motivo")
    bad_files = partner.keep_first_uploads(partner.rejected_files(files), files)
    rejected = bad_lines.unionByName(bad_files.select("caminho", "ingest_date", "motivo"))
    return rejected.groupBy(
        partner.shop_of(F.col("caminho")).alias("loja"), "ingest_date", "motivo"
    ).agg(F.count(F.lit(1)).alias("ocorrencias"))


def partner_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: header accepted, data lines, accepted and rejected lines, re-send flag."""
    files = uploads(spark, tables_dir)
    report = partner.file_report(files)
    status = partner.upload_status(files).select("caminho", "reenvio")
    return report.join(status, "caminho").select(
        "caminho", "cabecalho_ok", "linhas_dados", "linhas_aceitas", "linhas_rejeitadas", "reenvio"
    )


def partner_duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more uploads with identical text: first path, copies, all paths."""
    meta = partner.with_digest(uploads(spark, tables_dir)).select("caminho", "recebido_em", "__digest")
    groups = meta.groupBy("__digest").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(F.struct("recebido_em", "caminho")).alias("__first"),
        F.array_sort(F.collect_list("caminho")).alias("caminhos"),
    )
    return groups.where(F.col("__n") > 1).select(
        F.col("__first.caminho").alias("primeiro_caminho"),
        (F.col("__n") - 1).cast("bigint").alias("copias"),
        "caminhos",
    )


def stored_partner_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted partner orders, parsed once into the work folder: key joins read them several times."""
    orders = accepted_partner_orders(uploads(spark, tables_dir))
    folder = fresh_folder(spark, "partner-orders")
    orders.write.parquet(folder)
    return spark.read.schema(orders.schema).parquet(folder)


def _judged_partner_orders(spark: SparkSession, tables_dir: str):
    customers, products = OrderSources.from_parquet_dir(spark, tables_dir).newest_dimensions()
    orders = stored_partner_orders(spark, tables_dir)
    return judge_orders(orders, customers, products), customers, products


def partner_orders_quality_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted partner line with every order rule it fails (empty when valid)."""
    tagged, _, _ = _judged_partner_orders(spark, tables_dir)
    return tagged.select("caminho", "linha", quality.REASONS)


def partner_sales_by_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and sales value of valid partner orders per partner shop."""
    customers, products = OrderSources.from_parquet_dir(spark, tables_dir).newest_dimensions()
    silver = counted_silver_rows(stored_partner_orders(spark, tables_dir), customers, products)
    per_shop = silver.groupBy(partner.shop_of(F.col("caminho")).alias("loja")).agg(
        orders_count(COPIES).alias("pedidos"), units_sum(COPIES).alias("itens"), exact_sales(COPIES)
    )
    return per_shop.select(
        "loja", "pedidos", "itens", round_money(to_double(F.col(EXACT))).alias("valor_total_vendas")
    )


__all__ = [
    "PartnerIngest",
    "partner_quarantine_by_shop",
    "accepted_partner_orders",
    "partner_duplicate_uploads",
    "partner_file_report",
    "partner_files_ingest",
    "partner_orders_quality_split",
    "partner_sales_by_seller",
]
