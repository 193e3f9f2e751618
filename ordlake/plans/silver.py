"""Raw -> Quarantine + Silver: the daily quality job and its variants.

The job judges an order batch with the three order rules against the newest
customer and product snapshots, writes the rejected rows with their reasons
to the quarantine and the enriched valid rows to the silver fact, and reports
what it did. Variants run it for the newest batch, one explicit date, every
date at once (a backfill) or only the dates that still lack silver output.

Because the dimensions are fixed for a run (each table's newest snapshot),
judging many batches together in one plan gives exactly the rows that
judging them one by one would; the backfill uses that to process all dates
in a single pass with partitioned writes instead of one job per day.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.functions.dates import iso_date_param
from ordlake.functions.money import exact_line_value, exact_sum
from ordlake.operators import quality
from ordlake.operators.enrich import counted_silver_rows, silver_rows
from ordlake.sinks import lake_writer
from ordlake.sinks.journal import SILVER_RUN, Journal, half_written_dates, new_run
from ordlake.sources.lake import Lake
from ordlake.sources.tables import OrderSources, at_date

ORDER_COLUMNS = schemas.PEDIDOS_CORE.fieldNames()
QUARANTINE_COLUMNS = schemas.QUARENTENA.fieldNames()


def judge_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame, key_source: DataFrame | None = None
) -> DataFrame:
    """Orders with ``motivos_rejeicao`` (and per-rule flags) from the three order rules.

    One row per order row: the key checks join to distinct dimension keys.
    """
    return quality.tag(orders, quality.order_rules(customers, products), key_source=key_source)


def quarantine_rows(tagged: DataFrame, date_column: str = schemas.PARTITION) -> DataFrame:
    """Rejected rows: the five order columns, the reasons and ``data`` = the batch date."""
    return quality.rejected_rows(tagged).select(
        *QUARANTINE_COLUMNS, F.col(date_column).alias(schemas.QUARANTINE_PARTITION)
    )


def silver_history(sources: OrderSources) -> DataFrame:
    """Silver rows of every order batch, judged against the newest dimensions.

    Equal, as a multiset, to the union of the per-date silver outputs of a
    backfill; used by history metrics without writing anything.
    """
    customers, products = sources.newest_dimensions()
    orders = sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    return silver_rows(orders, customers, products)


def counted_silver_history(sources: OrderSources) -> DataFrame:
    """:func:`silver_history` for metrics: equal rows once, with their number."""
    customers, products = sources.newest_dimensions()
    return counted_silver_rows(sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION), customers, products)


def quarantine_history(sources: OrderSources) -> DataFrame:
    """Quarantine rows of every order batch (see :func:`silver_history`)."""
    customers, products = sources.newest_dimensions()
    orders = sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
    return quarantine_rows(judge_orders(orders, customers, products))


@dataclass
class BatchReport:
    """What one run did for one batch date."""

    ingest_date: str
    linhas_lidas: int = 0
    quantidade_invalida: int = 0
    cliente_inexistente: int = 0
    produto_inexistente: int = 0
    rejeitados: int = 0
    validos: int = 0
    linhas_silver: int = 0
    vendas: Decimal = Decimal(0)


@dataclass
class SilverRun:
    """The dates of a run; its report is taken from what it wrote, when asked for."""

    job: SilverJob
    dates: list[str]

    @cached_property
    def reports(self) -> dict[str, BatchReport]:
        return self.job.report(self.dates)

    @property
    def total_valid_sales(self) -> float:
        """Exact decimal total of the valid sales, as the nearest double."""
        return float(sum((r.vendas for r in self.reports.values()), Decimal(0)))

    @property
    def total_valid_sales_text(self) -> str:
        text = str(Decimal(self.total_valid_sales).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        return "0.00" if text == "-0.00" else text


class SilverJob:
    """The quality job over one set of raw sources, writing into one lake."""

    def __init__(self, spark: SparkSession, sources: OrderSources, lake: Lake):
        self.spark = spark
        self.sources = sources
        self.lake = lake

    # -- date resolution -------------------------------------------------------

    def newest_batch_date(self) -> str:
        d = self.sources.newest("pedidos")
        if d is None:
            raise FileNotFoundError("no order batch to process")
        return d

    def all_batch_dates(self) -> list[str]:
        return self.sources.dates("pedidos")

    def _require_batch(self, date: str) -> None:
        iso_date_param(date)
        if at_date(self.sources.pedidos, date).limit(1).count() == 0:
            raise FileNotFoundError(f"no order batch for ingest_date={date}")

    # -- runs ------------------------------------------------------------------

    def run_newest(self) -> SilverRun:
        """Process the newest order batch (the daily job)."""
        return self.run_dates([self.newest_batch_date()])

    def run_for_date(self, date: str) -> SilverRun:
        """Reprocess one explicit batch date; validated before anything is written."""
        self._require_batch(date)
        return self.run_dates([date])

    def run_all(self) -> SilverRun:
        """Backfill: process every batch date in one pass."""
        return self.run_dates(self.all_batch_dates())

    def run_missing(self) -> SilverRun:
        """Resume: process each batch date that has no silver folder yet or that a stopped run was replacing."""
        done = set(self.lake.silver_dates(self.spark)) - half_written_dates(self.spark, self.lake)
        return self.run_dates([d for d in self.all_batch_dates() if d not in done])

    def run_dates(self, dates: list[str]) -> SilverRun:
        """Judge the batches of ``dates`` together and replace their outputs.

        A date counts as done once it has a silver folder and no run that began to replace it
        was stopped. This run settles stopped runs whose dates it covers.
        """
        if dates:
            journal, run = Journal(self.spark, self.lake), new_run(SILVER_RUN)
            stopped = journal.unfinished(SILVER_RUN)
            journal.begin(run, {"silver": dates})
            self.write_quarantine(dates)
            customers, products = self.sources.newest_dimensions()
            silver = silver_rows(self.batches(dates), customers, products, together=schemas.PARTITION)
            lake_writer.write_silver(silver, self.lake, dates, laid_out=True)
            for done in [run, *(r for r, own in stopped.items() if set(own["silver"]) <= set(dates))]:
                journal.finish(done)
        return SilverRun(self, list(dates))

    def write_quarantine(self, dates: list[str]) -> None:
        """Replace only the quarantine of ``dates``."""
        customers, products = self.sources.newest_dimensions()
        rejected = quarantine_rows(judge_orders(self.batches(dates), customers, products))
        lake_writer.write_quarantine(rejected, self.lake, dates)

    def batches(self, dates: list[str]) -> DataFrame:
        orders = self.sources.pedidos.select(*ORDER_COLUMNS, schemas.PARTITION)
        return at_date(orders, dates[0]) if len(dates) == 1 else orders.where(F.col(schemas.PARTITION).isin(dates))

    def report(self, dates: list[str]) -> dict[str, BatchReport]:
        """Rows read, failures per rule, rejected, valid and silver rows per date, from the stored layers."""
        reports = {d: BatchReport(d) for d in dates}
        if not dates:
            return reports
        failed = [
            F.count_if(F.array_contains(quality.REASONS, label)).alias(name)
            for label, name in zip(quality.ORDER_RULE_LABELS, quality.ORDER_REPORT_NAMES)
        ]
        sales = exact_sum(exact_line_value("quantidade", "preco")).alias("vendas")
        count = F.count(F.lit(1))
        for counts in (
            self.batches(dates).groupBy(schemas.PARTITION).agg(count.alias("linhas_lidas")),
            self.quarantine_for(dates).groupBy(schemas.QUARANTINE_PARTITION).agg(*failed, count.alias("rejeitados")),
            self.silver_for(dates).groupBy(schemas.PARTITION).agg(count.alias("linhas_silver"), sales),
        ):
            for date, *values in counts.collect():
                for name, value in zip(counts.columns[1:], values):
                    setattr(reports[date], name, value or 0)
        for report in reports.values():
            report.validos = report.linhas_lidas - report.rejeitados
        return reports

    # -- outputs -------------------------------------------------------------

    def silver_for(self, dates: list[str]) -> DataFrame:
        if len(dates) == 1:
            return self.lake.read_silver(self.spark, dates[0])
        return self.lake.read_silver(self.spark).where(F.col(schemas.PARTITION).isin(dates))

    def quarantine_for(self, dates: list[str]) -> DataFrame:
        if len(dates) == 1:
            return self.lake.read_quarantine(self.spark, dates[0])
        return self.lake.read_quarantine(self.spark).where(
            F.col(schemas.QUARANTINE_PARTITION).isin(dates)
        )

