"""Orders per hour of arrival with a lateness limit, and partner uploads as a stream.

Lateness rule: each micro-batch's watermark is the greatest arrival time
seen in all *earlier* micro-batches minus the allowed delay (none for the
first batch); a row arriving before its batch's watermark is dropped and
counted in a side output. Spark's built-in watermark drops by window end
rather than by row time, so the rule is applied explicitly: as a
``foreachBatch`` processor for live streams, and as one declarative plan
when the micro-batches are known ahead (one per landing date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.functions.dates import utc_hour_start
from ordlake.operators import partner
from ordlake.sources.lake import list_partitions

BATCH = "batch_id"
HOUR = "janela_inicio"


def hour_of(ts: str) -> F.Column:
    return utc_hour_start(ts).alias(HOUR)


def late_cutoff(previous_max: F.Column, delay_hours: int) -> F.Column:
    return previous_max - F.make_interval(hours=F.lit(delay_hours))


def arrivals_per_hour_by_batch(
    df: DataFrame, batch_col: str = schemas.PARTITION, ts: str = "recebido_em", delay_hours: int = 48
) -> tuple[DataFrame, DataFrame]:
    """(rows per arrival hour, dropped rows per batch) for micro-batches given by ``batch_col``.

    The watermark table has one row per batch (bounded by the calendar), so
    ordering it in one task and broadcasting it are both safe.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(ts).alias("__max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_col, late_cutoff(F.max("__max").over(earlier), delay_hours).alias("__wm"))
    joined = df.select(batch_col, ts).join(F.broadcast(marks), batch_col)
    is_late = F.col("__wm").isNotNull() & (F.col(ts) < F.col("__wm"))
    hourly = (
        joined.where(~is_late)
        .groupBy(hour_of(ts))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    dropped = joined.where(is_late).groupBy(batch_col).agg(F.count(F.lit(1)).alias("linhas_descartadas"))
    return hourly, dropped


class ArrivalsPerHour:
    """``foreachBatch`` processor keeping per-batch outputs under ``root``.

    ``root/state/batch_id=N`` holds the batch's greatest arrival time,
    ``root/counts/batch_id=N`` its kept rows per hour and ``root/late``
    its dropped rows; a replayed batch overwrites its own folders.
    """

    def __init__(self, spark: SparkSession, root: str, ts: str = "recebido_em", delay_hours: int = 48):
        self.spark = spark
        self.root = root
        self.ts = ts
        self.delay_hours = delay_hours

    def _previous_max(self, batch_id: int):
        state = f"{self.root}/state"
        if not list_partitions(self.spark, state, BATCH):
            return None
        prev = (
            self.spark.read.schema(f"__max timestamp, {BATCH} bigint")
            .parquet(state)
            .where(F.col(BATCH) < batch_id)
            .agg(F.max("__max").alias("m"))
            .first()
        )
        return prev["m"]

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        prev = self._previous_max(batch_id)
        rows = df.select(self.ts)
        if prev is None:
            kept, late = rows, rows.limit(0)
        else:
            cutoff = late_cutoff(F.lit(prev).cast("timestamp"), self.delay_hours)
            kept, late = rows.where(F.col(self.ts) >= cutoff), rows.where(F.col(self.ts) < cutoff)
        kept.groupBy(hour_of(self.ts)).agg(F.count(F.lit(1)).alias("linhas")).write.mode("overwrite").parquet(
            f"{self.root}/counts/{BATCH}={batch_id}"
        )
        late.agg(F.count(F.lit(1)).alias("linhas_descartadas")).write.mode("overwrite").parquet(
            f"{self.root}/late/{BATCH}={batch_id}"
        )
        rows.agg(F.max(self.ts).alias("__max")).write.mode("overwrite").parquet(
            f"{self.root}/state/{BATCH}={batch_id}"
        )

    def hourly(self) -> DataFrame:
        counts = self.spark.read.schema(f"{HOUR} timestamp, linhas bigint, {BATCH} bigint").parquet(
            f"{self.root}/counts"
        )
        return counts.groupBy(HOUR).agg(F.sum("linhas").cast("bigint").alias("linhas"))

    def dropped(self) -> DataFrame:
        return self.spark.read.schema(f"linhas_descartadas bigint, {BATCH} bigint").parquet(f"{self.root}/late")


class PartnerUploadsStream:
    """``foreachBatch`` processor parsing partner uploads exactly once.

    Within a batch, identical texts keep the upload with the smallest
    (recebido_em, caminho); texts already read by an earlier batch are
    skipped using the digests each batch records under ``root/seen``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _seen_before(self, batch_id: int) -> DataFrame:
        seen = f"{self.root}/seen"
        schema = f"__digest string, {BATCH} bigint"
        if not list_partitions(self.spark, seen, BATCH):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(seen).where(F.col(BATCH) < batch_id)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        firsts = partner.with_digest(partner.first_uploads(df))
        new = firsts.join(self._seen_before(batch_id).select("__digest"), "__digest", "left_anti").persist()
        try:
            lines = partner.parse_lines(new.drop("__digest"))
            partner.accepted_orders(lines).write.mode("overwrite").parquet(f"{self.root}/orders/{BATCH}={batch_id}")
            partner.rejected_lines(lines).write.mode("overwrite").json(
                f"{self.root}/rejected_lines/{BATCH}={batch_id}"
            )
            partner.rejected_files(new).write.mode("overwrite").json(f"{self.root}/rejected_files/{BATCH}={batch_id}")
            new.select("__digest").write.mode("overwrite").parquet(f"{self.root}/seen/{BATCH}={batch_id}")
        finally:
            new.unpersist()

    def orders(self) -> DataFrame:
        schema = (
            "caminho string, linha bigint, pedido_id bigint, cliente_id bigint, produto_id bigint, "
            f"quantidade bigint, data_pedido string, ingest_date string, {BATCH} bigint"
        )
        path = f"{self.root}/orders"
        if not list_partitions(self.spark, path, BATCH):
            return self.spark.createDataFrame([], schema).drop(BATCH)
        return self.spark.read.schema(schema).parquet(path).drop(BATCH)


__all__ = ["ArrivalsPerHour", "PartnerUploadsStream", "arrivals_per_hour_by_batch"]
