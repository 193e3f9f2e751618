"""One current version of every order, kept while orders and corrections stream in.

Each micro-batch stores the newest version of the orders it brings. Every 16 stored batches
are merged into one part, every 16 such parts into a larger one, and so on. Reading merges
the few parts that are left, a version is rewritten only once per level, and there is no
state that a lateness limit would have to bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake import schemas
from ordlake.plans.changes import VERSION
from ordlake.sources.lake import names_in

ORDER_COLUMNS = schemas.PEDIDOS_CORE.fieldNames() + [schemas.PARTITION, "recebido_em"]
FAN_IN = 16


def newest_versions(orders: DataFrame) -> DataFrame:
    """Per order id its latest arrival; ties go to the greater landing date, then the other columns."""
    newest = orders.where("pedido_id is not null").groupBy("pedido_id").agg(F.max(F.struct(*VERSION)).alias("newest"))
    return newest.select("pedido_id", "newest.*").select(*ORDER_COLUMNS)


class CurrentOrders:
    """``foreachBatch`` sink that keeps current orders under ``folder``.

    A batch that is repeated after a restart replaces its own parts, so nothing is lost or
    counted twice. Merged parts stay beside the larger ones; readers leave them out.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in

    def part(self, first: int, batches: int) -> str:
        return f"{self.folder}/batches={batches}/first={first}"

    def complete(self, first: int, batches: int) -> bool:
        return "_SUCCESS" in names_in(self.spark, self.part(first, batches))

    def __call__(self, orders: DataFrame, batch: int) -> None:
        newest_versions(orders).write.mode("overwrite").parquet(self.part(batch, 1))
        size, seen = self.fan_in, batch + 1
        while seen % size == 0:
            smaller = [self.part(first, size // self.fan_in) for first in range(seen - size, seen, size // self.fan_in)]
            newest_versions(self.spark.read.parquet(*smaller)).write.mode("overwrite").parquet(self.part(seen - size, size))
            size *= self.fan_in

    def parts(self) -> list[str]:
        """The fewest complete parts that hold every batch."""
        stored = [int(name.removeprefix("first=")) for name in names_in(self.spark, f"{self.folder}/batches=1")]
        seen = max((first + 1 for first in stored if self.complete(first, 1)), default=0)
        found, first = [], 0
        while first < seen:
            size = 1
            while first % (size * self.fan_in) == 0 and first + size * self.fan_in <= seen:
                size *= self.fan_in
            while size > 1 and not self.complete(first, size):  # a stopped merge
                size //= self.fan_in
            found.append(self.part(first, size))
            first += size
        return found

    def orders(self) -> DataFrame:
        if parts := self.parts():
            return newest_versions(self.spark.read.parquet(*parts))
        types = {f.name: f.dataType for f in schemas.with_partition(schemas.PEDIDOS).fields}
        return self.spark.createDataFrame([], ", ".join(f"{c} {types[c].simpleString()}" for c in ORDER_COLUMNS))
