"""Runs and changes of a lake that a stop must not leave half done.

Every run notes in ``journal/`` what it is about to replace, and again when it is done. The
files are small, one pair per run. A note without its second half tells the next run
which dates may be half written.

A change whose input is the lake itself can't simply be repeated, for its input may be gone.
:func:`apply_change` writes all new rows to a folder of their own first. From the moment that
the note stands, the change will be finished: by this run, or by :func:`finish_changes` in a
later one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordlake import schemas
from ordlake.sinks import lake_writer
from ordlake.sources.lake import Lake, data_files, list_partitions, move_file, names_in, read_text, remove_folder, write_text

SILVER_RUN = "silver-run"
CHANGE = "change"

#: How each layer of a change replaces dates. ``silver_rows`` are added to the dates instead.
REPLACE: dict[str, Callable[[DataFrame, Lake, list[str]], None]] = {
    "clientes": lambda rows, lake, dates: lake_writer.write_raw_csv(rows, lake, "clientes"),
    "silver": lake_writer.write_silver,
    "quarantine": lake_writer.write_quarantine,
    "clientes_changes": lambda rows, lake, dates: lake_writer.write_dimension_changes(rows, lake, "clientes", dates),
    "produtos_changes": lambda rows, lake, dates: lake_writer.write_dimension_changes(rows, lake, "produtos", dates),
}
ADDED_SILVER = "silver_rows"


@dataclass(frozen=True)
class Journal:
    spark: SparkSession
    lake: Lake

    @property
    def folder(self) -> str:
        return f"{self.lake.root}/journal"

    def begin(self, run: str, dates: dict[str, list[str]]) -> None:
        write_text(self.spark, f"{self.folder}/{run}.begun", json.dumps(dates))

    def finish(self, run: str) -> None:
        write_text(self.spark, f"{self.folder}/{run}.done", "")

    def unfinished(self, kind: str) -> dict[str, dict[str, list[str]]]:
        """Runs of ``kind`` that began and never finished, with their dates per layer."""
        names = set(names_in(self.spark, self.folder))
        runs = sorted(n.removesuffix(".begun") for n in names if n.startswith(kind) and n.endswith(".begun"))
        return {r: json.loads(read_text(self.spark, f"{self.folder}/{r}.begun")) for r in runs if f"{r}.done" not in names}

    def staged(self, run: str, layer: str) -> str:
        return f"{self.folder}/{run}-rows/{layer}"


def new_run(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex[:12]}"


def half_written_dates(spark: SparkSession, lake: Lake) -> set[str]:
    """Dates whose silver or quarantine a stopped quality run may have left half replaced."""
    return {d for dates in Journal(spark, lake).unfinished(SILVER_RUN).values() for d in dates["silver"]}


def publish(journal: Journal, run: str, dates: dict[str, list[str]]) -> None:
    """Bring a change's stored rows into the lake; may be repeated from any point."""
    spark, lake = journal.spark, journal.lake
    # Rows are added before the layer they come from gives them up.
    for layer in sorted(dates, key=lambda name: name != ADDED_SILVER):
        staged = journal.staged(run, layer)
        if layer == ADDED_SILVER:
            # A file lies either here or in the silver date, so none of its rows counts twice.
            for date in list_partitions(spark, staged, schemas.PARTITION):
                target = Lake.leaf(lake.silver_path, schemas.PARTITION, date)
                for name in data_files(spark, leaf := Lake.leaf(staged, schemas.PARTITION, date)):
                    move_file(spark, f"{leaf}/{name}", f"{target}/{run}-{name}")
        elif dates[layer]:
            REPLACE[layer](spark.read.parquet(staged), lake, dates[layer])


def apply_change(spark: SparkSession, lake: Lake, rows: dict[str, DataFrame], dates: dict[str, list[str]]) -> str:
    """Replace ``dates`` of each layer by ``rows``, all of them even if this job is stopped.

    Layers are ``clientes`` (raw), ``silver``, ``quarantine``, and ``silver_rows`` for rows that
    are added to their silver dates. Returns the name of the change, which files of
    added rows start with.
    """
    journal, run = Journal(spark, lake), new_run(CHANGE)
    for layer, df in rows.items():
        if layer == ADDED_SILVER:
            lake_writer.write_partitioned(df.hint("rebalance", schemas.PARTITION), journal.staged(run, layer), schemas.PARTITION, "parquet")
        else:
            df.write.parquet(journal.staged(run, layer))
    journal.begin(run, dates)
    publish(journal, run, dates)
    journal.finish(run)
    remove_folder(spark, f"{journal.folder}/{run}-rows")
    return run


def finish_changes(spark: SparkSession, lake: Lake) -> list[str]:
    """Finish every change that was stopped while it replaced dates; the names of those changes."""
    journal = Journal(spark, lake)
    stopped = journal.unfinished(CHANGE)
    for run, dates in stopped.items():
        publish(journal, run, dates)
        journal.finish(run)
    return list(stopped)
