import pytest
from pyspark.sql import functions as F

from ordlake.plans.changes_sql import SILVER_AS_EACH_BATCH_LANDED
from ordlake.plans.dimension_history import read_history, record_snapshots, silver_with_valid_versions, valid_on
from ordlake.sinks import journal
from ordlake.sources.lake import Lake, data_files_by_date
from ordlake.sources.tables import DIMENSIONS, OrderSources
from tests.conftest import duck, rows_of, sql_rows, tables_dir


@pytest.fixture(scope="module")
def sources(spark):
    return OrderSources.from_parquet_dir(spark, tables_dir("odd"))


@pytest.fixture(scope="module")
def recorded(spark, sources, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("history")))
    record_snapshots(spark, sources, lake)
    return lake


def test_every_snapshot_can_be_rebuilt(spark, sources, recorded):
    for table, schema in DIMENSIONS.items():
        for date in sources.dates(table):
            snapshot = sources.table(table).where(F.col("ingest_date") == date).select(*schema.fieldNames())
            assert rows_of(valid_on(read_history(spark, recorded, table), date)) == rows_of(snapshot)


def test_snapshots_that_land_one_by_one_give_the_same_history(spark, sources, recorded, scratch):
    lake = Lake(scratch)
    for date in sources.dates("clientes"):
        record_snapshots(spark, sources.as_of(date), lake)
    record_snapshots(spark, sources, lake)
    files = data_files_by_date(spark, lake.dimension_changes_path("clientes"), "ingest_date", sources.dates("clientes"))
    record_snapshots(spark, sources, lake)
    assert files == data_files_by_date(spark, lake.dimension_changes_path("clientes"), "ingest_date", sources.dates("clientes"))
    for table in DIMENSIONS:
        assert rows_of(read_history(spark, lake, table)) == rows_of(read_history(spark, recorded, table))


def test_a_snapshot_that_lands_again_corrected_replaces_what_it_said(spark, sources, recorded, scratch):
    lake, date = Lake(scratch), sources.dates("clientes")[1]
    wrong = F.when(F.col("ingest_date") == date, F.lit("Cidade errada")).otherwise(F.col("cidade"))
    record_snapshots(spark, OrderSources(sources.pedidos, sources.clientes.withColumn("cidade", wrong), sources.produtos), lake)
    assert rows_of(read_history(spark, lake, "clientes")) != rows_of(read_history(spark, recorded, "clientes"))
    record_snapshots(spark, sources, lake, since=date)
    assert rows_of(read_history(spark, lake, "clientes")) == rows_of(read_history(spark, recorded, "clientes"))


def test_a_stopped_update_is_finished_by_the_next(spark, sources, recorded, scratch, monkeypatch):
    lake = Lake(scratch)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setitem(journal.REPLACE, "produtos_changes", stop)
        with pytest.raises(KeyboardInterrupt):
            record_snapshots(spark, sources, lake)
    record_snapshots(spark, sources, lake)
    for table in DIMENSIONS:
        assert rows_of(read_history(spark, lake, table)) == rows_of(read_history(spark, recorded, table))


def test_orders_enriched_with_valid_versions_equal_silver_as_it_landed(spark, sources, recorded):
    silver = silver_with_valid_versions(sources.pedidos, *(read_history(spark, recorded, t) for t in ("clientes", "produtos")))
    assert rows_of(silver) == sql_rows(duck(tables_dir("odd")), SILVER_AS_EACH_BATCH_LANDED, silver.columns)
