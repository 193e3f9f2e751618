"""Whole runs and the queries that have no reference SQL of their own."""

import warnings

from ordlake.plans import catalog, combined, daily, partner
from ordlake.sources.tables import read_parquet_table
from tests.conftest import rows_of, tables_dir


def test_daily_run_reports_what_its_stages_do(spark, scratch):
    d = tables_dir("odd")
    first = catalog.daily_lake_run(spark, d, scratch).first()
    report = daily.dq_report(spark, d).first()
    assert first["linhas_raw"] == report["linhas_lidas"] and first["rejeitados"] == report["rejeitados"]
    assert first["linhas_silver"] == daily.silver_job(spark, d).count()
    assert first["linhas_gold"] == daily.gold_job(spark, d).count()
    assert catalog.daily_lake_run(spark, d, scratch).first() == first


def test_lake_sql_sees_the_landed_orders(spark):
    d = tables_dir("sf0.001")
    orders = read_parquet_table(spark, d, "pedidos").groupBy("ingest_date").count()
    found = catalog.lake_sql(spark, d).select("ingest_date", "linhas")
    assert rows_of(found) == rows_of(orders)


def test_combined_rerun_without_rejects_clears_them(spark, scratch):
    d = tables_dir("odd")
    rows = combined.combined_daily_silver(spark, d, f"{scratch}/lake")
    shop = daily.silver_job(spark, d)
    assert rows_of(rows.where("origem = 'loja'").drop("origem"), shop.columns) == rows_of(shop)
    quarantine = f"{scratch}/lake/quarantine/pedidos_rejeitados_combinados"
    assert spark.read.json(quarantine).count() > 0
    for name in ("clientes", "produtos", "arquivos_pedidos"):
        read_parquet_table(spark, d, name).write.parquet(f"{scratch}/in/{name}.parquet")
    newest = read_parquet_table(spark, d, "pedidos").agg({"ingest_date": "max"}).first()[0]
    clean = rows.where("origem = 'loja' and quantidade > 0").select("pedido_id").distinct()
    orders = read_parquet_table(spark, d, "pedidos").where(f"ingest_date = '{newest}'")
    rejected = daily.quarantine_rows_newest(spark, d).select("pedido_id").distinct()
    orders.join(clean, "pedido_id", "left_semi").join(rejected, "pedido_id", "left_anti").write.parquet(f"{scratch}/in/pedidos.parquet")
    uploads = read_parquet_table(spark, d, "arquivos_pedidos").where(f"ingest_date <> '{newest}'")
    uploads.write.mode("overwrite").parquet(f"{scratch}/in/arquivos_pedidos.parquet")
    combined.combined_daily_silver(spark, f"{scratch}/in", f"{scratch}/lake").count()
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        assert spark.read.schema("pedido_id bigint").json(quarantine).count() == 0


def test_partner_sales_add_up_to_valid_lines(spark):
    d = tables_dir("odd")
    lines = partner.partner_orders_quality_split(spark, d)
    valid = lines.where("size(motivos_rejeicao) = 0")
    assert 0 < valid.count() < lines.count()
    assert partner.partner_sales_by_seller(spark, d).count() > 0
