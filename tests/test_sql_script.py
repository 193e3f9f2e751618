import pytest

from ordlake.plans.catalog import ScriptError, Statement, lake_sql_script, run_script
from tests.conftest import duck, tables_dir


def test_a_script_reports_every_statement(spark):
    before = spark.catalog.currentDatabase()
    with pytest.warns(UserWarning, match="statement [23] failed"):
        rows = lake_sql_script(spark, tables_dir("odd")).orderBy("posicao").collect()
    customers = duck(tables_dir("odd")).sql("SELECT count(*) FROM clientes").fetchall()[0][0]
    assert [(r["posicao"], r["estado"]) for r in rows] == [(1, "SUCCEEDED"), (2, "FAILED"), (3, "FAILED"), (4, "SUCCEEDED")]
    assert rows[0]["linhas"] == customers and rows[1]["linhas"] is None and rows[3]["linhas"] > 0
    assert spark.catalog.currentDatabase() == before


def test_a_failure_that_must_not_happen_stops_the_script(spark):
    script = [
        Statement("CREATE OR REPLACE TEMP VIEW script_numbers AS SELECT id FROM range(5)"),
        Statement("SELECT raise_error('made up') FROM script_numbers"),
        Statement("DROP VIEW script_numbers"),
    ]
    with pytest.raises(ScriptError, match="(?s)statement 2 failed.*made up"):
        run_script(spark, script)
    assert spark.table("script_numbers").count() == 5


def test_statements_without_rows_count_none(spark):
    script = [Statement("SELECT id FROM range(5) WHERE false"), Statement("SELECT 1 AS one LIMIT 0"), Statement("SET a.b=1")]
    assert [r["linhas"] for r in run_script(spark, script).orderBy("posicao").collect()] == [0, 0, 1]
