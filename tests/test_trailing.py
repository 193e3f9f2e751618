from datetime import date, timedelta
from math import ceil

import pytest

from ordlake.plans.daily_sql import SILVER_OF_EVERY_BATCH
from ordlake.plans.trailing import summarise_days, trailing_sales_estimates
from ordlake.sources.lake import Lake
from tests.conftest import duck, rows_of, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_estimates_keep_their_error_bounds(spark, folder):
    con = duck(tables_dir(folder))
    silver = con.sql(f"SELECT ingest_date, cliente_id, valor_total FROM ({SILVER_OF_EVERY_BATCH})").fetchall()
    got = trailing_sales_estimates(spark, tables_dir(folder)).collect()
    days = {d for (d,) in con.sql("SELECT DISTINCT ingest_date FROM pedidos").fetchall()}
    assert {(r["ingest_date"], r["dias"]) for r in got} == {(d, n) for d in days for n in (7, 28)} and len(got) == 2 * len(days)
    for r in got:
        first = str(date.fromisoformat(r["ingest_date"]) - timedelta(days=r["dias"] - 1))
        period = [row for row in silver if first <= row[0] <= r["ingest_date"]]
        customers = len({c for _, c, _ in period if c is not None})
        assert abs(r["clientes"] - customers) <= (0.05 * customers if customers >= 100 else 0)
        values = sorted(v for _, _, v in period if v is not None)
        assert r["n"] == len(values)
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not values:
                assert value is None
                continue
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            wanted, allowed = ceil(q * len(values)), max(1, 0.01 * len(values))
            assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed


def test_summarising_a_day_again_doubles_nothing(spark, scratch):
    lake = Lake(scratch)
    trailing_sales_estimates(spark, tables_dir("sf0.001"), scratch)
    before = rows_of(lake.read_summaries(spark).select("ingest_date", "n"))
    summarise_days(spark, lake, lake.silver_dates(spark)[:2])
    assert rows_of(lake.read_summaries(spark).select("ingest_date", "n")) == before
