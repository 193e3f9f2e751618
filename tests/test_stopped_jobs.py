"""Jobs that are stopped leave old or new days behind, and the next run finishes them."""

import pytest

from ordlake.plans.daily import resume_after_stop
from ordlake.plans.silver import SilverJob
from ordlake.sinks import lake_writer
from ordlake.sources.lake import Lake
from tests.conftest import rows_of
from tests.edge_data import ORDERS
from tests.test_storage import shop


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call, after=False):
    """Let the ``call``-th use of a function fail, before or after it has done its work."""
    whole, calls = getattr(module, name), []

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == call and not after:
            raise Stopped
        result = whole(*args, **kwargs)
        if len(calls) == call:
            raise Stopped
        return result

    monkeypatch.setattr(module, name, stopping)


@pytest.mark.parametrize("call", [1, 2])
@pytest.mark.parametrize("after", [False, True])
def test_stopped_rerun_leaves_full_days_and_resume_finishes_it(spark, scratch, monkeypatch, call, after):
    src = shop(spark, {"2026-01-01": ORDERS, "2026-01-02": ORDERS[:3]}, ["2026-01-01"], ["2026-01-01"])
    lake = Lake(scratch)
    SilverJob(spark, src, lake).run_all()
    silver, quarantine = rows_of(lake.read_silver(spark)), rows_of(lake.read_quarantine(spark))

    # The second write of a run is that of silver, the first that of the quarantine.
    stop_at(monkeypatch, lake_writer, "write_partitioned", call, after)
    with pytest.raises(Stopped):
        SilverJob(spark, src, lake).run_for_date("2026-01-01")
    monkeypatch.undo()
    assert rows_of(lake.read_silver(spark)) == silver

    resumed = resume_after_stop(spark, src, lake)
    assert [r["ingest_date"] for r in resumed.collect()] == ["2026-01-01"]
    assert rows_of(lake.read_silver(spark)) == silver and rows_of(lake.read_quarantine(spark)) == quarantine
    assert resume_after_stop(spark, src, lake).count() == 0


def test_day_without_rows_loses_its_old_ones(spark, scratch):
    lake = Lake(scratch)
    days = {"2026-01-01": ORDERS, "2026-01-02": ORDERS}
    SilverJob(spark, shop(spark, days, ["2026-01-01"], ["2026-01-01"]), lake).run_all()
    rejected = [(1, 99, 10, 1)]
    src = shop(spark, days | {"2026-01-01": rejected}, ["2026-01-01"], ["2026-01-01"])
    SilverJob(spark, src, lake).run_for_date("2026-01-01")
    assert lake.read_silver(spark, "2026-01-01").count() == 0
    assert lake.silver_dates(spark) == ["2026-01-01", "2026-01-02"]
    assert lake.read_silver(spark, "2026-01-02").count() > 0
