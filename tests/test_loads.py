import pytest

from bourse.plans import loads
from tests.compare import assert_same

CASES = [
    (loads.load_equity_incremental, loads.LOAD_EQUITY_INCREMENTAL_SQL),
    (loads.load_equity_history, loads.LOAD_EQUITY_HISTORY_SQL),
    (loads.load_market_context, loads.LOAD_MARKET_CONTEXT_SQL),
    (loads.repair_market_context_day, loads.REPAIR_MARKET_CONTEXT_DAY_SQL),
    (loads.load_fx_history, loads.LOAD_FX_HISTORY_SQL),
    (loads.fundamentals_load_report, loads.FUNDAMENTALS_LOAD_REPORT_SQL),
    (loads.load_fundamentals, loads.LOAD_FUNDAMENTALS_SQL),
    (loads.load_fx_daily, loads.LOAD_FX_DAILY_SQL),
    (loads.load_equity_day, loads.LOAD_EQUITY_DAY_SQL),
    (loads.load_fx_date, loads.LOAD_FX_DATE_SQL),
    (loads.fx_daily_failures, loads.FX_DAILY_FAILURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, fn, sql):
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), root, sql)
