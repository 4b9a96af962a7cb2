"""Refresh runs and load reports: their counts must agree with the tables they write."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import loads as ops
from bourse.plans import loads, refresh, universe
from bourse.sources.tables import branch_table, open_table, read_table, table_path


def _branches(spark, root, folder, *names):
    return {name: branch_table(spark, table_path(root, name), f"{folder}/{name}") for name in names}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_full_refresh_counts_what_it_writes_and_inserts_once(spark, data_dir, workdir, scale):
    root = f"{data_dir}/{scale}"
    t = _branches(spark, root, workdir, "market_context", "index_closes", "equity_master", "equity_bars", "bar_feed", "responses", "fundamentals")
    sizes = lambda: [open_table(spark, t["market_context"]).count(), *[open_table(spark, t["equity_bars"]).where(F.col("market") == m).count()
                                                                       for m in ("IN", "US")], open_table(spark, t["fundamentals"]).count()]
    before = sizes()
    first = refresh.run_full_refresh(spark, t).orderBy("position").collect()
    assert [row.stage for row in first] == ["market_context", "equity_IN", "equity_US", "fundamentals"]
    assert [row.stored_after for row in first] == [old + row.inserted for old, row in zip(before, first)] == sizes()
    assert first[1].updated == first[2].updated == 0
    assert first[1].inserted + first[2].inserted == loads.load_equity_history(spark, root).count()
    assert first[3].inserted + first[3].updated == loads.load_fundamentals(spark, root).count() > 0
    second = refresh.run_full_refresh(spark, t).orderBy("position").collect()
    assert [row.inserted for row in second] == [0] * 4 and sizes() == [row.stored_after for row in first]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_universe_refresh_adds_named_symbols_once(spark, data_dir, workdir, scale):
    root = f"{data_dir}/{scale}"
    t = _branches(spark, root, workdir, "equity_master", "responses")
    before = {row["market"]: row["count"] for row in read_table(spark, root, "equity_master").groupBy("market").count().collect()}
    missing = {row["market"]: row["count"] for row in universe.missing_symbols(spark, root).groupBy("market").count().collect()}
    report, skipped = refresh.run_refresh_universe(spark, t)
    first = {row.market: row for row in report.collect()}
    for market, row in first.items():
        assert row.missing == row.added + row.skipped == missing.get(market, 0)
        assert row.total == before.get(market, 0) + row.added
    skipped = sorted(map(tuple, skipped.collect()))
    report, again = refresh.run_refresh_universe(spark, t)
    assert all((row.added, row.missing, row.total) == (0, first[row.market].skipped, first[row.market].total) for row in report.collect())
    assert sorted(map(tuple, again.collect())) == skipped


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_load_report_agrees_with_the_loads(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    report = loads.bar_load_report(spark, root).collect()
    assert len({(row.load, row.market) for row in report}) == len(report)
    written = {"equity_incremental": loads.load_equity_incremental, "equity_history": loads.load_equity_history,
               "fx_daily": loads.load_fx_daily, "fx_history": loads.load_fx_history, "fx_range": loads.load_fx_range}
    for load, query in written.items():
        rows = [row for row in report if row.load == load]
        assert sum(row.inserted + row.updated for row in rows) == query(spark, root).count(), load
        assert all(row.empty == row.attempted - row.loaded >= 0 for row in rows)


def test_load_outcomes_on_made_up_marks(spark):
    frame = lambda rows, extra="": spark.createDataFrame(rows, f"market string, symbol string{extra}")
    got = ops.load_outcomes("x", spark.createDataFrame([("A",), ("B",)], "market string"), frame([("A", "p"), ("A", "q"), ("A", "r")]),
                            frame([("A", "p", True), ("A", "p", False), ("A", "q", False)], ", stored boolean"), frame([("A", "r"), ("A", "p")]))
    assert sorted(map(tuple, got.collect())) == [("x", "A", 3, 2, 1, 2, 1, 2), ("x", "B", 0, 0, 0, 0, 0, 0)]


def test_bad_currency_bars_are_kept_once_with_their_reason(spark, odd, workdir):
    """Made-up frames for one pair: a good bar, a close of zero and an unreadable one."""
    t = _branches(spark, odd, workdir, "fx_master", "fx_bars", "responses")
    pair = open_table(spark, t["fx_master"]).where("is_active = 'Y'").first()
    sent = dt.datetime(2026, 12, 31)
    rows = [(1, pair.vendor_symbol, "2026-12-28 00:00:00+00:00", "1", "1", "1", "1.5", "0", sent),
            (2, pair.vendor_symbol, "2026-12-29 00:00:00+00:00", "1", "1", "1", "0.0", "0", sent),
            (3, pair.vendor_symbol, "2026-12-30 00:00:00+00:00", "1", "1", "1", "NaN", "0", sent)]
    t["fx_feed"] = f"{workdir}/feed"
    spark.createDataFrame(rows, "bar_id bigint, vendor_symbol string, bar_time string, open string, high string, low string, "
                                "close string, volume string, fetched_at timestamp_ntz").write.parquet(t["fx_feed"])
    for created in (dt.datetime(2027, 1, 1), dt.datetime(2027, 1, 2)):
        loads.run_load_fx_range(spark, t, now=created)
        stored = open_table(spark, t["fx_bars"]).where((F.col("symbol") == pair.symbol) & (F.col("trading_date") == "2026-12-28")).collect()
        assert [(float(row.close_price), row.created_date) for row in stored] == [(1.5, created)]
        rejects = open_table(spark, f"{t['fx_bars']}.rejects").collect()
        assert sorted((row["load"], row["reason"]) for row in rejects) == [("range", "non_positive_close"), ("range", "null_required")]
    bars = open_table(spark, t["fx_bars"])
    assert bars.count() == bars.select("symbol", "trading_date").distinct().count()
