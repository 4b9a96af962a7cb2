"""Jobs applied to copies of the stored tables: writes happen, re-runs change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.plans import audits, loads
from bourse.sources.tables import open_table, read_table


def _copies(spark, root, folder, names):
    out = {}
    for n in names:
        out[n] = f"{folder}/{n}"
        read_table(spark, root, n).write.parquet(out[n])
    return out


def _keys(spark, path, keys):
    return sorted(tuple(r) for r in open_table(spark, path).select(*keys).collect())


def test_deduplicate_and_delete(spark, odd, workdir):
    t = _copies(spark, odd, workdir, ["equity_bars", "market_context"])
    before = open_table(spark, t["equity_bars"]).count()
    removed = audits.run_deduplicate_bars(spark, t["equity_bars"])
    after = open_table(spark, t["equity_bars"])
    assert removed > 0 and after.count() == before - removed
    assert after.groupBy("market", "ticker", "trading_date").count().where("count > 1").count() == 0
    assert audits.run_deduplicate_bars(spark, t["equity_bars"]) == 0
    report = audits.delete_context_day(spark, odd).first()
    assert audits.run_delete_context_day(spark, t["market_context"], dt.date(2026, 12, 18)) == report.deleted
    assert open_table(spark, t["market_context"]).count() == report.remaining


def test_conform_splits_rows(spark, odd, workdir):
    bars = read_table(spark, odd, "fx_bars")
    valid, rejected = audits.run_conform_fx_bars(spark, bars, f"{workdir}/target", f"{workdir}/quarantine")
    assert valid + rejected == bars.count()
    q = open_table(spark, f"{workdir}/quarantine")
    assert q.where(F.size("reasons") == 0).count() == 0


def test_fx_jobs(spark, odd, workdir):
    t = _copies(spark, odd, workdir, ["fx_master", "fx_bars", "responses"])
    loaded = loads.run_load_fx_history(spark, t)
    assert loaded == loads.load_fx_history(spark, odd).count()
    queued = open_table(spark, t["fx_master"]).where(F.upper("process_flag") == "Y").select("symbol").collect()
    loaded_pairs = {r.symbol for r in loads.load_fx_history(spark, odd).select("symbol").distinct().collect()}
    assert not ({r.symbol for r in queued} & loaded_pairs)
    keys = ["symbol", "trading_date"]
    loads.run_load_fx_daily(spark, t)
    once = _keys(spark, t["fx_bars"], keys)
    loads.run_load_fx_daily(spark, t)
    assert _keys(spark, t["fx_bars"], keys) == once
    assert len(once) == len(set(once))
    audits.run_repair_previous_close(spark, t["fx_bars"])
    audits.run_fill_daily_change(spark, t["fx_bars"])
    stored = open_table(spark, t["fx_bars"])
    assert stored.where(F.col("previous_close").isNotNull() & F.col("daily_change").isNull()
                        & (F.col("previous_close") != 0)).count() == 0


def test_context_and_fundamentals_jobs(spark, odd, workdir):
    t = _copies(spark, odd, workdir, ["market_context", "index_closes", "equity_master", "responses", "fundamentals"])
    first = sorted(tuple(r) for r in loads.run_load_market_context(spark, t).collect())
    again = sorted(tuple(r) for r in loads.run_load_market_context(spark, t).collect())
    assert first == again
    expected = sorted(tuple(r) for r in loads.load_market_context(spark, odd).collect())
    assert first == expected
    loads.run_repair_market_context_day(spark, t)
    report = loads.run_load_fundamentals(spark, t).collect()
    assert sum(r.loaded for r in report) == loads.load_fundamentals(spark, odd).count()
    f = open_table(spark, t["fundamentals"])
    assert f.groupBy("market", "ticker", "fetch_date").count().where("count > 1").count() == 0
