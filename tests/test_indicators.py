import math
import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.operators import indicators as ind
from bourse.plans import indicators as plans
from tests.compare import assert_same

CASES = [
    ("rsi", plans.RSI_SQL), ("atr", plans.ATR_SQL), ("bollinger", plans.BOLLINGER_SQL),
    ("macd", plans.MACD_SQL), ("moving_averages", plans.MOVING_AVERAGES_SQL),
    ("atr_spikes", plans.ATR_SPIKES_SQL), ("bollinger_signals", plans.BOLLINGER_SIGNALS_SQL),
    ("macd_signals", plans.MACD_SIGNALS_SQL), ("rsi_signals", plans.RSI_SIGNALS_SQL),
    ("sma_signals", plans.SMA_SIGNALS_SQL), ("indicator_panel", plans.INDICATOR_PANEL_SQL),
    ("equity_signal_panel", plans.EQUITY_SIGNAL_PANEL_SQL),
    ("oversold_overbought", plans.OVERSOLD_OVERBOUGHT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    df = getattr(plans, name)(spark, sf001)
    assert assert_same(df, sf001, sql) > 0


@pytest.mark.parametrize("name,sql", CASES[-2:-1], ids=["equity_signal_panel_odd"])
def test_equity_panel_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(plans, name)(spark, odd), odd, sql)


def _series(spark, closes, symbol="EUR_USD"):
    start = dt.date(2025, 1, 1)
    rows = [(symbol, start + dt.timedelta(days=i), float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, trading_date date, close_price double")


def test_small_series_values(spark):
    bars = _series(spark, [10, 11, 13, 12, 12, 15])
    rows = ind.indicator_panel(bars).orderBy("trading_date").collect()
    assert [round(r.RSI, 6) for r in rows] == [100, 100, 100, 75, 75, 85.714286]
    assert [None if r.ATR_14 is None else round(r.ATR_14, 6) for r in rows] == [None, 1, 1.5, 1.333333, 1, 1.4]
    assert [round(r.SMA_20, 6) for r in rows] == [10, 10.5, 11.333333, 11.5, 11.6, 12.166667]
    assert rows[0].Upper_Band is None and round(rows[1].Upper_Band, 6) == 11.914214
    assert [round(r.MACD, 6) for r in rows] == [0, -0.022436, -0.088186, -0.094127, -0.099048, -0.196092]
    assert [round(r.Signal_Line, 6) for r in rows] == [0, -0.011218, -0.036874, -0.051187, -0.060759, -0.083315]
    m = ind.macd(bars).orderBy("trading_date").collect()
    assert [round(r.EMA_12, 6) for r in m] == [10, 10.458333, 11.168591, 11.327586, 11.421238, 11.798532]
    assert [round(r.EMA_26, 6) for r in m] == [10, 10.480769, 11.256777, 11.421713, 11.520286, 11.994625]


def test_breakout_and_spike(spark):
    rows = ind.indicator_panel(_series(spark, [10] * 5 + [20])).orderBy("trading_date").collect()
    assert rows[5].bb_trade_signal == ind.BAND_BREAKOUT
    assert rows[5].atr_volatility_signal == ind.HIGH_VOLATILITY
    assert ind.bollinger_signals(_series(spark, [10] * 5 + [20])).count() == 5
    assert ind.atr_spikes(_series(spark, [10] * 5 + [20])).count() == 5


def test_breakdown_oversold(spark):
    rows = ind.indicator_panel(_series(spark, [10] * 5 + [5])).orderBy("trading_date").collect()
    assert rows[5].bb_trade_signal == ind.BAND_BREAKDOWN
    assert rows[5].RSI == 0 and rows[5].rsi_trade_signal == ind.OVERSOLD
    assert all(r.RSI == 100 for r in rows[:5])


def test_golden_and_death_cross(spark):
    rows = ind.sma_signals(_series(spark, [10] * 20 + [9, 12, 5])).orderBy("trading_date").collect()
    assert rows[20].sma_trade_signal is None
    assert rows[21].sma_trade_signal == ind.GOLDEN_CROSS
    assert rows[22].sma_trade_signal == ind.DEATH_CROSS


def test_long_series_keeps_every_row(spark):
    closes = [100 + (i % 7) for i in range(5000)]
    out = ind.macd(_series(spark, closes))
    assert out.count() == 5000
    assert out.where(F.col("EMA_12").isNull() | F.isnan("EMA_12")).count() == 0


def test_panel_equals_separate_views(spark, sf001):
    panel = plans.indicator_panel(spark, sf001)
    spikes = plans.atr_spikes(spark, sf001).select("symbol", "trading_date", F.col("atr_volatility_signal").alias("v"))
    joined = panel.join(spikes, ["symbol", "trading_date"], "left")
    assert joined.where(~F.col("atr_volatility_signal").eqNullSafe(F.col("v"))).count() == 0
    sma = plans.sma_signals(spark, sf001).select("symbol", "trading_date", F.col("sma_trade_signal").alias("v"))
    joined = panel.join(sma, ["symbol", "trading_date"], "left")
    assert joined.where(~F.col("sma_trade_signal").eqNullSafe(F.col("v"))).count() == 0


def test_panel_plans_one_shuffle(spark, sf001):
    plan = plans.indicator_panel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    plan = plans.equity_signal_panel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_flat_series_has_no_trend(spark):
    bars = spark.range(120).selectExpr("'EUR_USD' AS symbol", "date_add(date'2026-01-01', cast(id AS int)) AS trading_date", "1.1037D AS close_price")
    rows = ind.macd(bars).collect()
    assert {(r.MACD, r.Signal_Line, r.MACD_Signal) for r in rows} == {(0.0, 0.0, ind.BEARISH)}


def test_decaying_averages_equal_a_plain_loop_and_keep_flat_stretches_exact(spark):
    """Made-up closes that rise, stand still for 60 days and fall."""
    closes = [100 + 7.3 * math.sin(i) + i for i in range(130)] + [0.1] * 60 + [50 - i / 9 for i in range(70)]
    got = ind.moving_averages(_series(spark, closes), spans=(20, 50)).orderBy("trading_date").collect()
    for i, row in enumerate(got):
        for n in (20, 50):
            frame, rate = closes[max(0, i - n + 1) : i + 1], 1 - 2 / (n + 1)
            expected = sum(rate**j * x for j, x in enumerate(frame)) / sum(rate**j for j in range(len(frame)))
            assert math.isclose(row[f"EMA_{n}"], expected, rel_tol=1e-10)
            if len(set(frame)) == 1:
                assert row[f"EMA_{n}"] == frame[0]
