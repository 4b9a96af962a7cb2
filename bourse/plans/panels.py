"""Wide panels that put several stored tables side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.operators.asof import last_before
from bourse.plans.indicators import EQUITY_SIGNAL_PANEL_SQL, equity_signal_panel
from bourse.sources.tables import read_table

CONTEXT = ["vix_close", "india_vix_close", "sp500_return_1d", "nifty50_return_1d", "dxy_return_1d", "us_10y_yield_close"]
FIGURES = ["market_cap", "trailing_pe", "beta"]
STOCK = ["market", "ticker"]
READINGS = ["RSI", "macd_level", "ATR_14", "macd_cross", "rsi_trade_signal", "bb_trade_signal", "sma_trade_signal", "atr_volatility_signal"]


def equity_context_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every stored stock bar beside the market conditions and company figures already known before that day.

    Repeated bars count once, with their lowest close. The market conditions are looked up once per distinct date and joined by
    date; bars and company figures are merged on (market, ticker).
    """
    bars = (read_table(spark, root, "equity_bars").select(*STOCK, "trading_date", "close_price").repartition(*STOCK)
            .groupBy(*STOCK, "trading_date").agg(F.min("close_price").alias("close_price")))
    previous = F.lag("close_price").over(Window.partitionBy(*STOCK).orderBy("trading_date"))
    change = F.when(previous != 0, (F.col("close_price") / previous - 1) * 100)
    figures = read_table(spark, root, "fundamentals").select(*STOCK, "fetch_date", *FIGURES).repartition(*STOCK)
    panel = last_before(bars.withColumn("return_1d", change), figures, STOCK, "trading_date", "fetch_date")
    dates = read_table(spark, root, "equity_bars").select("trading_date").distinct()
    context = read_table(spark, root, "market_context").select(F.col("trading_date").alias("context_date"), *CONTEXT)
    return panel.join(last_before(dates, context, [], "trading_date", "context_date"), "trading_date", "left").select(
        *STOCK, "trading_date", "close_price", "return_1d", "context_date", *CONTEXT, "fetch_date", *FIGURES)


def stock_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Every stock of the master with its newest price, move, indicators and signals beside its sector and newest company figures.

    Signals are those of the newest day only, so a quiet day shows none. Stocks without bars or figures stay, with NULLs. The
    newest day is chosen within the panel's own partitioning, so the bars are shuffled once.
    """
    previous = F.lag("close_price").over(Window.partitionBy(*STOCK).orderBy("trading_date"))
    change = F.when(previous != 0, (F.col("close_price") / previous - 1) * 100)
    days = equity_signal_panel(spark, root).withColumn("change_pct", change)
    newest = days.groupBy(*STOCK).agg(F.max_by(F.struct("trading_date", "close_price", "change_pct", *READINGS), "trading_date").alias("day"))
    snapshots = read_table(spark, root, "fundamentals").groupBy(*STOCK).agg(F.max_by(F.struct(*FIGURES), "fetch_date").alias("figures"))
    return (read_table(spark, root, "equity_master").select(*STOCK, "company_name", "sector")
            .join(newest, STOCK, "left").join(snapshots, STOCK, "left").select(*STOCK, "company_name", "sector", "day.*", "figures.*"))


STOCK_STATUS_BOARD_SQL = f"""
WITH p AS ({EQUITY_SIGNAL_PANEL_SQL}),
d AS (SELECT *, LAG(close_price) OVER w AS before, ROW_NUMBER() OVER (PARTITION BY market, ticker ORDER BY trading_date DESC) AS age
      FROM p WINDOW w AS (PARTITION BY market, ticker ORDER BY trading_date)),
f AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY market, ticker ORDER BY fetch_date DESC NULLS LAST) AS age FROM fundamentals)
SELECT m.market, m.ticker, m.company_name, m.sector, d.trading_date, d.close_price,
       CASE WHEN before <> 0 THEN (d.close_price / before - 1) * 100 END AS change_pct,
       {', '.join('d.' + name for name in READINGS)}, {', '.join('f.' + name for name in FIGURES)}
FROM equity_master m LEFT JOIN d ON d.market = m.market AND d.ticker = m.ticker AND d.age = 1
     LEFT JOIN f ON f.market = m.market AND f.ticker = m.ticker AND f.age = 1"""

EQUITY_CONTEXT_PANEL_SQL = f"""
WITH b AS (SELECT market, ticker, trading_date, MIN(close_price) AS close_price FROM equity_bars GROUP BY ALL),
r AS (SELECT *, LAG(close_price) OVER (PARTITION BY market, ticker ORDER BY trading_date) AS p FROM b),
f AS (SELECT DISTINCT market, ticker, fetch_date, {', '.join(FIGURES)} FROM fundamentals)
SELECT r.market, r.ticker, r.trading_date, close_price, CASE WHEN p <> 0 THEN (close_price / p - 1) * 100 END AS return_1d,
       c.trading_date AS context_date, {', '.join('c.' + name for name in CONTEXT)}, f.fetch_date, {', '.join('f.' + name for name in FIGURES)}
FROM r ASOF LEFT JOIN market_context c ON r.trading_date > c.trading_date
       ASOF LEFT JOIN f ON r.market = f.market AND r.ticker = f.ticker AND r.trading_date > f.fetch_date"""
