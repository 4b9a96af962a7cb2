"""Indicator and signal queries over the stored currency and equity bars.

Each query takes ``(spark, root)``, where ``root`` is the folder holding the stored tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL (DuckDB
dialect, tables registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import indicators as ind
from bourse.operators.bars import pair_by_position
from bourse.sources.tables import read_table

EQUITY_KEYS = ("market", "ticker")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row RSI of every stored currency bar."""
    return ind.rsi(read_table(spark, root, "fx_bars"))


def macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD from decaying-weight averages, its 9-row signal line and the level label."""
    return ind.macd(read_table(spark, root, "fx_bars"))


def bollinger(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-row Bollinger bands of every stored currency bar."""
    return ind.bollinger(read_table(spark, root, "fx_bars"))


def atr(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-row mean absolute close-to-close move of every stored currency bar."""
    return ind.atr(read_table(spark, root, "fx_bars"))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """SMA and decaying average over 200, 100, 50 and 20 rows with above/below flags."""
    return ind.moving_averages(read_table(spark, root, "fx_bars"))


def atr_spikes(spark: SparkSession, root: str) -> DataFrame:
    return ind.atr_spikes(read_table(spark, root, "fx_bars"))


def bollinger_signals(spark: SparkSession, root: str) -> DataFrame:
    return ind.bollinger_signals(read_table(spark, root, "fx_bars"))


def macd_signals(spark: SparkSession, root: str) -> DataFrame:
    return ind.macd_signals(read_table(spark, root, "fx_bars"))


def rsi_signals(spark: SparkSession, root: str) -> DataFrame:
    return ind.rsi_signals(read_table(spark, root, "fx_bars"))


def sma_signals(spark: SparkSession, root: str) -> DataFrame:
    return ind.sma_signals(read_table(spark, root, "fx_bars"))


def indicator_panel(spark: SparkSession, root: str) -> DataFrame:
    """All indicators and signal labels of each currency pair-day in one wide row."""
    return ind.indicator_panel(read_table(spark, root, "fx_bars"))


def equity_signal_panel(spark: SparkSession, root: str) -> DataFrame:
    """The indicator panel for every stored equity bar, repeats reduced to the lowest close."""
    bars = ind.lowest_close_per_day(read_table(spark, root, "equity_bars"), EQUITY_KEYS)
    return ind.indicator_panel(bars, keys=EQUITY_KEYS)


def oversold_overbought(spark: SparkSession, root: str) -> DataFrame:
    """Currency pair-days that are overbought or oversold: the RSI signal view without quiet days."""
    signals = ind.rsi_signals(read_table(spark, root, "fx_bars"))
    return signals.where(signals.rsi_trade_signal.isNotNull())


def register_views(spark: SparkSession, bars: DataFrame, prefix: str = "forex",
                   keys=("symbol",), order: str = "trading_date", price: str = "close_price") -> list[str]:
    """Expose every indicator and signal result as a temp view ``<prefix>_<name>`` for ad hoc SQL.

    Later calls replace earlier definitions. Returns the registered view names.
    """
    views = {
        "rsi": ind.rsi, "macd": ind.macd, "bollinger": ind.bollinger, "atr": ind.atr,
        "moving_averages": ind.moving_averages, "atr_spikes": ind.atr_spikes,
        "bollinger_signals": ind.bollinger_signals, "macd_signals": ind.macd_signals,
        "rsi_signals": ind.rsi_signals, "sma_signals": ind.sma_signals,
        "indicator_panel": ind.indicator_panel,
    }
    names = []
    for name, fn in views.items():
        view = f"{prefix}_{name}"
        fn(bars, keys=keys, order=order, price=price).createOrReplaceTempView(view)
        names.append(view)
    return names


def indicator_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the indicator views over the stored currency bars and query one through SQL.

    Returns the overbought/oversold listing read back through the registered ``forex_rsi_signals``
    view, which shows the views answer ad hoc SQL.
    """
    register_views(spark, read_table(spark, root, "fx_bars"))
    return spark.sql("SELECT symbol, trading_date, RSI, rsi_trade_signal FROM forex_rsi_signals "
                     "WHERE rsi_trade_signal IS NOT NULL")


# ---------------------------------------------------------------------------------------------
# Reference SQL. Written from the definitions, not from the DataFrame code: decay(N) is the
# literal sum(r^j x_j) / sum(r^j) over the frame's list of closes.


def _over(keys: str, n: int | None = None) -> str:
    frame = f" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW" if n else ""
    return f"OVER (PARTITION BY {keys} ORDER BY trading_date{frame})"


def _mean(expr: str, keys: str, n: int) -> str:
    """Mean over the last n rows, summed oldest first."""
    return f"list_avg(LIST({expr} ORDER BY trading_date) {_over(keys, n)})"


def _decay(list_col: str, n: int) -> str:
    r = 1.0 - 2.0 / (n + 1)
    return (f"(list_sum(list_transform({list_col}, lambda x, i: x * pow({r!r}, i - 1))) / "
            f"list_sum(list_transform({list_col}, lambda x, i: pow({r!r}, i - 1))))")


def _base_sql(source: str, keys: str) -> str:
    return f"""base AS (
  SELECT {keys}, trading_date, CAST(close_price AS DOUBLE) AS c,
         LAG(CAST(close_price AS DOUBLE)) {_over(keys)} AS p
  FROM {source} WHERE close_price IS NOT NULL)"""


def _rsi_sql(keys: str) -> str:
    return f"""CASE WHEN {_mean('CASE WHEN p IS NULL THEN 0.0 ELSE GREATEST(p - c, 0.0) END', keys, 14)} = 0 THEN 100.0
       ELSE 100.0 - 100.0 / (1.0 + {_mean('CASE WHEN p IS NULL THEN 0.0 ELSE GREATEST(c - p, 0.0) END', keys, 14)}
                                 / {_mean('CASE WHEN p IS NULL THEN 0.0 ELSE GREATEST(p - c, 0.0) END', keys, 14)}) END"""


RSI_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')}
SELECT symbol, trading_date, {_rsi_sql('symbol')} AS RSI FROM base"""

ATR_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')}
SELECT symbol, trading_date, {_mean('ABS(c - p)', 'symbol', 14)} AS ATR_14 FROM base"""

BOLLINGER_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')}
SELECT symbol, trading_date, c AS close_price, {_mean('c', 'symbol', 20)} AS SMA_20,
       {_mean('c', 'symbol', 20)} + 2 * STDDEV_SAMP(c) {_over('symbol', 20)} AS Upper_Band,
       {_mean('c', 'symbol', 20)} - 2 * STDDEV_SAMP(c) {_over('symbol', 20)} AS Lower_Band
FROM base"""

MACD_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')},
lists AS (
  SELECT symbol, trading_date, LIST(c ORDER BY trading_date) {_over('symbol', 12)} AS l12,
         LIST(c ORDER BY trading_date) {_over('symbol', 26)} AS l26 FROM base),
m AS (SELECT symbol, trading_date, {_decay('l12', 12)} AS EMA_12, {_decay('l26', 26)} AS EMA_26 FROM lists),
s AS (SELECT *, EMA_12 - EMA_26 AS MACD FROM m)
SELECT symbol, trading_date, EMA_12, EMA_26, MACD, {_mean('MACD', 'symbol', 9)} AS Signal_Line,
       CASE WHEN MACD > {_mean('MACD', 'symbol', 9)} THEN 'Bullish Crossover' ELSE 'Bearish Crossover' END AS MACD_Signal
FROM s"""

_MA_LISTS = ", ".join(f"LIST(c ORDER BY trading_date) {_over('symbol', n)} AS l{n}, list_avg(l{n}) AS SMA_{n}"
                      for n in (200, 100, 50, 20))
_MA_VALUES = ", ".join(f"SMA_{n}, {_decay(f'l{n}', n)} AS EMA_{n}" for n in (200, 100, 50, 20))
_MA_FLAGS = ", ".join(f"CASE WHEN close_price > SMA_{n} THEN 'Above' ELSE 'Below' END AS SMA_{n}_Flag, "
                      f"CASE WHEN close_price > EMA_{n} THEN 'Above' ELSE 'Below' END AS EMA_{n}_Flag"
                      for n in (200, 100, 50, 20))
MOVING_AVERAGES_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')},
lists AS (SELECT symbol, trading_date, c, {_MA_LISTS} FROM base),
v AS (SELECT symbol, trading_date, c AS close_price, {_MA_VALUES} FROM lists)
SELECT symbol, trading_date, close_price, SMA_200, EMA_200, SMA_100, EMA_100, SMA_50, EMA_50, SMA_20, EMA_20, {_MA_FLAGS}
FROM v"""

ATR_SPIKES_SQL = f"""WITH a AS ({ATR_SQL}),
k AS (SELECT * FROM a WHERE ATR_14 IS NOT NULL),
m AS (SELECT *, {_mean('ATR_14', 'symbol', 21)} AS atr_mean_21 FROM k)
SELECT symbol, trading_date, ATR_14, atr_mean_21,
       CASE WHEN ATR_14 > 1.5 * atr_mean_21 THEN 'High Volatility' END AS atr_volatility_signal
FROM m"""

BOLLINGER_SIGNALS_SQL = f"""WITH b AS ({BOLLINGER_SQL})
SELECT *, CASE WHEN close_price > Upper_Band THEN 'Breakout Above Upper Band (Sell Zone)'
               WHEN close_price < Lower_Band THEN 'Breakdown Below Lower Band (Buy Zone)' END AS bb_trade_signal
FROM b WHERE Upper_Band IS NOT NULL AND Lower_Band IS NOT NULL"""

MACD_SIGNALS_SQL = f"""WITH m AS ({MACD_SQL}),
l AS (SELECT symbol, trading_date, MACD, Signal_Line, LAG(MACD) {_over('symbol')} AS pm,
             LAG(Signal_Line) {_over('symbol')} AS ps FROM m)
SELECT symbol, trading_date, MACD, Signal_Line,
       CASE WHEN MACD > Signal_Line AND pm < ps THEN 'Bullish Crossover'
            WHEN MACD < Signal_Line AND pm > ps THEN 'Bearish Crossover' ELSE 'No Signal' END AS MACD_Signal
FROM l"""

RSI_SIGNALS_SQL = f"""WITH r AS ({RSI_SQL})
SELECT symbol, trading_date, RSI,
       CASE WHEN RSI < 30 THEN 'Oversold (Buy)' WHEN RSI > 70 THEN 'Overbought (Sell)' END AS rsi_trade_signal
FROM r WHERE RSI IS NOT NULL"""

SMA_SIGNALS_SQL = f"""WITH {_base_sql('fx_bars', 'symbol')},
s AS (SELECT symbol, trading_date, {_mean('c', 'symbol', 20)} AS SMA_20, {_mean('c', 'symbol', 50)} AS SMA_50 FROM base),
k AS (SELECT * FROM s WHERE SMA_20 IS NOT NULL AND SMA_50 IS NOT NULL),
l AS (SELECT *, LAG(SMA_20) {_over('symbol')} AS p20, LAG(SMA_50) {_over('symbol')} AS p50 FROM k)
SELECT symbol, trading_date, SMA_20, SMA_50,
       CASE WHEN SMA_20 > SMA_50 AND p20 < p50 THEN 'Golden Cross'
            WHEN SMA_20 < SMA_50 AND p20 > p50 THEN 'Death Cross' END AS sma_trade_signal
FROM l"""


def _panel_sql(source: str, keys: str) -> str:
    return f"""WITH {_base_sql(source, keys)},
s1 AS (
  SELECT {keys}, trading_date, c, {_rsi_sql(keys)} AS RSI,
         {_mean('c', keys, 20)} AS SMA_20,
         {_mean('c', keys, 20)} + 2 * STDDEV_SAMP(c) {_over(keys, 20)} AS Upper_Band,
         {_mean('c', keys, 20)} - 2 * STDDEV_SAMP(c) {_over(keys, 20)} AS Lower_Band,
         {_mean('ABS(c - p)', keys, 14)} AS ATR_14,
         {_mean('c', keys, 50)} AS SMA_50, {_mean('c', keys, 200)} AS SMA_200,
         LIST(c ORDER BY trading_date) {_over(keys, 12)} AS l12, LIST(c ORDER BY trading_date) {_over(keys, 26)} AS l26,
         LIST(c ORDER BY trading_date) {_over(keys, 200)} AS l200
  FROM base),
s2 AS (SELECT *, {_decay('l12', 12)} - {_decay('l26', 26)} AS MACD, {_decay('l200', 200)} AS EMA_200 FROM s1),
s3 AS (SELECT *, {_mean('MACD', keys, 9)} AS Signal_Line FROM s2),
atr_k AS (SELECT {keys}, trading_date, {_mean('ATR_14', keys, 21)} AS atr_mean FROM s3 WHERE ATR_14 IS NOT NULL),
s4 AS (
  SELECT s3.*, atr_k.atr_mean,
         LAG(MACD) OVER (PARTITION BY {', '.join('s3.' + k.strip() for k in keys.split(','))} ORDER BY s3.trading_date) AS pm,
         LAG(Signal_Line) OVER (PARTITION BY {', '.join('s3.' + k.strip() for k in keys.split(','))} ORDER BY s3.trading_date) AS ps,
         LAG(SMA_20) OVER (PARTITION BY {', '.join('s3.' + k.strip() for k in keys.split(','))} ORDER BY s3.trading_date) AS p20,
         LAG(SMA_50) OVER (PARTITION BY {', '.join('s3.' + k.strip() for k in keys.split(','))} ORDER BY s3.trading_date) AS p50
  FROM s3 LEFT JOIN atr_k USING ({keys}, trading_date))
SELECT {keys}, trading_date, c AS close_price, RSI,
       CASE WHEN RSI < 30 THEN 'Oversold (Buy)' WHEN RSI > 70 THEN 'Overbought (Sell)' END AS rsi_trade_signal,
       MACD, Signal_Line,
       CASE WHEN MACD > Signal_Line THEN 'Bullish Crossover' ELSE 'Bearish Crossover' END AS macd_level,
       CASE WHEN MACD > Signal_Line AND pm < ps THEN 'Bullish Crossover'
            WHEN MACD < Signal_Line AND pm > ps THEN 'Bearish Crossover' ELSE 'No Signal' END AS macd_cross,
       SMA_20, Upper_Band, Lower_Band,
       CASE WHEN c > Upper_Band THEN 'Breakout Above Upper Band (Sell Zone)'
            WHEN c < Lower_Band THEN 'Breakdown Below Lower Band (Buy Zone)' END AS bb_trade_signal,
       ATR_14, CASE WHEN ATR_14 > 1.5 * atr_mean THEN 'High Volatility' END AS atr_volatility_signal,
       SMA_50, SMA_200, EMA_200,
       CASE WHEN SMA_20 > SMA_50 AND p20 < p50 THEN 'Golden Cross'
            WHEN SMA_20 < SMA_50 AND p20 > p50 THEN 'Death Cross' END AS sma_trade_signal
FROM s4"""


INDICATOR_PANEL_SQL = _panel_sql("fx_bars", "symbol")

EQUITY_SIGNAL_PANEL_SQL = _panel_sql(
    "(SELECT market, ticker, trading_date, MIN(close_price) AS close_price FROM equity_bars GROUP BY ALL)",
    "market, ticker",
)

OVERSOLD_OVERBOUGHT_SQL = f"""SELECT * FROM ({RSI_SIGNALS_SQL}) WHERE rsi_trade_signal IS NOT NULL"""


def pair_with_benchmark(spark: SparkSession, root: str, ticker: str = "QXVL", benchmark: str = "sp500") -> DataFrame:
    """A stock's stored closes paired with the benchmark's closes by position, not by date."""
    stock = (read_table(spark, root, "equity_bars").where(F.col("ticker") == ticker)
             .groupBy(F.col("trading_date").alias("stock_date")).agg(F.min("close_price").alias("stock_close")))
    index = (read_table(spark, root, "index_closes")
             .where((F.col("instrument") == benchmark) & F.col("close").isNotNull())
             .groupBy(F.col("trading_date").alias("index_date"))
             .agg(F.max_by("close", F.struct("fetched_at", "close")).alias("index_close")))
    return pair_by_position(stock, index)


PAIR_WITH_BENCHMARK_SQL = """
WITH s AS (SELECT trading_date AS stock_date, MIN(close_price) AS stock_close FROM equity_bars WHERE ticker = 'QXVL' GROUP BY 1),
sp AS (SELECT *, row_number() OVER (ORDER BY stock_date) AS position FROM s),
i AS (SELECT trading_date AS index_date, close AS index_close FROM index_closes WHERE instrument = 'sp500' AND close IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trading_date ORDER BY fetched_at DESC, close DESC) = 1),
ip AS (SELECT *, row_number() OVER (ORDER BY index_date) AS position,
              AVG(index_close) OVER (ORDER BY index_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS a FROM i)
SELECT sp.position, stock_date, stock_close, index_date, index_close, CASE WHEN ip.position >= 5 THEN a END AS index_avg_5
FROM sp JOIN ip USING (position)"""


def recursive_ema_macd(spark: SparkSession, root: str) -> DataFrame:
    """MACD, its signal line and moving averages per pair and day, from the true recursive exponential average."""
    return ind.recursive_macd(read_table(spark, root, "fx_bars"))


def _recursive_average(span: int) -> str:
    share = 2.0 / (span + 1)
    return f"list_reduce(closes, lambda average, c: {share!r} * c + {1 - share!r} * average) AS EMA_{span}"


RECURSIVE_EMA_MACD_SQL = f"""
WITH l AS (SELECT symbol, trading_date, LIST(CAST(close_price AS DOUBLE) ORDER BY trading_date) {_over('symbol')} AS closes FROM fx_bars),
e AS (SELECT symbol, trading_date, {', '.join(map(_recursive_average, (12, 26, 20, 50, 100, 200)))} FROM l),
m AS (SELECT *, EMA_12 - EMA_26 AS MACD FROM e),
s AS (SELECT *, {_mean('MACD', 'symbol', 9)} AS Signal_Line FROM m)
SELECT symbol, trading_date, EMA_12, EMA_26, MACD, Signal_Line,
       CASE WHEN MACD > Signal_Line THEN 'Bullish Crossover' ELSE 'Bearish Crossover' END AS MACD_Signal, EMA_20, EMA_50, EMA_100, EMA_200
FROM s"""
