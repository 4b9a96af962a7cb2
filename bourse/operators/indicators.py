"""Technical indicators and trade signals over daily bar series.

Every operator takes a bar DataFrame plus the names of its series key columns (``symbol`` for
currency pairs, ``market, ticker`` for equities), its order column and its price column, and
returns one row per bar (or per kept bar for the signal views) with the key and order columns
first. All windows share ``partitionBy(keys).orderBy(order)``, so a stack of indicators costs one
shuffle and one sort; the planner places every ``Window`` node on the same exchange.

Definitions (the house rules, which differ from textbook formulas):

* Frames count rows, not days, and have no warm-up: "last n rows" is the current row and up to
  n - 1 before it, so early rows use partly filled frames.
* ``decay(N)`` is a finite weighted mean over the last N closes x0..xk-1 listed oldest first,
  with weights r^j and r = 1 - 2/(N+1): the *oldest* close weighs most.
* RSI uses simple 14-row means of gains and losses (both 0 on a series' first row) and is 100
  when the mean loss is 0. ATR is the 14-row mean of absolute close-to-close moves; high and low
  are not used. The MACD signal line is a simple 9-row mean.

Daily bars per series are bounded by the calendar (about 250 a year), so partitioning by series
cannot produce an unbounded window partition no matter how many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bourse.operators.recursion import exponential_averages
from bourse.operators.sequences import SEQ

# Signal labels, exactly as the stored views spell them.
BULLISH = "Bullish Crossover"
BEARISH = "Bearish Crossover"
NO_SIGNAL = "No Signal"
OVERSOLD = "Oversold (Buy)"
OVERBOUGHT = "Overbought (Sell)"
BAND_BREAKOUT = "Breakout Above Upper Band (Sell Zone)"
BAND_BREAKDOWN = "Breakdown Below Lower Band (Buy Zone)"
HIGH_VOLATILITY = "High Volatility"
GOLDEN_CROSS = "Golden Cross"
DEATH_CROSS = "Death Cross"
ABOVE = "Above"
BELOW = "Below"

MA_SPANS = (200, 100, 50, 20)

_C = "_c"  # working column: the close as a double


def series_window(keys: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and up to n - 1 rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def with_decay_averages(df: DataFrame, w: WindowSpec, spans: Sequence[int]) -> DataFrame:
    """Add ``EMA_<n>`` = decay(n) of the close for each n: sum(r^j * x_j) / sum(r^j), oldest first, r = 1 - 2/(n+1).

    The work for a row doesn't depend on n. Rows are counted off in blocks of n, and one running sum weighs each row by its place in
    its block. The last n rows are the end of one block and the start of the next, so their sum is made of three values of the running
    sum, scaled by powers of r that never leave 0.1 to 10. Prices count as differences from the series' first close, and
    where the last n closes are equal the average is exactly that close.
    """
    c, pos = F.col(_C), F.col("_pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    names = df.columns
    df = df.select("*", (F.row_number().over(w) - 1).alias("_pos"), F.first(_C).over(upto).alias("_first"), F.lag(_C).over(w).alias("_last"))
    rate = {n: 1.0 - 2.0 / (n + 1) for n in spans}
    df = df.select("*", F.last(F.when(F.col("_last").isNull() | (c != F.col("_last")), pos), ignorenulls=True).over(upto).alias("_turn"),
                   *[F.sum((c - F.col("_first")) * F.pow(F.lit(rate[n]), pos % n)).over(upto).alias(f"_sum_{n}") for n in spans])
    df = df.select("*", *[F.last(F.when(pos % n == n - 1, F.col(f"_sum_{n}")), ignorenulls=True).over(earlier).alias(f"_block_{n}") for n in spans],
                   *[F.lag(f"_sum_{n}", n).over(w).alias(f"_start_{n}") for n in spans])
    averages = []
    for n in spans:
        averages.append(F.expr(f"""if(_pos - _turn >= least(_pos, {n - 1}), {_C}, _first + (
            (coalesce(_block_{n}, 0D) - coalesce(_start_{n}, 0D)) * pow({rate[n]!r}D, -((_pos + 1) % {n}))
            + (_sum_{n} - coalesce(_block_{n}, 0D)) * if(_pos < {n}, 1D, pow({rate[n]!r}D, {n - 1} - _pos % {n})))
            * {1 - rate[n]!r}D / (1 - pow({rate[n]!r}D, least(_pos + 1, {n}))))""").alias(f"EMA_{n}"))
    return df.select(*names, *averages)


def _prepare(bars: DataFrame, keys: Sequence[str], order: str, price: str, extra: Sequence[str] = ()) -> DataFrame:
    """Project to key, order and the double close; bars without a close have no indicator."""
    cols = [F.col(k) for k in keys] + [F.col(order)] + [F.col(e) for e in extra]
    return bars.select(*cols, F.col(price).cast("double").alias(_C)).where(F.col(_C).isNotNull())


def _with_moves(df: DataFrame, w: WindowSpec) -> DataFrame:
    prev = F.lag(_C).over(w)
    return df.withColumn("_prev", prev)


def _rsi_column(w: WindowSpec, n: int) -> Column:
    c, prev = F.col(_C), F.col("_prev")
    gain = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.greatest(c - prev, F.lit(0.0)))
    loss = F.when(prev.isNull(), F.lit(0.0)).otherwise(F.greatest(prev - c, F.lit(0.0)))
    avg_gain = F.avg(gain).over(trailing(w, n))
    avg_loss = F.avg(loss).over(trailing(w, n))
    return F.when(avg_loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss))


def _atr_column(w: WindowSpec, n: int) -> Column:
    return F.avg(F.abs(F.col(_C) - F.col("_prev"))).over(trailing(w, n))


def rsi(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
        price: str = "close_price", n: int = 14) -> DataFrame:
    """RSI with simple n-row means; 100 when the mean loss is 0."""
    w = series_window(keys, order)
    df = _with_moves(_prepare(bars, keys, order, price), w)
    return df.select(*keys, order, _rsi_column(w, n).alias("RSI"))


def atr(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
        price: str = "close_price", n: int = 14) -> DataFrame:
    """n-row mean of |close - previous close|; NULL on a series' first row."""
    w = series_window(keys, order)
    df = _with_moves(_prepare(bars, keys, order, price), w)
    return df.select(*keys, order, _atr_column(w, n).alias(f"ATR_{n}"))


def bollinger(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
              price: str = "close_price", n: int = 20, k: float = 2.0) -> DataFrame:
    """Mean +/- k sample standard deviations over the last n rows; bands NULL on the first row."""
    w = series_window(keys, order)
    df = _prepare(bars, keys, order, price)
    sma = F.avg(_C).over(trailing(w, n))
    sd = F.stddev_samp(_C).over(trailing(w, n))
    return df.select(
        *keys, order, F.col(_C).alias("close_price"), sma.alias(f"SMA_{n}"),
        (sma + F.lit(k) * sd).alias("Upper_Band"), (sma - F.lit(k) * sd).alias("Lower_Band"),
    )


def macd(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
         price: str = "close_price", fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """decay(fast) - decay(slow), its simple signal-line mean and a level label (ties are bearish)."""
    w = series_window(keys, order)
    df = _prepare(bars, keys, order, price)
    df = with_decay_averages(df, w, (fast, slow)).drop(_C)
    df = df.withColumn("MACD", F.col(f"EMA_{fast}") - F.col(f"EMA_{slow}"))
    df = df.withColumn("Signal_Line", F.avg("MACD").over(trailing(w, signal)))
    level = F.when(F.col("MACD") > F.col("Signal_Line"), F.lit(BULLISH)).otherwise(F.lit(BEARISH))
    return df.withColumn("MACD_Signal", level)


def recursive_macd(bars: DataFrame, key: str = "symbol", order: str = "trading_date", price: str = "close_price",
                   fast: int = 12, slow: int = 26, signal: int = 9, spans: Sequence[int] = (20, 50, 100, 200),
                   chunk_rows: int = 1_000_000) -> DataFrame:
    """``macd`` and longer averages from the recursive exponential average over a series' whole history."""
    w = series_window([key], order)
    rows = _prepare(bars, [key], order, price).withColumn(SEQ, F.row_number().over(w).cast("bigint"))
    df = exponential_averages(rows, key, _C, [fast, slow, *spans], chunk_rows)
    df = df.withColumn("MACD", F.col(f"EMA_{fast}") - F.col(f"EMA_{slow}"))
    df = df.withColumn("Signal_Line", F.avg("MACD").over(trailing(w, signal)))
    level = F.when(F.col("MACD") > F.col("Signal_Line"), F.lit(BULLISH)).otherwise(F.lit(BEARISH))
    return df.select(key, order, f"EMA_{fast}", f"EMA_{slow}", "MACD", "Signal_Line", level.alias("MACD_Signal"),
                     *[f"EMA_{n}" for n in spans])


def _flag(c: Column, avg: Column) -> Column:
    return F.when(c > avg, F.lit(ABOVE)).otherwise(F.lit(BELOW))


def moving_averages(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                    price: str = "close_price", spans: Sequence[int] = MA_SPANS) -> DataFrame:
    """Simple and decaying means over each span, with strict 'Above'/'Below' flags of the close."""
    w = series_window(keys, order)
    df = _prepare(bars, keys, order, price)
    c = F.col(_C)
    df = with_decay_averages(df, w, spans)
    avgs = []
    for n in spans:
        avgs += [F.avg(c).over(trailing(w, n)).alias(f"SMA_{n}"), F.col(f"EMA_{n}")]
    df = df.select(*keys, order, c.alias("close_price"), *avgs)
    flags = []
    for n in spans:
        flags += [_flag(F.col("close_price"), F.col(f"SMA_{n}")).alias(f"SMA_{n}_Flag"),
                  _flag(F.col("close_price"), F.col(f"EMA_{n}")).alias(f"EMA_{n}_Flag")]
    return df.select("*", *flags)


def atr_spikes(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
               price: str = "close_price", factor: float = 1.5, n: int = 21) -> DataFrame:
    """Rows with an ATR, labelled 'High Volatility' when ATR > factor x its own n-row mean."""
    w = series_window(keys, order)
    df = atr(bars, keys, order, price).where(F.col("ATR_14").isNotNull())
    mean = F.avg("ATR_14").over(trailing(w, n))
    df = df.withColumn("atr_mean_21", mean)
    label = F.when(F.col("ATR_14") > F.lit(factor) * F.col("atr_mean_21"), F.lit(HIGH_VOLATILITY))
    return df.withColumn("atr_volatility_signal", label)


def _band_label(c: Column, upper: Column, lower: Column) -> Column:
    return F.when(c > upper, F.lit(BAND_BREAKOUT)).when(c < lower, F.lit(BAND_BREAKDOWN))


def bollinger_signals(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                      price: str = "close_price") -> DataFrame:
    """Rows with bands, labelled by a strict break above the upper or below the lower band."""
    df = bollinger(bars, keys, order, price).where(F.col("Upper_Band").isNotNull() & F.col("Lower_Band").isNotNull())
    return df.withColumn("bb_trade_signal", _band_label(F.col("close_price"), F.col("Upper_Band"), F.col("Lower_Band")))


def _cross_label(now_a: Column, now_b: Column, prev_a: Column, prev_b: Column) -> Column:
    return (F.when((now_a > now_b) & (prev_a < prev_b), F.lit(BULLISH))
            .when((now_a < now_b) & (prev_a > prev_b), F.lit(BEARISH))
            .otherwise(F.lit(NO_SIGNAL)))


def macd_signals(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                 price: str = "close_price") -> DataFrame:
    """True crossings of MACD over its signal line, strict on both rows; 'No Signal' otherwise."""
    w = series_window(keys, order)
    df = macd(bars, keys, order, price)
    label = _cross_label(F.col("MACD"), F.col("Signal_Line"), F.lag("MACD").over(w), F.lag("Signal_Line").over(w))
    return df.select(*keys, order, "MACD", "Signal_Line", label.alias("MACD_Signal"))


def _rsi_label(value: Column, low: float = 30.0, high: float = 70.0) -> Column:
    return F.when(value < low, F.lit(OVERSOLD)).when(value > high, F.lit(OVERBOUGHT))


def rsi_signals(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                price: str = "close_price", low: float = 30.0, high: float = 70.0) -> DataFrame:
    """Rows with an RSI, labelled oversold below ``low`` and overbought above ``high``."""
    df = rsi(bars, keys, order, price).where(F.col("RSI").isNotNull())
    return df.withColumn("rsi_trade_signal", _rsi_label(F.col("RSI"), low, high))


def _sma_cross(now_s: Column, now_l: Column, prev_s: Column, prev_l: Column) -> Column:
    return (F.when((now_s > now_l) & (prev_s < prev_l), F.lit(GOLDEN_CROSS))
            .when((now_s < now_l) & (prev_s > prev_l), F.lit(DEATH_CROSS)))


def sma_signals(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                price: str = "close_price") -> DataFrame:
    """Golden and death crosses of the 20-row over the 50-row simple mean, on rows having both."""
    w = series_window(keys, order)
    c = F.col(_C)
    df = _prepare(bars, keys, order, price)
    df = df.select(*keys, order, F.avg(c).over(trailing(w, 20)).alias("SMA_20"), F.avg(c).over(trailing(w, 50)).alias("SMA_50"))
    df = df.where(F.col("SMA_20").isNotNull() & F.col("SMA_50").isNotNull())
    label = _sma_cross(F.col("SMA_20"), F.col("SMA_50"), F.lag("SMA_20").over(w), F.lag("SMA_50").over(w))
    return df.withColumn("sma_trade_signal", label)


PANEL_COLUMNS = [
    "close_price", "RSI", "rsi_trade_signal", "MACD", "Signal_Line", "macd_level", "macd_cross",
    "SMA_20", "Upper_Band", "Lower_Band", "bb_trade_signal", "ATR_14", "atr_volatility_signal",
    "SMA_50", "SMA_200", "EMA_200", "sma_trade_signal",
]


def indicator_panel(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date",
                    price: str = "close_price") -> DataFrame:
    """Every indicator and signal of a bar in one wide row, computed in one pass over one shuffle.

    Equal, column for column, to the separate views. Closes are never NULL in the stored tables,
    so ATR is NULL only on a series' first row and SMA_20 / SMA_50 never are; the NULL-dropping
    steps of the signal views therefore reduce to: a NULL band, RSI or ATR gives a NULL signal,
    and the 21-row ATR mean that skips NULLs covers exactly the last 21 remaining rows.
    """
    w = series_window(keys, order)
    c = F.col(_C)
    df = with_decay_averages(_with_moves(_prepare(bars, keys, order, price), w), w, (12, 26, 200))
    sma20 = F.avg(c).over(trailing(w, 20))
    sd20 = F.stddev_samp(c).over(trailing(w, 20))
    df = df.select(
        *keys, order, c,
        _rsi_column(w, 14).alias("RSI"),
        (F.col("EMA_12") - F.col("EMA_26")).alias("MACD"),
        sma20.alias("SMA_20"),
        (sma20 + F.lit(2.0) * sd20).alias("Upper_Band"),
        (sma20 - F.lit(2.0) * sd20).alias("Lower_Band"),
        _atr_column(w, 14).alias("ATR_14"),
        F.avg(c).over(trailing(w, 50)).alias("SMA_50"),
        F.avg(c).over(trailing(w, 200)).alias("SMA_200"),
        "EMA_200",
    )
    df = df.withColumn("Signal_Line", F.avg("MACD").over(trailing(w, 9)))
    df = df.withColumn("_atr_mean", F.avg("ATR_14").over(trailing(w, 21)))
    df = df.withColumn("_prev_macd", F.lag("MACD").over(w)).withColumn("_prev_signal", F.lag("Signal_Line").over(w))
    df = df.withColumn("_prev_s20", F.lag("SMA_20").over(w)).withColumn("_prev_s50", F.lag("SMA_50").over(w))
    return df.select(
        *keys, order,
        c.alias("close_price"),
        "RSI",
        _rsi_label(F.col("RSI")).alias("rsi_trade_signal"),
        "MACD", "Signal_Line",
        F.when(F.col("MACD") > F.col("Signal_Line"), F.lit(BULLISH)).otherwise(F.lit(BEARISH)).alias("macd_level"),
        _cross_label(F.col("MACD"), F.col("Signal_Line"), F.col("_prev_macd"), F.col("_prev_signal")).alias("macd_cross"),
        "SMA_20", "Upper_Band", "Lower_Band",
        _band_label(c, F.col("Upper_Band"), F.col("Lower_Band")).alias("bb_trade_signal"),
        "ATR_14",
        F.when(F.col("ATR_14") > F.lit(1.5) * F.col("_atr_mean"), F.lit(HIGH_VOLATILITY)).alias("atr_volatility_signal"),
        "SMA_50", "SMA_200", "EMA_200",
        _sma_cross(F.col("SMA_20"), F.col("SMA_50"), F.col("_prev_s20"), F.col("_prev_s50")).alias("sma_trade_signal"),
    )


def lowest_close_per_day(bars: DataFrame, keys: Sequence[str], order: str = "trading_date",
                         price: str = "close_price") -> DataFrame:
    """One bar per (keys, order) with the lowest close among repeats.

    Repartitioning on the series keys first lets both this aggregate and the indicator windows
    that follow run on the same hash partitioning: one shuffle for the whole panel.
    """
    return (bars.repartition(*keys)
            .groupBy(*keys, order)
            .agg(F.min(price).alias(price)))
