"""Operators on stored daily bars: newest rows, previous-close repairs and price changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.schemas import PERCENT, PRICE


def price_change(close: Column, previous: Column) -> tuple[Column, Column]:
    """(change, percent change rounded half up to 4 places); both NULL unless both closes are
    non-NULL and non-zero, or if the move is too large for its column. Decimal arithmetic, so the rounding is exact."""
    ok = close.isNotNull() & previous.isNotNull() & (close != 0) & (previous != 0)
    change = F.when(ok, (close - previous).try_cast(PRICE))
    pct = F.when(ok, F.round((close - previous) * F.lit(100) / previous, 4).try_cast(PERCENT))
    return change, pct


def rank_by_recency(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date") -> DataFrame:
    """Number each series' rows from newest (1) to oldest."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return bars.withColumn("rn", F.row_number().over(w))


CURRENT_RATE_COLUMNS = [
    "symbol", "currency_from", "currency_to", "trading_date", "current_rate", "open_price", "high_price",
    "low_price", "daily_change", "daily_change_pct", "bid_price", "ask_price", "previous_close", "volume",
    "data_source", "last_updated",
]


def current_rates(bars: DataFrame) -> DataFrame:
    """The newest stored bar of each pair with its close shown as ``current_rate``.

    ``row_number() = 1`` over a descending date plans as a per-partition group limit, so each
    pair keeps one candidate per task before the shuffle.
    """
    newest = rank_by_recency(bars).where(F.col("rn") == 1)
    return newest.withColumn("current_rate", F.col("close_price")).select(*CURRENT_RATE_COLUMNS)


def previous_close(bars: DataFrame, keys: Sequence[str] = ("symbol",), order: str = "trading_date") -> DataFrame:
    """Recompute previous_close, daily_change and daily_change_pct from the stored series itself."""
    w = Window.partitionBy(*keys).orderBy(order)
    df = bars.withColumn("previous_close", F.lag("close_price").over(w).cast(PRICE))
    change, pct = price_change(F.col("close_price"), F.col("previous_close"))
    return df.withColumn("daily_change", change).withColumn("daily_change_pct", pct)


def fill_daily_change(bars: DataFrame) -> DataFrame:
    """Where either change column is NULL, recompute both from the row's own stored previous_close.

    The change needs a previous close; the percentage needs it to be positive. A move too large for its column gives NULL.
    """
    c, p = F.col("close_price"), F.col("previous_close")
    missing = F.col("daily_change").isNull() | F.col("daily_change_pct").isNull()
    change = F.when(p.isNotNull(), (c - p).try_cast(PRICE))
    pct = F.when(p > 0, F.round((c - p) * F.lit(100) / p, 4).try_cast(PERCENT))
    return (bars.withColumn("_missing", missing)
            .withColumn("daily_change", F.when(F.col("_missing"), change).otherwise(F.col("daily_change")))
            .withColumn("daily_change_pct", F.when(F.col("_missing"), pct).otherwise(F.col("daily_change_pct")))
            .drop("_missing"))


def latest_move(bars: DataFrame, key: str = "symbol", order: str = "trading_date", price: str = "close_price") -> DataFrame:
    """Latest and previous close per series; a single row is its own previous; 0% when previous is 0."""
    two = rank_by_recency(bars, (key,), order).where(F.col("rn") <= 2)
    agg = two.groupBy(key).agg(
        F.max(F.when(F.col("rn") == 1, F.col(price).cast("double"))).alias("latest"),
        F.max(F.when(F.col("rn") == 2, F.col(price).cast("double"))).alias("_prev"),
        F.count(F.lit(1)).alias("_n"),
    )
    prev = F.when(F.col("_n") == 1, F.col("latest")).otherwise(F.col("_prev"))
    df = agg.withColumn("previous", prev).withColumn("change", F.col("latest") - F.col("previous"))
    pct = F.when(F.col("previous") == 0, F.lit(0.0)).otherwise(F.col("change") / F.col("previous") * 100)
    return df.select(key, "latest", "previous", "change", pct.alias("change_pct"))


def pair_by_position(stock: DataFrame, index: DataFrame, window: int = 5) -> DataFrame:
    """Pair two daily series row by row (position n with position n), stopping at the shorter one,
    with the index's mean over positions n-window+1..n (NULL before a full window).

    Each input is one symbol's daily series, so numbering it in one ordered window is bounded by
    the calendar, not by the size of the tables it came from.
    """
    s = stock.withColumn("position", F.row_number().over(Window.orderBy("stock_date")).cast("bigint"))
    w = Window.orderBy("index_date")
    i = index.withColumn("position", F.row_number().over(w).cast("bigint"))
    i = i.withColumn("index_avg_5", F.when(F.col("position") >= window,
                                           F.avg("index_close").over(w.rowsBetween(-(window - 1), 0))))
    return s.join(i, "position").select("position", "stock_date", "stock_close", "index_date", "index_close", "index_avg_5")


def date_slice(bars: DataFrame, start, end, order: str = "trading_date") -> DataFrame:
    """Bars dated start..end, inclusive at both ends (pushed down to the Parquet scan)."""
    return bars.where(F.col(order).between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def trailing_period(bars: DataFrame, as_of, days: int, order: str = "trading_date") -> DataFrame:
    """The last ``days`` calendar days up to ``as_of``, inclusive."""
    end = F.lit(str(as_of)).cast("date")
    return bars.where(F.col(order).between(F.date_sub(end, days), end))
