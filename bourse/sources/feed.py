"""Decoding of landed daily bar feeds, whose numbers arrive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.numbers import clean_number, clean_whole_number, local_date_from_text
from bourse.schemas import PRICE


def decode_bars(feed: DataFrame, interval: str = "1d") -> DataFrame:
    """Typed bars from landed vendor frames.

    The trading date is the exchange-local calendar date written in ``bar_time`` (offset ignored);
    numbers are trimmed text, with '', 'NaN' and unparsable text as NULL; volume is read as a
    number and kept whole; the split column falls back to capital gains, then 0.
    """
    return feed.where(F.col("bar_interval") == interval).select(
        "ticker",
        local_date_from_text(F.col("bar_time")).alias("trading_date"),
        clean_number("`open`").alias("open_price"),
        clean_number("`high`").alias("high_price"),
        clean_number("`low`").alias("low_price"),
        clean_number("`close`").alias("close_price"),
        clean_whole_number("`volume`").alias("volume"),
        clean_number("`dividends`").alias("dividend"),
        F.coalesce(clean_number("`stock_splits`"), clean_number("`capital_gains`"), F.lit(0.0)).alias("stocksplit"),
        "fetched_at",
    )


def decode_fx_bars(feed: DataFrame) -> DataFrame:
    """Typed currency bars from landed vendor frames, one per (vendor_symbol, trading_date): the one sent last.

    The trading date is the local calendar date written in ``bar_time``. Prices keep the exact decimals of their text; '', 'NaN'
    and unparsable text give NULL, and a volume of NULL counts as 0.
    """
    prices = [F.when(clean_number(f"`{name}`").isNotNull(), F.trim(name)).try_cast(PRICE).alias(f"{name}_price")
              for name in ("open", "high", "low", "close")]
    rows = feed.select("vendor_symbol", local_date_from_text(F.col("bar_time")).alias("trading_date"),
                       F.struct("fetched_at", "bar_id", *prices, F.coalesce(clean_whole_number("volume"), F.lit(0)).alias("volume")).alias("bar"))
    newest = rows.groupBy("vendor_symbol", "trading_date").agg(F.max("bar").alias("bar"))
    return newest.select("vendor_symbol", "trading_date", "bar.*").drop("fetched_at", "bar_id")
