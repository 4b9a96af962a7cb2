"""Data-quality audits and key repairs of stored tables."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_KEYS = ("market", "ticker", "trading_date")


def duplicate_keys(df: DataFrame, keys: Sequence[str] = BAR_KEYS) -> DataFrame:
    """Keys stored more than once (exact repeats included) with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > 1))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``, which should be a total order.

    A key's rows meet in one window partition; keys are small groups (a symbol-day), so no
    partition grows with the data.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def bar_order() -> list[Column]:
    """Lowest close, then lowest volume and open (NULLs last), then every other column, so that
    any two rows kept for the same key are identical."""
    return [F.col("close_price").asc_nulls_last(), F.col("volume").asc_nulls_last(),
            F.col("open_price").asc_nulls_last(), F.col("high_price").asc_nulls_last(),
            F.col("low_price").asc_nulls_last(), F.col("dividend").asc_nulls_last(),
            F.col("stocksplit").asc_nulls_last(), F.col("company").asc_nulls_last()]


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    return deduplicate(bars, BAR_KEYS, bar_order())


def high_water_marks(df: DataFrame, keys: Sequence[str] = ("market", "ticker"), date: str = "trading_date") -> DataFrame:
    return df.groupBy(*keys).agg(F.max(date).alias("last_date"))


def coverage(closes: DataFrame, key: str = "instrument") -> DataFrame:
    """Rows, first and last date, and the close of the newest date's latest fetch, per instrument."""
    newest = F.struct("trading_date", "fetched_at")
    return closes.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("trading_date").alias("first_date"),
        F.max("trading_date").alias("last_date"),
        F.max_by(F.struct(F.col("close").alias("v")), newest).getField("v").alias("last_close"),
    )


def snapshot_freshness(fundamentals: DataFrame, as_of: str) -> DataFrame:
    return fundamentals.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("fetch_date").alias("max_date"),
        F.count_if(F.col("fetch_date") == F.lit(as_of).cast("date")).alias("rows_today"),
    )


def recent_snapshot_counts(fundamentals: DataFrame, k: int = 5) -> DataFrame:
    """Row counts of the k newest snapshot dates: an aggregate, then a bounded top-k."""
    return (fundamentals.groupBy("fetch_date").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("fetch_date").desc()).limit(k))


def most_recent(df: DataFrame, order: str, k: int, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).orderBy(F.col(order).desc()).limit(k)


def _melt(df: DataFrame, order: str, features: Sequence[str]) -> DataFrame:
    return df.select(order, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        order, list(features), "column_name", "value")


def null_columns_newest(df: DataFrame, order: str, features: Sequence[str]) -> DataFrame:
    """Feature columns that are NULL on the row with the greatest ``order``."""
    newest = df.orderBy(F.col(order).desc()).limit(1)
    return _melt(newest, order, features).where(F.col("value").isNull()).select("column_name")


def newly_null_columns(df: DataFrame, order: str, features: Sequence[str]) -> DataFrame:
    """Features with a value on the second-newest row and NULL on the newest."""
    two = df.orderBy(F.col(order).desc()).limit(2)
    ranked = two.withColumn("_rank", F.row_number().over(Window.orderBy(F.col(order).desc())))
    melted = _melt(ranked.drop("_rank"), order, features).join(ranked.select(order, "_rank"), order)
    per_col = melted.groupBy("column_name").agg(
        F.count_if(F.col("_rank") == 1).alias("_has_new"),
        F.max(F.when(F.col("_rank") == 1, F.col("value"))).alias("_new"),
        F.max(F.when(F.col("_rank") == 2, F.col("value"))).alias("previous_value"),
        F.max(F.when(F.col("_rank") == 2, F.col(order))).alias("previous_date"),
    )
    return (per_col.where((F.col("_has_new") == 1) & F.col("_new").isNull() & F.col("previous_value").isNotNull())
            .select("column_name", "previous_value", "previous_date"))


FX_RULES = ("null_required", "bad_symbol", "non_positive_close", "duplicate_key")


def conform_fx_bars(batch: DataFrame) -> DataFrame:
    """Check each currency bar against the table rules; ``reasons`` lists broken rules in order.

    Rules: required columns non-NULL; symbol = from || '_' || to; close > 0; key unique within
    the batch. Bid above ask is allowed.
    """
    required = ["symbol", "currency_from", "currency_to", "trading_date", "close_price"]
    null_required = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    bad_symbol = F.coalesce(F.col("symbol") != F.concat_ws("_", "currency_from", "currency_to"), F.lit(False))
    non_positive = F.coalesce(F.col("close_price") <= 0, F.lit(False))
    dup = F.count(F.lit(1)).over(Window.partitionBy("symbol", "trading_date")) > 1
    checks = [null_required, bad_symbol, non_positive, dup]
    reasons = F.filter(F.array(*[F.when(chk, F.lit(name)) for name, chk in zip(FX_RULES, checks)]),
                       lambda x: x.isNotNull())
    return (batch.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0))


def delete_report(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows a delete would remove and rows it would keep, in one pass."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.agg(F.count_if(hit).alias("deleted"), F.count_if(~hit).alias("remaining"))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    return df.where(~F.coalesce(predicate, F.lit(False)))
