"""The cross-market feature table: index closes on a shared calendar, daily moves, one row per date.

Closes are long (instrument, trading_date, close). The calendar is every date in the window on
which any instrument has a close; each instrument is placed on it (NULL where it did not trade)
before lagging, so one market's holiday blanks its move on that date and the next. The instrument
set is a fixed, small list, so its cross join with the calendar is bounded by 23 x dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.schemas import CONTEXT_FEATURES, CONTEXT_INSTRUMENTS


def in_window(closes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Closes dated within the one-row ``bounds`` (columns start, end), inclusive.

    The bounds may come from the stored table (its newest date), so they are joined as a
    one-row broadcast rather than collected to the driver.
    """
    return (closes.crossJoin(F.broadcast(bounds))
            .where(F.col("trading_date").between(F.col("start"), F.col("end")))
            .drop("start", "end"))


def fixed_bounds(spark: SparkSession, start, end) -> DataFrame:
    return spark.createDataFrame([(str(start), str(end))], "start string, end string").select(
        F.col("start").cast("date"), F.col("end").cast("date"))


def latest_closes(closes: DataFrame) -> DataFrame:
    """One close per (instrument, trading_date): the one fetched last (NULL if that fetch had none)."""
    return (closes.groupBy("instrument", "trading_date")
            .agg(F.max_by("close", F.struct("fetched_at", "close")).alias("close")))


def align_calendar(spark: SparkSession, closes: DataFrame) -> DataFrame:
    """Every known instrument on every date where any instrument has a non-NULL close."""
    dates = closes.where(F.col("close").isNotNull()).select("trading_date").distinct()
    instruments = F.broadcast(spark.createDataFrame([(i,) for i in CONTEXT_INSTRUMENTS], "instrument string"))
    grid = dates.crossJoin(instruments)
    return grid.join(closes, ["instrument", "trading_date"], "left")


def daily_moves(aligned: DataFrame) -> DataFrame:
    """Percent return and absolute change against the previous calendar date; NULL when either
    close is NULL or the previous is 0; the first date has none."""
    w = Window.partitionBy("instrument").orderBy("trading_date")
    prev = F.lag("close").over(w)
    ok = F.col("close").isNotNull() & prev.isNotNull() & (prev != 0)
    return aligned.select(
        "instrument", "trading_date", "close",
        F.when(ok, (F.col("close") / prev - 1) * 100).alias("pct"),
        F.when(ok, F.col("close") - prev).alias("change"),
    )


def pivot_features(moves: DataFrame) -> DataFrame:
    """One row per date with each instrument's features; dates with no feature at all dropped.

    Each (instrument, date) has one row, so every feature is a conditional aggregate over the
    date's rows (the close, change or percent move of its instrument), written as SQL text so
    the 30 columns are built with one parse each. ``_values`` counts the date's non-NULL feature
    values from three aggregates over the instrument lists; filtering on it keeps the optimizer's
    inferred constraints small (a filter naming all 30 feature columns would not be). Partial
    aggregation combines a date's rows before the shuffle by date.
    """
    source = {"close": "close", "change": "change"}
    aggs = [F.expr(f"max(if(instrument = '{inst}', {source.get(kind, 'pct')}, NULL))").alias(f"{inst}_{kind}")
            for inst, kinds in CONTEXT_INSTRUMENTS.items() for kind in kinds]
    by_source: dict[str, list[str]] = {}
    for inst, kinds in CONTEXT_INSTRUMENTS.items():
        for kind in kinds:
            by_source.setdefault(source.get(kind, "pct"), []).append(inst)
    counted = " + ".join(
        f"count(if(instrument IN ({', '.join(repr(i) for i in insts)}), {col}, NULL))"
        for col, insts in by_source.items())
    wide = moves.groupBy("trading_date").agg(*aggs, F.expr(counted).alias("_values"))
    return wide.where("_values > 0").select("trading_date", *CONTEXT_FEATURES)


def derive_features(spark: SparkSession, closes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Features of every calendar date within ``bounds`` from the latest fetch of each close."""
    return pivot_features(daily_moves(align_calendar(spark, latest_closes(in_window(closes, bounds)))))


def incremental_bounds(stored: DataFrame, as_of, overlap_days: int = 7, backfill_days: int = 730) -> DataFrame:
    """[newest stored date - overlap, as_of], or a backfill span ending at as_of without history."""
    end = F.lit(str(as_of)).cast("date")
    return stored.agg(F.max("trading_date").alias("last")).select(
        F.coalesce(F.date_sub("last", overlap_days), F.date_sub(end, backfill_days)).alias("start"), end.alias("end"))


def merge_features(stored: DataFrame, derived: DataFrame, now: dt.datetime, insert: bool = True) -> DataFrame:
    """Each non-NULL derived value replaces the stored one; NULL never erases; new dates get ``now``.

    Stored rows keep their load timestamp. With ``insert=False`` only stored dates are touched.
    """
    d = derived.selectExpr("trading_date", *[f"`{f}` AS `n_{f}`" for f in CONTEXT_FEATURES])
    s = stored.withColumn("_old", F.lit(True))
    joined = s.join(d, "trading_date", "full_outer" if insert else "left")
    stamp = now.strftime("%Y-%m-%d %H:%M:%S")
    return joined.selectExpr(
        "trading_date",
        *[f"coalesce(`n_{f}`, `{f}`) AS `{f}`" for f in CONTEXT_FEATURES],
        f"if(_old, data_fetched_at, TIMESTAMP_NTZ '{stamp}') AS data_fetched_at",
    )
