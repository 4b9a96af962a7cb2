"""Audits of the stored tables and repairs of stored currency bars.

Queries take ``(spark, root)`` and return what the check or repair produces; the ``run_*`` jobs
apply a repair to a table location. ``*_SQL`` constants state the query results for DuckDB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import bars as bar_ops
from bourse.operators import quality
from bourse.schemas import CONTEXT_FEATURES, EQUITY_BAR_COLUMNS
from bourse.sources.tables import append_rows, open_table, read_table, replace_table


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Equity bar keys stored more than once, with how often."""
    return quality.duplicate_keys(read_table(spark, root, "equity_bars"))


def deduplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """One equity bar per (market, ticker, trading_date) under a total order."""
    return quality.deduplicate_bars(read_table(spark, root, "equity_bars")).select(*EQUITY_BAR_COLUMNS)


def run_deduplicate_bars(spark: SparkSession, table: str) -> int:
    """Rewrite the equity bar table at ``table`` without repeats; returns the rows removed."""
    bars = open_table(spark, table)
    before = bars.count()
    after = replace_table(spark, quality.deduplicate_bars(bars).select(*bars.columns), table).count()
    return before - after


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored trading date per equity symbol."""
    return quality.high_water_marks(read_table(spark, root, "equity_bars"))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Size, date span and newest close of each instrument's landed index closes."""
    return quality.coverage(read_table(spark, root, "index_closes"))


def snapshot_freshness(spark: SparkSession, root: str, as_of: str = "2026-11-30") -> DataFrame:
    return quality.snapshot_freshness(read_table(spark, root, "fundamentals"), as_of)


def recent_snapshot_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.recent_snapshot_counts(read_table(spark, root, "fundamentals"))


def most_recent_context(spark: SparkSession, root: str) -> DataFrame:
    return quality.most_recent(read_table(spark, root, "market_context"), "trading_date", 5,
                               ["trading_date", "vix_close", "sp500_close", "nifty50_close", "data_fetched_at"])


def null_columns_newest(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_columns_newest(read_table(spark, root, "market_context"), "trading_date", CONTEXT_FEATURES)


def newly_null_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.newly_null_columns(read_table(spark, root, "market_context"), "trading_date", CONTEXT_FEATURES)


def conform_fx_bars(spark: SparkSession, root: str) -> DataFrame:
    """Each stored currency bar with its validity and the rules it breaks."""
    checked = quality.conform_fx_bars(read_table(spark, root, "fx_bars"))
    return checked.select("symbol", "trading_date", "valid", "reasons")


def run_conform_fx_bars(spark: SparkSession, batch: DataFrame, target: str, quarantine: str) -> tuple[int, int]:
    """Append valid rows of ``batch`` to ``target`` and rejected rows, with reasons, to ``quarantine``.

    The checked batch is written once to the checkpoint folder so both outputs come from the
    same evaluation. Returns (valid, rejected) counts.
    """
    checked = quality.conform_fx_bars(batch).checkpoint()
    valid = checked.where("valid").drop("valid", "reasons")
    rejected = checked.where(~F.col("valid")).drop("valid")
    append_rows(spark, valid, target)
    append_rows(spark, rejected, quarantine)
    return valid.count(), rejected.count()


def delete_context_day(spark: SparkSession, root: str, day: str = "2026-12-18") -> DataFrame:
    """How many feature-table rows a delete of ``day`` removes and how many stay."""
    ctx = read_table(spark, root, "market_context")
    return quality.delete_report(ctx, F.col("trading_date") == F.lit(day).cast("date"))


def run_delete_context_day(spark: SparkSession, table: str, day: str | dt.date) -> int:
    """Rewrite the feature table at ``table`` without ``day``; returns the rows deleted."""
    ctx = open_table(spark, table)
    predicate = F.col("trading_date") == F.lit(str(day)).cast("date")
    deleted = ctx.where(predicate).count()
    replace_table(spark, quality.delete_where(ctx, predicate), table)
    return deleted


def current_rates(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored bar of every currency pair, its close shown as the current rate."""
    return bar_ops.current_rates(read_table(spark, root, "fx_bars"))


def repair_previous_close(spark: SparkSession, root: str) -> DataFrame:
    """Previous close and daily change of every stored currency bar, from the stored series."""
    fixed = bar_ops.previous_close(read_table(spark, root, "fx_bars"))
    return fixed.select("symbol", "trading_date", "close_price", "previous_close", "daily_change", "daily_change_pct")


def run_repair_previous_close(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite previous_close and both change columns of the currency bar table at ``table``."""
    bars = open_table(spark, table)
    return replace_table(spark, bar_ops.previous_close(bars).select(*bars.columns), table)


def fill_daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Change columns of every stored currency bar after filling the missing ones."""
    return bar_ops.fill_daily_change(read_table(spark, root, "fx_bars")).select(
        "symbol", "trading_date", "daily_change", "daily_change_pct")


def run_fill_daily_change(spark: SparkSession, table: str) -> DataFrame:
    bars = open_table(spark, table)
    return replace_table(spark, bar_ops.fill_daily_change(bars).select(*bars.columns), table)


def latest_move(spark: SparkSession, root: str) -> DataFrame:
    """Latest and previous close of every pair with the move between them."""
    return bar_ops.latest_move(read_table(spark, root, "fx_bars"))


DUPLICATE_KEYS_SQL = """
SELECT market, ticker, trading_date, COUNT(*) AS cnt FROM equity_bars GROUP BY ALL HAVING COUNT(*) > 1"""

DEDUPLICATE_BARS_SQL = """
SELECT market, ticker, company, trading_date, open_price, high_price, low_price, close_price, volume, dividend, stocksplit
FROM (SELECT *, row_number() OVER (PARTITION BY market, ticker, trading_date
        ORDER BY close_price ASC NULLS LAST, volume ASC NULLS LAST, open_price ASC NULLS LAST,
                 high_price ASC NULLS LAST, low_price ASC NULLS LAST, dividend ASC NULLS LAST,
                 stocksplit ASC NULLS LAST, company COLLATE "binary" ASC NULLS LAST) AS rn FROM equity_bars)
WHERE rn = 1"""

HIGH_WATER_MARKS_SQL = "SELECT market, ticker, MAX(trading_date) AS last_date FROM equity_bars GROUP BY ALL"

COVERAGE_SQL = """
SELECT instrument, COUNT(*) AS rows, MIN(trading_date) AS first_date, MAX(trading_date) AS last_date,
       (SELECT close FROM index_closes i2 WHERE i2.instrument = i.instrument
        ORDER BY trading_date DESC, fetched_at DESC LIMIT 1) AS last_close
FROM index_closes i GROUP BY instrument"""

SNAPSHOT_FRESHNESS_SQL = """
SELECT market, COUNT(*) AS rows, MAX(fetch_date) AS max_date,
       COUNT(*) FILTER (WHERE fetch_date = DATE '2026-11-30') AS rows_today
FROM fundamentals GROUP BY market"""

RECENT_SNAPSHOT_COUNTS_SQL = """
SELECT fetch_date, COUNT(*) AS cnt FROM fundamentals
WHERE fetch_date IN (SELECT DISTINCT fetch_date FROM fundamentals ORDER BY fetch_date DESC LIMIT 5)
GROUP BY fetch_date"""

MOST_RECENT_CONTEXT_SQL = """
SELECT trading_date, vix_close, sp500_close, nifty50_close, data_fetched_at FROM market_context
ORDER BY trading_date DESC LIMIT 5"""

_FEATURE_LIST = ", ".join(CONTEXT_FEATURES)

NULL_COLUMNS_NEWEST_SQL = f"""
WITH newest AS (SELECT * FROM market_context ORDER BY trading_date DESC LIMIT 1),
long AS (SELECT * FROM (SELECT trading_date, {_FEATURE_LIST} FROM newest)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_FEATURE_LIST})))
SELECT column_name FROM long WHERE value IS NULL"""

NEWLY_NULL_COLUMNS_SQL = f"""
WITH d AS (SELECT trading_date, row_number() OVER (ORDER BY trading_date DESC) AS rk FROM market_context),
long AS (SELECT * FROM (SELECT trading_date, {_FEATURE_LIST} FROM market_context
                         WHERE trading_date IN (SELECT trading_date FROM d WHERE rk <= 2))
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_FEATURE_LIST})))
SELECT n.column_name, p.value AS previous_value, p.trading_date AS previous_date
FROM long n JOIN long p USING (column_name)
WHERE n.trading_date = (SELECT trading_date FROM d WHERE rk = 1)
  AND p.trading_date = (SELECT trading_date FROM d WHERE rk = 2)
  AND n.value IS NULL AND p.value IS NOT NULL"""

CONFORM_FX_BARS_SQL = """
SELECT symbol, trading_date, len(reasons) = 0 AS valid, reasons FROM (
  SELECT symbol, trading_date, list_filter([
      CASE WHEN symbol IS NULL OR currency_from IS NULL OR currency_to IS NULL OR trading_date IS NULL
                OR close_price IS NULL THEN 'null_required' END,
      CASE WHEN symbol <> currency_from || '_' || currency_to THEN 'bad_symbol' END,
      CASE WHEN close_price <= 0 THEN 'non_positive_close' END,
      CASE WHEN COUNT(*) OVER (PARTITION BY symbol, trading_date) > 1 THEN 'duplicate_key' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM fx_bars)"""

DELETE_CONTEXT_DAY_SQL = """
SELECT COUNT(*) FILTER (WHERE trading_date = DATE '2026-12-18') AS deleted,
       COUNT(*) FILTER (WHERE trading_date IS DISTINCT FROM DATE '2026-12-18') AS remaining
FROM market_context"""

CURRENT_RATES_SQL = """
SELECT symbol, currency_from, currency_to, trading_date, close_price AS current_rate, open_price, high_price, low_price,
       daily_change, daily_change_pct, bid_price, ask_price, previous_close, volume, data_source, last_updated
FROM fx_bars QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) = 1"""

# Percentages in exact decimal: 10^4 x change x 100 / previous, rounded half away from zero.
_UNITS = "CAST(CAST({x} AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"
_PCT = ("CAST(CAST(sign(({d}) * ({p})) * ((abs(" + _UNITS.format(x="{d}") + ") * 1000000 * 2 + abs("
        + _UNITS.format(x="{p}") + ")) // (2 * abs(" + _UNITS.format(x="{p}") + "))) AS DECIMAL(38, 0)) / 10000"
        " AS DECIMAL(10, 4))")

REPAIR_PREVIOUS_CLOSE_SQL = f"""
WITH l AS (SELECT symbol, trading_date, close_price,
                  LAG(close_price) OVER (PARTITION BY symbol ORDER BY trading_date) AS previous_close FROM fx_bars)
SELECT symbol, trading_date, close_price, previous_close,
       CASE WHEN previous_close <> 0 AND close_price <> 0 THEN CAST(close_price - previous_close AS DECIMAL(18, 8)) END AS daily_change,
       CASE WHEN previous_close <> 0 AND close_price <> 0 THEN {_PCT.format(d='close_price - previous_close', p='previous_close')} END
         AS daily_change_pct
FROM l"""

FILL_DAILY_CHANGE_SQL = f"""
SELECT symbol, trading_date,
  CASE WHEN daily_change IS NULL OR daily_change_pct IS NULL
       THEN CAST(close_price - previous_close AS DECIMAL(18, 8)) ELSE daily_change END AS daily_change,
  CASE WHEN daily_change IS NULL OR daily_change_pct IS NULL
       THEN CASE WHEN previous_close > 0 THEN {_PCT.format(d='close_price - previous_close', p='previous_close')} END
       ELSE daily_change_pct END AS daily_change_pct
FROM fx_bars"""

LATEST_MOVE_SQL = """
WITH r AS (SELECT symbol, CAST(close_price AS DOUBLE) AS c,
                  row_number() OVER (PARTITION BY symbol ORDER BY trading_date DESC) AS rn FROM fx_bars),
p AS (SELECT symbol, MAX(c) FILTER (WHERE rn = 1) AS latest,
             COALESCE(MAX(c) FILTER (WHERE rn = 2), MAX(c) FILTER (WHERE rn = 1)) AS previous FROM r GROUP BY symbol)
SELECT symbol, latest, previous, latest - previous AS change,
       CASE WHEN previous = 0 THEN 0.0 ELSE (latest - previous) / previous * 100 END AS change_pct
FROM p"""
