"""Tick-level indicator queries and daily session bars over the stored ticks.

Queries take ``(spark, root)``; ``*_SQL`` constants state the same results for DuckDB (the
recursive EMA has no SQL statement and is checked against a sequential recursion instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import ticks as ops
from bourse.sources.tables import read_table


def tick_ema(spark: SparkSession, root: str) -> DataFrame:
    """True recursive five-tick EMA of each symbol's tick prices."""
    return ops.tick_ema(read_table(spark, root, "ticks"))


def tick_bands(spark: SparkSession, root: str) -> DataFrame:
    """Five-tick rolling mean and two-sigma bands, once five ticks exist."""
    return ops.tick_bands(read_table(spark, root, "ticks"))


def tick_rsi(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen-tick RSI, undefined when there were no losses."""
    return ops.tick_rsi(read_table(spark, root, "ticks"))


def tick_running_extremes(spark: SparkSession, root: str) -> DataFrame:
    return ops.tick_running_extremes(read_table(spark, root, "ticks"))


def tick_momentum(spark: SparkSession, root: str) -> DataFrame:
    return ops.tick_momentum(read_table(spark, root, "ticks"))


def session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily OHLC bars from ticks with sessions ending at 17:00 New York time."""
    return ops.session_bars(read_table(spark, root, "ticks"))


_KEPT = """kept AS (
  SELECT symbol, tick_id, ts, price,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS n
  FROM (SELECT DISTINCT symbol, tick_id, ts, price FROM ticks WHERE price IS NOT NULL))"""

_W = "PARTITION BY symbol ORDER BY ts, tick_id"

TICK_BANDS_SQL = f"""WITH {_KEPT}
SELECT symbol, tick_id, ts, price,
  CASE WHEN n >= 5 THEN AVG(price) OVER ({_W} ROWS 4 PRECEDING) END AS rolling_avg,
  CASE WHEN n >= 5 THEN AVG(price) OVER ({_W} ROWS 4 PRECEDING) + 2 * STDDEV_SAMP(price) OVER ({_W} ROWS 4 PRECEDING) END
    AS bollinger_upper,
  CASE WHEN n >= 5 THEN AVG(price) OVER ({_W} ROWS 4 PRECEDING) - 2 * STDDEV_SAMP(price) OVER ({_W} ROWS 4 PRECEDING) END
    AS bollinger_lower
FROM kept"""

TICK_RSI_SQL = f"""WITH {_KEPT},
m AS (SELECT *, COALESCE(price - LAG(price) OVER ({_W}), 0.0) AS mv FROM kept),
a AS (SELECT *, AVG(GREATEST(mv, 0.0)) OVER ({_W} ROWS 13 PRECEDING) AS g,
                AVG(GREATEST(-mv, 0.0)) OVER ({_W} ROWS 13 PRECEDING) AS l FROM m)
SELECT symbol, tick_id, ts, price, CASE WHEN l <> 0 THEN 100.0 - 100.0 / (1.0 + g / l) END AS rsi FROM a"""

TICK_RUNNING_EXTREMES_SQL = f"""WITH {_KEPT}
SELECT symbol, tick_id, ts, price, MAX(price) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS daily_high,
       MIN(price) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS daily_low
FROM kept"""

TICK_MOMENTUM_SQL = f"""WITH {_KEPT},
m AS (SELECT *, COALESCE(price - LAG(price) OVER ({_W}), 0.0) AS mv FROM kept)
SELECT symbol, tick_id, ts, price, SUM(GREATEST(mv, 0.0)) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS buying_momentum,
       SUM(GREATEST(-mv, 0.0)) OVER ({_W} ROWS UNBOUNDED PRECEDING) AS selling_momentum
FROM m"""

SESSION_BARS_SQL = """
WITH k AS (SELECT DISTINCT symbol, tick_id, ts, price FROM ticks WHERE price IS NOT NULL),
s AS (SELECT *, CAST(timezone('America/New_York', ts) + INTERVAL 7 HOUR AS DATE) AS session_date FROM k)
SELECT symbol, session_date, arg_min(price, (ts, tick_id)) AS open, MAX(price) AS high, MIN(price) AS low,
       arg_max(price, (ts, tick_id)) AS close, COUNT(*) AS tick_count
FROM s GROUP BY symbol, session_date"""
