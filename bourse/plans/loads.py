"""Load queries and jobs: daily catch-up, backfills, feature table and fundamentals.

A query ``name(spark, root)`` returns the rows the load would write, reading the stored tables
under ``root``. A job ``run_name(spark, tables, ...)`` applies the load to writable table
locations (``tables`` maps a table name to its path) and is safe to re-run: appends skip keys
already stored, merges are idempotent.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bourse.operators import context, loads, merge, quality
from bourse.operators.loads import FUNDAMENTAL_COLUMNS
from bourse.operators.master import is_flagged
from bourse.schemas import CONTEXT_FEATURES, CONTEXT_INSTRUMENTS, FUNDAMENTAL_METRICS
from bourse.sources.tables import append_rows, merge_dates, open_table, read_table, replace_table, staged, table_exists

AS_OF = dt.date(2026, 12, 31)
NOW = dt.datetime(2027, 1, 1, 2, 0)
FX_NOW = dt.datetime(2026, 12, 31, 23, 30)
REPAIR_DAY = dt.date(2026, 12, 18)
CONTEXT_COLUMNS = ["trading_date", *CONTEXT_FEATURES, "data_fetched_at"]


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- equities -----------------------------------------------------------------------------


def load_equity_incremental(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Daily catch-up: feed bars after each symbol's last stored date, never touching stored rows."""
    rows, _ = loads.equity_incremental(_t(spark, root, "equity_master"), _t(spark, root, "equity_bars"),
                                       _t(spark, root, "bar_feed"), as_of)
    return rows


def load_equity_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF, days: int = 1000) -> DataFrame:
    """Backfill of queued symbols over the last ``days`` days, adding only keys not stored yet."""
    rows, _ = loads.equity_history(_t(spark, root, "equity_master"), _t(spark, root, "equity_bars"),
                                   _t(spark, root, "bar_feed"), as_of, days)
    return rows


def counted(spark: SparkSession, labelled: DataFrame, purpose: str) -> tuple[DataFrame, dict[str, int]]:
    """Save a batch labelled with ``action``, and count its inserts and updates in the same pass."""
    counts = Observation(purpose)
    rows = staged(spark, labelled.observe(counts, F.count_if(F.col("action") == "insert").alias("inserted"),
                                          F.count_if(F.col("action") == "update").alias("updated")), purpose)
    return rows.drop("action"), {name: counts.get.get(name, 0) for name in ("inserted", "updated")}


def keep_rejects(spark: SparkSession, rejected: DataFrame, load: str, path: str) -> None:
    """Add rejected rows, with their ``reason``, to the table of rejects; a row that ``load`` rejected before isn't added again."""
    content = F.to_json(F.struct(*[name for name in rejected.columns if name != "reason"]))
    rows = rejected.select(F.lit(load).alias("load"), F.sha2(content, 256).alias("row_id"), "reason", content.alias("row")).distinct()
    if table_exists(spark, path):
        rows = merge.new_rows(rows, open_table(spark, path).where(F.col("load") == load), ["load", "row_id"])
    rows = staged(spark, rows, "rejects")
    if not rows.isEmpty():
        append_rows(spark, rows, path)


def _append_new_bars(spark: SparkSession, rows: DataFrame, rejected: DataFrame, load: str, bars_path: str, rejects_path: str) -> int:
    """Append rows whose key isn't stored (a re-run appends nothing) and keep rejects with reasons."""
    new, counts = counted(spark, rows.withColumn("action", F.lit("insert")), load)
    keep_rejects(spark, rejected, load, rejects_path)
    if counts["inserted"]:
        append_rows(spark, new.select(*open_table(spark, bars_path).columns), bars_path)
    return counts["inserted"]


def _equity_tables(spark: SparkSession, tables: dict[str, str]) -> list[DataFrame]:
    return [open_table(spark, tables[name]) for name in ("equity_master", "equity_bars", "bar_feed")]


def run_load_equity_incremental(spark: SparkSession, tables: dict[str, str], rejects: str, as_of: dt.date = AS_OF) -> int:
    """Append the new bars and return how many. They are dated after each symbol's last stored bar, so stored bars aren't searched."""
    rows, rejected = loads.equity_incremental(*_equity_tables(spark, tables), as_of)
    return _append_new_bars(spark, rows, rejected, "equity_incremental", tables["equity_bars"], rejects)


def run_load_equity_history(spark: SparkSession, tables: dict[str, str], rejects: str, as_of: dt.date = AS_OF,
                            days: int = 1000, market: str | None = None) -> int:
    """Append the backfill of all queued symbols, or those of one market, and return the number of bars."""
    master, stored, feed = _equity_tables(spark, tables)
    if market is not None:
        master, stored = master.where(F.col("market") == market), stored.where(F.col("market") == market)
    rows, rejected = loads.equity_history(master, stored, feed, as_of, days)
    return _append_new_bars(spark, rows, rejected, "equity_history", tables["equity_bars"], rejects)


LOAD_DAY = dt.date(2026, 12, 15)


def load_equity_day(spark: SparkSession, root: str, day: dt.date = LOAD_DAY, tickers: list[str] | None = None) -> DataFrame:
    """One chosen day's bars that aren't stored yet, also behind a symbol's newest stored date."""
    rows, _ = loads.equity_day(_t(spark, root, "equity_master"), _t(spark, root, "equity_bars"), _t(spark, root, "bar_feed"), day, tickers)
    return rows


def run_load_equity_day(spark: SparkSession, tables: dict[str, str], day: dt.date = LOAD_DAY, tickers: list[str] | None = None) -> tuple[int, DataFrame]:
    """Append one chosen day's bars; returns their number and the selected symbols without a bar that day."""
    rows, empty = loads.equity_day(*_equity_tables(spark, tables), day, tickers)
    new, counts = counted(spark, rows.withColumn("action", F.lit("insert")), "equity_day")
    if counts["inserted"]:
        append_rows(spark, new.select(*open_table(spark, tables["equity_bars"]).columns), tables["equity_bars"])
    return counts["inserted"], empty


# --- currencies ---------------------------------------------------------------------------


def load_fx_daily(spark: SparkSession, root: str, now: dt.datetime = FX_NOW) -> DataFrame:
    """One closed candle per active pair for the target session (or the weekday before)."""
    bars, _ = loads.fx_daily(_t(spark, root, "fx_master"), _t(spark, root, "responses"), _t(spark, root, "fx_bars"), now)
    return bars.select("symbol", "trading_date", "candle_date", "open_price", "high_price", "low_price",
                       "close_price", "volume", "action")


FX_LOADED = ["open_price", "high_price", "low_price", "close_price", "volume", "previous_close",
             "daily_change", "daily_change_pct", "created_date"]


def _fx_rows(bars: DataFrame, stored: DataFrame, now: dt.datetime, source: str) -> DataFrame:
    """Complete fx_bars rows for a batch: loaded columns from the batch, defaults for new rows."""
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cols = []
    for field in stored.schema.fields:
        if field.name in bars.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("created_date", "last_updated"):
            cols.append(stamp.alias(field.name))
        elif field.name == "data_source":
            cols.append(F.lit(source).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return bars.select(*cols)


def _write_fx(spark: SparkSession, tables: dict[str, str], bars: DataFrame, load: str, now: dt.datetime,
              columns: list[str] = FX_LOADED, overwrite: bool = True) -> DataFrame:
    """Load the currency bars that keep the table's rules and set the others aside, with the broken rules.

    Only the rows of the loaded dates are rewritten. Rejects go to the table ``fx_rejects``, beside ``fx_bars`` unless it is named.
    Returns the checked batch.
    """
    checked = staged(spark, quality.conform_fx_bars(bars), load)
    rejected = checked.where("NOT valid").withColumn("reason", F.concat_ws(", ", "reasons")).drop("valid", "reasons")
    keep_rejects(spark, rejected, load, tables.get("fx_rejects", f"{tables['fx_bars']}.rejects"))
    batch = _fx_rows(checked.where("valid"), open_table(spark, tables["fx_bars"]), now, load)
    keys = ["symbol", "trading_date"]

    def merged(stored: DataFrame, new: DataFrame) -> DataFrame:
        return merge.upsert(stored, new, keys, columns) if overwrite else merge.insert_missing(stored, new, keys)

    merge_dates(spark, tables["fx_bars"], batch, "trading_date", merged)
    return checked


def run_load_fx_daily(spark: SparkSession, tables: dict[str, str], now: dt.datetime = FX_NOW) -> DataFrame:
    """Upsert the day's candles into fx_bars; incoming values win on the loaded columns.

    Loaded columns include the (NULL) previous close and change columns and the creation time;
    last_updated of a stored row is kept. Returns the pairs that had no usable candle.
    """
    bars, failed = loads.fx_daily(open_table(spark, tables["fx_master"]), open_table(spark, tables["responses"]),
                                  open_table(spark, tables["fx_bars"]), now)
    _write_fx(spark, tables, bars.drop("candle_date", "action"), "candles", now)
    return staged(spark, failed, "failed")


FX_DAY = dt.date(2026, 12, 14)


def load_fx_date(spark: SparkSession, root: str, target: dt.date = FX_DAY) -> DataFrame:
    """One chosen session of every active pair, with each pair's outcome; no other date is tried."""
    return loads.fx_date(_t(spark, root, "fx_master"), _t(spark, root, "fx_candles"), _t(spark, root, "fx_bars"),
                         target).drop("currency_from", "currency_to")


def run_load_fx_date(spark: SparkSession, tables: dict[str, str], target: dt.date = FX_DAY, now: dt.datetime = NOW) -> DataFrame:
    """Upsert one chosen session into fx_bars and return each pair's outcome."""
    outcome = staged(spark, loads.fx_date(open_table(spark, tables["fx_master"]), open_table(spark, tables["fx_candles"]),
                                          open_table(spark, tables["fx_bars"]), target), "fx_date")
    _write_fx(spark, tables, outcome.where("status != 'failed'").drop("candle_date", "status"), "candles", now)
    return outcome


FAILURE_RUNS = (dt.date(2026, 12, 1), dt.date(2026, 12, 31))


def fx_daily_failures(spark: SparkSession, root: str, first: dt.date = FAILURE_RUNS[0], last: dt.date = FAILURE_RUNS[1]) -> DataFrame:
    """Active pairs that the daily currency run of each weekday could not fill from its own date or the weekday before."""
    return loads.fx_daily_failures(_t(spark, root, "fx_master"), _t(spark, root, "fx_candles"), first, last)


def load_fx_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """A year of daily bars for queued pairs with previous close and change derived in-batch."""
    bars, _ = loads.fx_history(_t(spark, root, "fx_master"), _t(spark, root, "responses"), as_of)
    return bars.select("symbol", "trading_date", "open_price", "high_price", "low_price", "close_price", "volume",
                       "previous_close", "daily_change", "daily_change_pct")


def run_load_fx_history(spark: SparkSession, tables: dict[str, str], as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> int:
    """Upsert the backfill into fx_bars, then clear the queue flag of pairs that loaded rows."""
    master = open_table(spark, tables["fx_master"])
    bars, _ = loads.fx_history(master, open_table(spark, tables["responses"]), as_of)
    checked = _write_fx(spark, tables, bars, "aggregates", now)
    done = checked.where("valid").select("symbol").distinct().withColumn("_done", F.lit(True))
    flags = (master.join(done, "symbol", "left")
             .withColumn("process_flag", F.when(F.col("_done"), F.lit("N")).otherwise(F.col("process_flag")))
             .select(*master.columns))
    replace_table(spark, flags, tables["fx_master"])
    return checked.count()


RANGE_START = dt.date(2026, 12, 1)


def load_fx_range(spark: SparkSession, root: str, start: dt.date = RANGE_START, end: dt.date = AS_OF,
                  overwrite: bool = True) -> DataFrame:
    """Bars of active pairs in [start, end] with the quote snapshot attached, and what a load does
    with each: 'insert' for new keys, 'update' (overwrite) or 'skip' (insert-only) for stored ones."""
    bars = loads.fx_range(_t(spark, root, "fx_master"), _t(spark, root, "fx_feed"), _t(spark, root, "responses"), start, end)
    bars = bars.where(F.col("close_price").isNotNull())
    labelled = merge.classify_changes(_t(spark, root, "fx_bars"), bars, ["symbol", "trading_date"])
    if not overwrite:
        labelled = labelled.withColumn("action", F.when(F.col("action") == "update", F.lit("skip")).otherwise(F.col("action")))
    return labelled


def run_load_fx_range(spark: SparkSession, tables: dict[str, str], start: dt.date = RANGE_START, end: dt.date = AS_OF,
                      overwrite: bool = True, now: dt.datetime = NOW) -> DataFrame:
    """Upsert the range into fx_bars, or only insert it; an overwritten bar gets a new creation time. Returns the checked batch."""
    bars = loads.fx_range(*[open_table(spark, tables[name]) for name in ("fx_master", "fx_feed", "responses")], start, end)
    columns = [name for name in bars.columns if name not in ("symbol", "trading_date")]
    return _write_fx(spark, tables, bars, "range", now, [*columns, "created_date"], overwrite)


def bar_load_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF, now: dt.datetime = FX_NOW) -> DataFrame:
    """How each equity and currency bar load would go on the stored tables, per market."""
    master, bars, feed = (_t(spark, root, name) for name in ("equity_master", "equity_bars", "bar_feed"))
    pairs, rates, answers = (_t(spark, root, name) for name in ("fx_master", "fx_bars", "responses"))
    markets = master.select("market").distinct()
    symbols = master.selectExpr("market", "ticker AS symbol", "process_flag")
    new = "market", "ticker AS symbol", "false AS stored"
    reports = [
        loads.load_outcomes("equity_incremental", markets, symbols, loads.equity_incremental(master, bars, feed, as_of)[0].selectExpr(*new)),
        loads.load_outcomes("equity_history", markets, symbols.where(is_flagged(F.col("process_flag"))),
                            loads.equity_history(master, bars, feed, as_of)[0].selectExpr(*new),
                            loads.stored_history_keys(master, bars, feed, as_of).selectExpr("market", "ticker AS symbol"))]
    fx = pairs.selectExpr("'FX' AS market", "symbol", "is_active", "process_flag")
    active, queued = fx.where("is_active = 'Y'"), fx.where(is_flagged(F.col("process_flag")))
    history = merge.classify_changes(rates, loads.fx_history(pairs, answers, as_of)[0], ["symbol", "trading_date"])
    for load, selected, written in (("fx_daily", active, loads.fx_daily(pairs, answers, rates, now)[0]), ("fx_history", queued, history),
                                    ("fx_range", active, load_fx_range(spark, root, end=as_of))):
        reports.append(loads.load_outcomes(load, spark.range(1).selectExpr("'FX' AS market"), selected,
                                           written.selectExpr("'FX' AS market", "symbol", "action = 'update' AS stored")))
    return functools.reduce(DataFrame.unionByName, reports)


# --- cross-market features ----------------------------------------------------------------


def load_market_context(spark: SparkSession, root: str, as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> DataFrame:
    """The whole feature table after an incremental run (window: last stored date - 7 .. as_of)."""
    stored = _t(spark, root, "market_context")
    bounds = context.incremental_bounds(stored, as_of)
    derived = context.derive_features(spark, _t(spark, root, "index_closes"), bounds)
    return context.merge_features(stored, derived, now).select(*CONTEXT_COLUMNS)


def update_market_context(spark: SparkSession, tables: dict[str, str], as_of: dt.date = AS_OF, now: dt.datetime = NOW) -> dict[str, int]:
    """Merge the newly derived dates into the feature table and count them."""
    stored = open_table(spark, tables["market_context"])
    derived = context.derive_features(spark, open_table(spark, tables["index_closes"]), context.incremental_bounds(stored, as_of))
    derived, counts = counted(spark, merge.classify_changes(stored, derived, ["trading_date"]), "market_context")
    if any(counts.values()):
        replace_table(spark, context.merge_features(stored, derived, now).select(*CONTEXT_COLUMNS), tables["market_context"])
    return counts


def run_load_market_context(spark: SparkSession, tables: dict[str, str], as_of: dt.date = AS_OF,
                            now: dt.datetime = NOW) -> DataFrame:
    update_market_context(spark, tables, as_of, now)
    return open_table(spark, tables["market_context"])


def _repair(spark: SparkSession, stored: DataFrame, closes: DataFrame, day: dt.date) -> DataFrame:
    bounds = context.fixed_bounds(spark, day - dt.timedelta(days=5), day + dt.timedelta(days=1))
    derived = context.derive_features(spark, closes, bounds).where(F.col("trading_date") == F.lit(str(day)).cast("date"))
    return context.merge_features(stored, derived, dt.datetime(1970, 1, 1), insert=False).select(*CONTEXT_COLUMNS)


def repair_market_context_day(spark: SparkSession, root: str, day: dt.date = REPAIR_DAY) -> DataFrame:
    """The stored row of ``day`` re-derived from late or corrected closes (empty if not stored)."""
    repaired = _repair(spark, _t(spark, root, "market_context"), _t(spark, root, "index_closes"), day)
    return repaired.where(F.col("trading_date") == F.lit(str(day)).cast("date"))


def run_repair_market_context_day(spark: SparkSession, tables: dict[str, str], day: dt.date = REPAIR_DAY) -> DataFrame:
    stored = open_table(spark, tables["market_context"])
    return replace_table(spark, _repair(spark, stored, open_table(spark, tables["index_closes"]), day),
                         tables["market_context"])


# --- fundamentals -------------------------------------------------------------------------


def load_fundamentals(spark: SparkSession, root: str, fetch_date: dt.date = AS_OF) -> DataFrame:
    """The day's cleaned fundamentals snapshot of master symbols."""
    snap = loads.fundamentals_snapshot(_t(spark, root, "equity_master"), _t(spark, root, "responses"), fetch_date)
    return snap.where("loaded").select(*FUNDAMENTAL_COLUMNS)


def fundamentals_load_report(spark: SparkSession, root: str, fetch_date: dt.date = AS_OF) -> DataFrame:
    """Per market: symbols attempted, loaded and failed, with the first 50 failed tickers."""
    snap = loads.fundamentals_snapshot(_t(spark, root, "equity_master"), _t(spark, root, "responses"), fetch_date)
    return loads.load_report(snap.select("market", "ticker", "loaded"))


def update_fundamentals(spark: SparkSession, tables: dict[str, str], fetch_date: dt.date = AS_OF) -> tuple[dict[str, int], DataFrame]:
    """Upsert the day's snapshot, incoming values winning; other days' rows keep their files. Returns its counts and all attempts."""
    snap = staged(spark, loads.fundamentals_snapshot(open_table(spark, tables["equity_master"]), open_table(spark, tables["responses"]),
                                                     fetch_date), "snapshot")
    keys = ["market", "ticker", "fetch_date"]
    stored = open_table(spark, tables["fundamentals"]).where(F.col("fetch_date") == F.lit(str(fetch_date)).cast("date"))
    batch, counts = counted(spark, merge.classify_changes(stored, snap.where("loaded").select(*FUNDAMENTAL_COLUMNS), keys), "fundamentals")
    merge_dates(spark, tables["fundamentals"], batch, "fetch_date", lambda old, new: merge.upsert(old, new, keys))
    return counts, snap.select("market", "ticker", "loaded")


def run_load_fundamentals(spark: SparkSession, tables: dict[str, str], fetch_date: dt.date = AS_OF) -> DataFrame:
    """Upsert the snapshot into fundamentals (incoming values win) and return the load report."""
    return loads.load_report(update_fundamentals(spark, tables, fetch_date)[1])


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), written from the load rules with the default parameters above.

_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _num(x: str) -> str:
    v = f"TRY_CAST(CASE WHEN regexp_matches(trim({x}), '{_PATTERN}') THEN trim({x}) END AS DOUBLE)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def _whole(x: str) -> str:
    return f"CAST(trunc({_num(x)}) AS BIGINT)"


_FEED = f"""feed AS (
  SELECT ticker, CAST(substr(trim(bar_time), 1, 10) AS DATE) AS trading_date,
         {_num('open')} AS open_price, {_num('high')} AS high_price, {_num('low')} AS low_price,
         {_num('close')} AS close_price, {_whole('volume')} AS volume, {_num('dividends')} AS dividend,
         COALESCE({_num('stock_splits')}, {_num('capital_gains')}, 0.0) AS stocksplit, fetched_at
  FROM bar_feed WHERE bar_interval = '1d')"""

_BAR_OUT = """SELECT market, ticker, company, trading_date, open_price, high_price, low_price, close_price, volume, dividend, stocksplit
FROM c QUALIFY row_number() OVER (PARTITION BY market, ticker, trading_date
                                  ORDER BY fetched_at, close_price NULLS LAST, volume NULLS LAST) = 1"""

LOAD_EQUITY_INCREMENTAL_SQL = f"""WITH {_FEED},
h AS (SELECT market, ticker, MAX(trading_date) AS last FROM equity_bars GROUP BY ALL),
c AS (SELECT f.*, m.market, m.company_name AS company FROM feed f JOIN equity_master m USING (ticker)
      LEFT JOIN h ON h.market = m.market AND h.ticker = m.ticker
      WHERE f.trading_date BETWEEN COALESCE(h.last + 1, DATE '2026-12-31' - 365) AND DATE '2026-12-31'
        AND f.close_price IS NOT NULL)
{_BAR_OUT}"""

LOAD_EQUITY_HISTORY_SQL = f"""WITH {_FEED},
c AS (SELECT f.*, m.market, m.company_name AS company FROM feed f JOIN equity_master m USING (ticker)
      WHERE upper(m.process_flag) = 'Y' AND f.trading_date BETWEEN DATE '2026-12-31' - 1000 AND DATE '2026-12-31'
        AND f.close_price IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM equity_bars b WHERE b.market = m.market AND b.ticker = m.ticker
                                                   AND b.trading_date = f.trading_date))
{_BAR_OUT}"""

_INSTRUMENTS = ", ".join(f"('{i}')" for i in CONTEXT_INSTRUMENTS)
_KIND_SQL = {"close": "close", "change": "chg", "change_pct": "pct", "return_1d": "pct"}


def _features_sql(lo: str, hi: str) -> str:
    cols = ",\n         ".join(
        f"MAX(CASE WHEN instrument = '{inst}' THEN {_KIND_SQL[kind]} END) AS {inst}_{kind}"
        for inst, kinds in CONTEXT_INSTRUMENTS.items() for kind in kinds)
    any_value = " OR ".join(f"{f} IS NOT NULL" for f in CONTEXT_FEATURES)
    return f"""lc AS (SELECT instrument, trading_date, close FROM index_closes
             WHERE trading_date BETWEEN {lo} AND {hi}
             QUALIFY row_number() OVER (PARTITION BY instrument, trading_date ORDER BY fetched_at DESC, close DESC NULLS LAST) = 1),
cal AS (SELECT DISTINCT trading_date FROM lc WHERE close IS NOT NULL),
grid AS (SELECT i.instrument, cal.trading_date, lc.close FROM cal CROSS JOIN (VALUES {_INSTRUMENTS}) i(instrument)
         LEFT JOIN lc ON lc.instrument = i.instrument AND lc.trading_date = cal.trading_date),
mv AS (SELECT *, LAG(close) OVER (PARTITION BY instrument ORDER BY trading_date) AS prev FROM grid),
m2 AS (SELECT instrument, trading_date, close,
              CASE WHEN close IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN (close / prev - 1) * 100 END AS pct,
              CASE WHEN close IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN close - prev END AS chg FROM mv),
wide AS (SELECT trading_date,
         {cols}
         FROM m2 GROUP BY trading_date),
derived AS (SELECT * FROM wide WHERE {any_value})"""


_MERGED = ", ".join(f"COALESCE(d.{f}, s.{f}) AS {f}" for f in CONTEXT_FEATURES)

LOAD_MARKET_CONTEXT_SQL = f"""WITH b AS (SELECT MAX(trading_date) - 7 AS lo FROM market_context),
{_features_sql("(SELECT lo FROM b)", "DATE '2026-12-31'")}
SELECT COALESCE(s.trading_date, d.trading_date) AS trading_date, {_MERGED},
       COALESCE(s.data_fetched_at, TIMESTAMP '2027-01-01 02:00:00') AS data_fetched_at
FROM market_context s FULL OUTER JOIN derived d ON s.trading_date = d.trading_date"""

REPAIR_MARKET_CONTEXT_DAY_SQL = f"""WITH {_features_sql("DATE '2026-12-13'", "DATE '2026-12-19'")}
SELECT s.trading_date, {_MERGED}, s.data_fetched_at
FROM market_context s LEFT JOIN (SELECT * FROM derived WHERE trading_date = DATE '2026-12-18') d ON s.trading_date = d.trading_date
WHERE s.trading_date = DATE '2026-12-18'"""

_D = "CAST(CAST(d AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"
_P = "CAST(CAST(p AS DECIMAL(38, 8)) * 100000000 AS HUGEINT)"
_FX_PCT = (f"CAST(CAST(sign(d) * sign(p) * ((abs({_D}) * 1000000 * 2 + abs({_P}))"
           f" // (2 * abs({_P}))) AS DECIMAL(38, 0)) / 10000 AS DECIMAL(10, 4))")

LOAD_FX_HISTORY_SQL = f"""
WITH pairs AS (SELECT symbol, vendor_symbol FROM fx_master WHERE upper(process_flag) = 'Y'),
resp AS (SELECT * FROM responses WHERE source = 'aggregates'
         QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1),
r AS (SELECT p.symbol, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS x
      FROM resp JOIN pairs p ON p.vendor_symbol = resp.request_key
      WHERE json_valid(body) AND COALESCE(json_extract_string(body, '$.status'), '') <> 'ERROR'
        AND COALESCE(CAST(json_extract(body, '$.resultsCount') AS BIGINT), 0) > 0
        AND json_type(body, '$.results') = 'ARRAY'),
bars AS (SELECT symbol,
                CAST(to_timestamp(CAST(json_extract(x, '$.t') AS BIGINT) / 1000) AT TIME ZONE 'UTC' AS DATE) AS trading_date,
                TRY_CAST(trim(json_extract_string(x, '$.o')) AS DECIMAL(18, 8)) AS open_price,
                TRY_CAST(trim(json_extract_string(x, '$.h')) AS DECIMAL(18, 8)) AS high_price,
                TRY_CAST(trim(json_extract_string(x, '$.l')) AS DECIMAL(18, 8)) AS low_price,
                TRY_CAST(trim(json_extract_string(x, '$.c')) AS DECIMAL(18, 8)) AS close_price,
                CAST(COALESCE(CAST(json_extract(x, '$.v') AS DOUBLE), 0) AS BIGINT) AS volume
         FROM r WHERE json_extract(x, '$.t') IS NOT NULL),
w AS (SELECT * FROM bars WHERE trading_date BETWEEN DATE '2026-12-31' - 365 AND DATE '2026-12-31'),
l AS (SELECT *, LAG(close_price) OVER (PARTITION BY symbol ORDER BY trading_date) AS previous_close FROM w),
k AS (SELECT *, close_price - previous_close AS d, previous_close AS p,
             previous_close IS NOT NULL AND previous_close <> 0 AND close_price <> 0 AS ok FROM l)
SELECT symbol, trading_date, open_price, high_price, low_price, close_price, volume, previous_close,
       CASE WHEN ok THEN CAST(d AS DECIMAL(18, 8)) END AS daily_change,
       CASE WHEN ok THEN {_FX_PCT} END AS daily_change_pct
FROM k"""

_INFO_DAY = """info AS (SELECT request_key AS ticker, body FROM responses
         WHERE source = 'info' AND target_date = DATE '2026-12-31'
         QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1),
att AS (SELECT m.market, m.ticker, i.body,
               COALESCE(json_valid(i.body) AND json_type(i.body) = 'OBJECT' AND len(json_keys(i.body)) > 0, false) AS loaded
        FROM equity_master m LEFT JOIN info i USING (ticker))"""

FUNDAMENTALS_LOAD_REPORT_SQL = f"""WITH {_INFO_DAY}
SELECT market, COUNT(*) AS attempted, COUNT(*) FILTER (WHERE loaded) AS loaded, COUNT(*) FILTER (WHERE NOT loaded) AS failed,
       COALESCE(list_slice(list_sort(list(ticker) FILTER (WHERE NOT loaded)), 1, 50), []) AS failed_symbols
FROM att GROUP BY market"""


def _fundamentals_sql() -> str:
    metric = {}
    for col, key, kind in FUNDAMENTAL_METRICS:
        if key is None:
            continue
        text = f"json_extract_string(body, '$.{key}')"
        metric[col] = _whole(text) if kind == "bigint" else _num(text)
    metric["peg_ratio"] = (f"CASE WHEN {metric['trailing_pe']} <> 0 AND {metric['earnings_growth']} > 0 "
                           f"THEN round({metric['trailing_pe']} / ({metric['earnings_growth']} * 100), 4) END")
    cols = ",\n       ".join(f"{metric[c]} AS {c}" for c, _, _ in FUNDAMENTAL_METRICS)
    name = ("COALESCE(NULLIF(json_extract_string(body, '$.longName'), ''), "
            "NULLIF(json_extract_string(body, '$.shortName'), ''))")
    return f"""WITH {_INFO_DAY}
SELECT market, ticker, {name} AS company_name, DATE '2026-12-31' AS fetch_date,
       {cols}
FROM att WHERE loaded"""


LOAD_FUNDAMENTALS_SQL = _fundamentals_sql()

def _fx_daily_sql() -> str:
    prices = ",\n       ".join(
        f"TRY_CAST(CASE WHEN {_num(f'json_extract_string(x, {chr(39)}$.mid.{k}{chr(39)})')} IS NOT NULL "
        f"THEN trim(json_extract_string(x, '$.mid.{k}')) END AS DECIMAL(18, 8)) AS {name}_price"
        for name, k in (("open", "o"), ("high", "h"), ("low", "l"), ("close", "c")))
    return f"""
WITH req AS (SELECT m.symbol, t.d AS trading_date, t.p FROM fx_master m,
                    (VALUES (DATE '2026-12-31', 0), (DATE '2026-12-30', 1)) t(d, p) WHERE m.is_active = 'Y'),
resp AS (SELECT * FROM responses WHERE source = 'candles'
         QUALIFY row_number() OVER (PARTITION BY request_key, target_date ORDER BY fetched_at DESC, response_id DESC) = 1),
c AS (SELECT request_key AS pair, target_date, CAST(json_extract(body, '$.candles') AS JSON[]) AS cs FROM resp
      WHERE json_valid(body) AND json_type(body, '$.candles') = 'ARRAY'),
e AS (SELECT pair, target_date, cs, generate_subscripts(cs, 1) AS i FROM c),
k AS (SELECT pair, target_date, i, cs[i] AS x FROM e WHERE COALESCE(CAST(json_extract(cs[i], '$.complete') AS BOOLEAN), false)),
lastc AS (SELECT pair, target_date, arg_max(x, i) AS x FROM k GROUP BY ALL),
pick AS (SELECT r.symbol, r.trading_date, l.x FROM req r JOIN lastc l ON l.pair = r.symbol AND l.target_date = r.trading_date
         QUALIFY row_number() OVER (PARTITION BY r.symbol ORDER BY r.p) = 1)
SELECT symbol, trading_date,
       CAST(((CAST(substr(json_extract_string(x, '$.time'), 1, 19) AS TIMESTAMP) AT TIME ZONE 'UTC')
             AT TIME ZONE 'America/New_York') + INTERVAL 7 HOUR AS DATE) AS candle_date,
       {prices},
       COALESCE(CAST(json_extract(x, '$.volume') AS BIGINT), 0) AS volume,
       CASE WHEN EXISTS (SELECT 1 FROM fx_bars b WHERE b.symbol = pick.symbol AND b.trading_date = pick.trading_date)
            THEN 'update' ELSE 'insert' END AS action
FROM pick"""


LOAD_FX_DAILY_SQL = _fx_daily_sql()

LOAD_EQUITY_DAY_SQL = f"""WITH {_FEED},
c AS (SELECT f.*, m.market, m.company_name AS company FROM feed f JOIN equity_master m USING (ticker)
      WHERE f.trading_date = DATE '2026-12-15' AND f.close_price IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM equity_bars b WHERE b.market = m.market AND b.ticker = m.ticker
                                                   AND b.trading_date = f.trading_date))
{_BAR_OUT}"""

_COMPLETE_CANDLES = """resp AS (SELECT * FROM fx_candles
         QUALIFY row_number() OVER (PARTITION BY request_key, target_date ORDER BY fetched_at DESC, response_id DESC) = 1),
lists AS (SELECT request_key AS symbol, target_date, CAST(json_extract(body, '$.candles') AS JSON[]) AS cs FROM resp
          WHERE json_valid(body) AND json_type(body, '$.candles') = 'ARRAY'),
filled AS (SELECT symbol, target_date, list_filter(cs, lambda x: COALESCE(CAST(json_extract(x, '$.complete') AS BOOLEAN), false))[-1] AS x
           FROM lists)"""

FX_DAILY_FAILURES_SQL = f"""WITH {_COMPLETE_CANDLES},
days AS (SELECT CAST(unnest(generate_series(DATE '2026-12-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
runs AS (SELECT d AS target_date, CASE WHEN dayofweek(d) = 1 THEN d - 3 ELSE d - 1 END AS fallback_date FROM days
         WHERE dayofweek(d) BETWEEN 1 AND 5)
SELECT target_date, fallback_date, symbol FROM runs, fx_master m WHERE is_active = 'Y'
AND NOT EXISTS (SELECT 1 FROM filled f WHERE f.symbol = m.symbol AND x IS NOT NULL AND f.target_date IN (runs.target_date, fallback_date))"""

_CANDLE_PRICES = ", ".join(f"TRY_CAST(trim(json_extract_string(x, '$.mid.{name[0]}')) AS DECIMAL(18, 8)) AS {name}_price"
                           for name in ("open", "high", "low", "close"))

LOAD_FX_DATE_SQL = f"""WITH {_COMPLETE_CANDLES},
bars AS (SELECT symbol, CAST(((CAST(substr(json_extract_string(x, '$.time'), 1, 19) AS TIMESTAMP) AT TIME ZONE 'UTC')
                              AT TIME ZONE 'America/New_York') + INTERVAL 7 HOUR AS DATE) AS candle_date, {_CANDLE_PRICES},
                COALESCE(CAST(json_extract(x, '$.volume') AS BIGINT), 0) AS volume
         FROM filled WHERE target_date = DATE '2026-12-14' AND x IS NOT NULL)
SELECT m.symbol, DATE '2026-12-14' AS trading_date, candle_date, open_price, high_price, low_price, close_price, volume,
       CASE WHEN b.symbol IS NULL THEN 'failed'
            WHEN EXISTS (SELECT 1 FROM fx_bars s WHERE s.symbol = m.symbol AND s.trading_date = DATE '2026-12-14') THEN 'updated'
            ELSE 'inserted' END AS status
FROM fx_master m LEFT JOIN bars b ON b.symbol = m.symbol AND b.close_price > 0 WHERE m.is_active = 'Y'"""
