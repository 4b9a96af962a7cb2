"""Batch loads: decoded feeds and payloads turned into rows for the stored tables.

Each function returns the rows a load would write (plus what it rejects), as lazy DataFrames;
the jobs in ``bourse.plans.loads`` apply them with the merge rules. Every per-symbol choice is a
join plus an aggregate or a small window over one symbol-day, never a loop over symbols.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.calendar import previous_weekday, target_and_fallback
from bourse.functions.numbers import clean_number, clean_whole_number, first_non_empty, parse_instant, peg_ratio
from bourse.operators import bars as bar_ops
from bourse.operators.master import is_flagged
from bourse.operators.ticks import session_date
from bourse.schemas import EQUITY_BAR_COLUMNS, FUNDAMENTAL_METRICS, PRICE
from bourse.sources import payloads
from bourse.sources.feed import decode_bars, decode_fx_bars

BAR_KEY = ["market", "ticker", "trading_date"]


def _date(value) -> Column:
    return F.lit(str(value)).cast("date")


def _first_delivery(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the earliest fetched row (ties: lowest close); a key is one symbol-day."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").asc(), F.col("close_price").asc_nulls_last(),
                                          F.col("volume").asc_nulls_last())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _with_master(decoded: DataFrame, master: DataFrame) -> DataFrame:
    """Only master symbols load; market and company come from the master row as stored."""
    m = master.select("ticker", "market", F.col("company_name").alias("company"), "process_flag")
    return decoded.join(m, "ticker")


def _split_rejects(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    bad = F.col("close_price").isNull()
    rejected = rows.where(bad).withColumn("reason", F.lit("close_missing"))
    return rows.where(~bad), rejected


def equity_incremental(master: DataFrame, stored: DataFrame, feed: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Bars after each symbol's last stored date (or the last 365 days without history) up to as_of.

    Returns (rows to append, rejected feed rows). Every appended date is after the symbol's stored
    high-water mark, so no stored key can be touched or repeated; only the small per-symbol
    high-water table is joined to the feed, never the stored bars themselves.
    """
    hwm = stored.groupBy("market", "ticker").agg(F.max("trading_date").alias("_last"))
    rows = _with_master(decode_bars(feed), master).join(hwm, ["market", "ticker"], "left")
    start = F.coalesce(F.date_add("_last", 1), F.date_sub(_date(as_of), 365))
    rows = rows.where(F.col("trading_date").between(start, _date(as_of)))
    good, rejected = _split_rejects(rows)
    return _first_delivery(good, BAR_KEY).select(*EQUITY_BAR_COLUMNS), rejected


def equity_history(master: DataFrame, stored: DataFrame, feed: DataFrame, as_of, days: int = 1000) -> tuple[DataFrame, DataFrame]:
    """Backfill of queued symbols: feed bars of the last ``days`` days whose key is not stored.

    The stored side of the existence check is cut to the window and to queued symbols before the
    anti-join, so the join reads the partitions that can match and nothing else.
    """
    start, end = F.date_sub(_date(as_of), days), _date(as_of)
    queued = master.where(is_flagged(F.col("process_flag")))
    rows = _with_master(decode_bars(feed), queued).where(F.col("trading_date").between(start, end))
    window = stored.where(F.col("trading_date").between(start, end)).select(*BAR_KEY)
    window = window.join(queued.select("market", "ticker"), ["market", "ticker"], "left_semi").distinct()
    rows = rows.join(window, BAR_KEY, "left_anti")
    good, rejected = _split_rejects(rows)
    return _first_delivery(good, BAR_KEY).select(*EQUITY_BAR_COLUMNS), rejected


def _decimal(c: Column) -> Column:
    """A price as DECIMAL(18,8); number text converts exactly (rounded half up), doubles as stored."""
    return c.try_cast(PRICE)


def last_complete_candles(responses: DataFrame) -> DataFrame:
    """For each pair and requested date, the last complete candle ``c`` of the newest response; no row without one."""
    newest = payloads.latest_per_key(payloads.of_source(responses, "candles"), ["request_key", "target_date"],
                                     [F.col("fetched_at").desc()])
    return payloads.decode_candles(newest, as_text=True).where(F.col("complete")).groupBy("pair", "target_date").agg(
        F.max_by(F.struct("candle_time", "open", "high", "low", "close", "volume"), F.col("pos")).alias("c"))


def fx_daily(master: DataFrame, responses: DataFrame, stored: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """One closed daily candle per active pair, with a previous-weekday fallback.

    For each request (pair, date) the latest candle response is used; its last complete candle
    (array order) is the bar, stamped with the requested date. Returns (bars, failed pairs).
    """
    spark = master.sparkSession
    epoch = now.replace(tzinfo=dt.timezone.utc).timestamp() if now.tzinfo is None else now.timestamp()
    clock = spark.range(1).select(F.timestamp_seconds(F.lit(epoch)).alias("now"))
    target, fallback = target_and_fallback(F.col("now"))
    dates = clock.select(F.explode(F.array(F.struct(target.alias("d"), F.lit(0).alias("p")),
                                           F.struct(fallback.alias("d"), F.lit(1).alias("p")))).alias("r"))
    pairs = master.where(F.col("is_active") == "Y").select("symbol", "currency_from", "currency_to")
    requests = pairs.crossJoin(F.broadcast(dates)).select("symbol", "currency_from", "currency_to",
                                                          F.col("r.d").alias("trading_date"), F.col("r.p").alias("priority"))
    last = last_complete_candles(responses)
    found = requests.join(last, (requests.symbol == last.pair) & (requests.trading_date == last.target_date))
    chosen = found.groupBy("symbol", "currency_from", "currency_to").agg(
        F.min_by(F.struct("trading_date", "c"), F.col("priority")).alias("pick"))
    bars = chosen.select(
        "symbol", "currency_from", "currency_to", F.col("pick.trading_date").alias("trading_date"),
        session_date(parse_instant(F.col("pick.c.candle_time"))).alias("candle_date"),
        *[_decimal(F.col(f"pick.c.{k}")).alias(f"{k}_price") for k in ("open", "high", "low", "close")],
        F.col("pick.c.volume").cast("bigint").alias("volume"))
    requested = F.broadcast(dates.select(F.col("r.d").alias("trading_date")))
    keys = (stored.select("symbol", "trading_date").join(requested, "trading_date", "left_semi")
            .distinct().withColumn("_stored", F.lit(True)))
    bars = (bars.join(keys, ["symbol", "trading_date"], "left")
            .withColumn("action", F.when(F.col("_stored"), F.lit("update")).otherwise(F.lit("insert"))).drop("_stored"))
    failed = pairs.join(chosen.select("symbol"), "symbol", "left_anti").select("symbol", F.lit("no_complete_candle").alias("reason"))
    return bars, failed


def fx_history(master: DataFrame, responses: DataFrame, as_of, days: int = 365) -> tuple[DataFrame, DataFrame]:
    """A year of daily aggregates for queued pairs with previous close and change derived in-batch.

    Returns (bars, pairs that loaded). Unsorted results are ordered by date within each pair.
    """
    pairs = master.where(is_flagged(F.col("process_flag"))).select("symbol", "currency_from", "currency_to", "vendor_symbol")
    newest = payloads.latest_per_key(payloads.of_source(responses, "aggregates"), ["request_key"], [F.col("fetched_at").desc()])
    rows = payloads.decode_aggregates(newest, as_text=True).join(pairs, "vendor_symbol")
    rows = rows.where(F.col("trading_date").between(F.date_sub(_date(as_of), days), _date(as_of)))
    rows = (rows.groupBy("symbol", "currency_from", "currency_to", "trading_date")
            .agg(F.max(F.struct("t", "open", "high", "low", "close", "volume")).alias("r")))
    bars = rows.select("symbol", "currency_from", "currency_to", "trading_date",
                       *[_decimal(F.col(f"r.{k}")).alias(f"{k}_price") for k in ("open", "high", "low", "close")],
                       F.col("r.volume").alias("volume"))
    bars = bar_ops.previous_close(bars, ("symbol",), "trading_date")
    loaded = bars.select("symbol").distinct()
    return bars, loaded


def fx_range(master: DataFrame, feed: DataFrame, responses: DataFrame, start, end) -> DataFrame:
    """Landed bars of active pairs dated start..end with the latest quote snapshot attached.

    Bars without a readable close are kept, for the load to set aside. Every bar of a pair carries the same quote fields; its previous close is
    the quote's, and the change is derived from that (so it describes the move from the quote's previous close).
    """
    pairs = master.where(F.col("is_active") == "Y").select("symbol", "currency_from", "currency_to", "vendor_symbol")
    rows = (decode_fx_bars(feed).where(F.col("trading_date").between(_date(start), _date(end)))
            .join(pairs, "vendor_symbol"))
    bars = rows.join(payloads.decode_quotes(responses), "symbol", "left").select(
        "symbol", "currency_from", "currency_to", "trading_date", *[f"{k}_price" for k in ("open", "high", "low", "close")], "volume",
        _decimal(F.col("previous_close")).alias("previous_close"),
        _decimal(F.col("bid")).alias("bid_price"), _decimal(F.col("ask")).alias("ask_price"),
        *[_decimal(F.col(c)).alias(c) for c in ("fifty_two_week_high", "fifty_two_week_low", "fifty_day_avg", "two_hundred_day_avg")],
        "exchange", "market_state")
    change, pct = bar_ops.price_change(F.col("close_price"), F.col("previous_close"))
    return bars.withColumn("daily_change", change).withColumn("daily_change_pct", pct)


def fx_date(master: DataFrame, responses: DataFrame, stored: DataFrame, target) -> DataFrame:
    """One chosen session of every active pair, without falling back to another date.

    ``status`` is 'inserted', 'updated' (the date was stored) or 'failed': no complete candle, or no positive close.
    """
    pairs = master.where(F.col("is_active") == "Y").select("symbol", "currency_from", "currency_to")
    candles = last_complete_candles(responses.where(F.col("target_date") == _date(target))).select(F.col("pair").alias("symbol"), "c")
    keys = stored.where(F.col("trading_date") == _date(target)).select("symbol").distinct().withColumn("_stored", F.lit(True))
    good = _decimal(F.col("c.close")) > 0
    rows = pairs.join(candles.where(good), "symbol", "left").join(keys, "symbol", "left")
    status = F.when(F.col("c").isNull(), "failed").when(F.col("_stored"), "updated").otherwise("inserted")
    return rows.select(
        "symbol", "currency_from", "currency_to", _date(target).alias("trading_date"),
        session_date(parse_instant(F.col("c.candle_time"))).alias("candle_date"),
        *[_decimal(F.col(f"c.{k}")).alias(f"{k}_price") for k in ("open", "high", "low", "close")],
        F.col("c.volume").cast("bigint").alias("volume"), status.alias("status"))


def fx_daily_failures(master: DataFrame, responses: DataFrame, first, last) -> DataFrame:
    """(target_date, fallback_date, symbol) for each weekday run from ``first`` to ``last`` and active pair that neither date fills.

    Runs and pairs are two short lists, so their product is as small as the report of the runs would be.
    """
    spark = master.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(_date(first), _date(last))).alias("target_date")).where(F.weekday("target_date") < 5)
    runs = days.withColumn("fallback_date", previous_weekday(F.col("target_date")))
    expected = master.where(F.col("is_active") == "Y").select("symbol").crossJoin(F.broadcast(runs))
    filled = last_complete_candles(responses).select("pair", F.col("target_date").alias("filled"))
    for date in ("target_date", "fallback_date"):
        expected = expected.join(filled, (expected.symbol == filled.pair) & (expected[date] == filled.filled), "left_anti")
    return expected.select("target_date", "fallback_date", "symbol")


def equity_day(master: DataFrame, stored: DataFrame, feed: DataFrame, day, tickers: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """One chosen day's bars of every master symbol, or of ``tickers``, that aren't stored yet.

    Returns (rows to append, selected symbols without a bar that day). Process flags and other stored dates don't matter.
    """
    if tickers is not None:
        master = master.where(F.col("ticker").isin(tickers))
    good, _ = _split_rejects(_with_master(decode_bars(feed).where(F.col("trading_date") == _date(day)), master))
    first = _first_delivery(good, BAR_KEY).select(*EQUITY_BAR_COLUMNS)
    empty = master.select("market", "ticker").join(good.select("market", "ticker"), ["market", "ticker"], "left_anti")
    return first.join(stored.where(F.col("trading_date") == _date(day)).select(*BAR_KEY), BAR_KEY, "left_anti").select(
        *EQUITY_BAR_COLUMNS), empty


def stored_history_keys(master: DataFrame, stored: DataFrame, feed: DataFrame, as_of, days: int = 1000) -> DataFrame:
    """Keys with a usable feed bar that ``equity_history`` leaves alone because they are stored."""
    start, end = F.date_sub(_date(as_of), days), _date(as_of)
    rows = _with_master(decode_bars(feed), master.where(is_flagged(F.col("process_flag")))).where(F.col("trading_date").between(start, end))
    window = stored.where(F.col("trading_date").between(start, end)).select(*BAR_KEY)
    return rows.where(F.col("close_price").isNotNull()).select(*BAR_KEY).distinct().join(window, BAR_KEY, "left_semi")


def load_outcomes(load: str, markets: DataFrame, selected: DataFrame, written: DataFrame, left_alone: DataFrame | None = None) -> DataFrame:
    """Per market: symbols selected, loaded and empty, and bars inserted, updated and skipped.

    ``selected`` and ``left_alone`` have (market, symbol), the latter once for each bar; ``written`` has ``stored`` too: whether the
    bar's key was stored before. All are marks on one list of symbols, so each market of ``markets`` has its row.
    """
    marks = {"selected": "0L", "inserted": "0L", "updated": "0L", "skipped": "0L"}

    def marked(rows: DataFrame, **values: str) -> DataFrame:
        return rows.selectExpr("market", "symbol", *[f"{value} AS {name}" for name, value in (marks | values).items()])

    rows = marked(markets.selectExpr("market", "CAST(NULL AS string) AS symbol")).unionByName(marked(selected, selected="1L")).unionByName(
        marked(written, inserted="if(stored, 0L, 1L)", updated="if(stored, 1L, 0L)"))
    if left_alone is not None:
        rows = rows.unionByName(marked(left_alone, skipped="1L"))
    by_symbol = rows.groupBy("market", "symbol").agg(F.max("selected").alias("selected"), *[F.sum(n).alias(n) for n in ("inserted", "updated", "skipped")])
    return by_symbol.groupBy("market").agg(
        F.sum("selected").alias("attempted"), F.count_if(F.col("inserted") + F.col("updated") > 0).alias("loaded"),
        *[F.sum(n).alias(n) for n in ("inserted", "updated", "skipped")]).selectExpr(
        f"'{load}' AS load", "market", "attempted", "loaded", "attempted - loaded AS empty", "inserted", "updated", "skipped")


FUNDAMENTAL_COLUMNS = ["market", "ticker", "company_name", "fetch_date"] + [c for c, _, _ in FUNDAMENTAL_METRICS]


def fundamentals_snapshot(master: DataFrame, responses: DataFrame, fetch_date) -> DataFrame:
    """The day's cleaned fundamentals: one row per master ticker with a usable profile body.

    ``loaded`` is true when the body is a non-empty JSON object; the snapshot is those rows.
    Returns every master ticker with ``loaded`` and the metric columns (NULL when not loaded).
    """
    day = payloads.of_source(responses, "info").where(F.col("target_date") == _date(fetch_date))
    newest = payloads.latest_per_key(day, ["request_key"], [F.col("fetched_at").desc()])
    bodies = newest.select(F.col("request_key").alias("ticker"), payloads.body_map(F.col("body")).alias("m"))
    rows = master.select("market", "ticker").join(bodies, "ticker", "left")
    loaded = F.coalesce(F.size("m") > 0, F.lit(False))

    def value(key: str, kind: str) -> Column:
        text = f"m['{key}']"
        return clean_whole_number(text) if kind == "bigint" else clean_number(text)

    metrics = {c: value(k, t) for c, k, t in FUNDAMENTAL_METRICS if k is not None}
    metrics["peg_ratio"] = peg_ratio(metrics["trailing_pe"], metrics["earnings_growth"])
    name = first_non_empty(F.col("m").getItem("longName"), F.col("m").getItem("shortName"))
    return rows.select(
        "market", "ticker", name.alias("company_name"), _date(fetch_date).alias("fetch_date"),
        *[metrics[c].alias(c) for c, _, _ in FUNDAMENTAL_METRICS], loaded.alias("loaded"))


def load_report(attempts: DataFrame, max_listed: int = 50) -> DataFrame:
    """Per market: attempted, loaded and failed symbols, with the first failed tickers in binary order.

    The failed list comes from a per-market top-k (``row_number() <= k``, planned as a group
    limit), so at most k tickers per market are ever collected.
    """
    counts = attempts.groupBy("market").agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if("loaded").alias("loaded"),
        F.count_if(~F.col("loaded")).alias("failed"))
    w = Window.partitionBy("market").orderBy("ticker")
    first = (attempts.where(~F.col("loaded")).withColumn("_rn", F.row_number().over(w))
             .where(F.col("_rn") <= max_listed)
             .groupBy("market").agg(F.array_sort(F.collect_list("ticker")).alias("failed_symbols")))
    return (counts.join(first, "market", "left")
            .select("market", "attempted", "loaded", "failed",
                    F.coalesce("failed_symbols", F.array().cast("array<string>")).alias("failed_symbols")))
