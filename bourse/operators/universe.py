"""Symbol-universe reconciliation: candidate lists against the symbol master.

Universes are built from decoded vendor lists (``bourse.sources.payloads``); set differences are
anti-joins on (market, symbol), which Spark runs as shuffled or broadcast hash joins depending on
the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numbers import add_suffix, strip_exchange_suffix
from bourse.schemas import MASTER_COLUMNS
from bourse.sources import payloads

US_TOP_K = 2000
INDIAN_SUFFIX = ".NS"


def us_candidates(responses: DataFrame, k: int = US_TOP_K) -> DataFrame:
    """The k largest screener rows across exchanges, cut before de-duplication.

    Symbols are trimmed; empty ones and class or warrant lines ('/', '^', '$') are dropped. The
    sort is stable on (market cap desc, exchange order, position); ``orderBy().limit(k)`` runs as a
    per-partition top-k, so only k rows per task reach the final merge.
    """
    rows = payloads.decode_screener(responses).withColumn("symbol", F.trim("symbol"))
    keep = payloads.usable_symbol(F.col("symbol")) & ~F.col("symbol").rlike(r"[/^$]")
    top = (rows.where(keep)
           .orderBy(F.col("market_cap").desc(), F.col("source_order").asc(), F.col("pos").asc())
           .limit(k))
    return top.select("symbol").distinct()


def indian_lists(responses: DataFrame) -> DataFrame:
    """Every Indian symbol list: (list_key, source_order, response_id, symbol), trimmed, non-empty."""
    cols = ["list_key", "source_order", "response_id", "symbol"]
    members = payloads.decode_index_members(responses).withColumnRenamed("index_name", "list_key")
    listings = payloads.decode_listings(responses).withColumnRenamed("source_key", "list_key")
    csvs = (payloads.read_constituents(responses).withColumnRenamed("file", "list_key")
            .withColumn("symbol", F.trim("symbol")).where(payloads.usable_symbol(F.col("symbol"))))
    return members.select(*cols).unionByName(listings.select(*cols)).unionByName(csvs.select(*cols))


def indian_universe(responses: DataFrame) -> DataFrame:
    """Distinct union of the Indian lists (binary comparison after trimming)."""
    return indian_lists(responses).select("symbol").distinct()


def listed_constituents(responses: DataFrame) -> DataFrame:
    """Distinct (market, symbol) on the published constituent lists: web pages for 'US', files for 'IN' (without suffix)."""
    pages = payloads.extract_html_symbols(responses).select(F.lit("US").alias("market"), "symbol")
    files = payloads.read_constituents(responses).select(F.lit("IN").alias("market"), "symbol")
    return pages.unionByName(files).distinct()


def constituent_gaps(responses: DataFrame, master: DataFrame, longest: int = 10) -> DataFrame:
    """Symbols that only the constituent lists have ('missing') or only the master has ('extra'), per market.

    The lists' filler 'nan' is no symbol, nor is a US entry of over ``longest`` characters, which is a company name in the wrong
    column. Both sides are counted in one aggregation by (market, symbol), so neither is joined.
    """
    symbol = F.col("symbol")
    listed = listed_constituents(responses).where((symbol != "nan") & ((F.col("market") != "US") | (F.length(symbol) <= longest)))
    known = _master_forms(master).where(F.col("market").isin("US", "IN") & F.col("_form").isNotNull())
    sides = listed.withColumn("is_listed", F.lit(True)).unionByName(
        known.select("market", F.col("_form").alias("symbol"), F.lit(False).alias("is_listed")))
    found = sides.groupBy("market", "symbol").agg(F.bool_or("is_listed").alias("listed"), F.bool_and("is_listed").alias("only_listed"))
    return found.where(F.col("listed") == F.col("only_listed")).select(
        "market", "symbol", F.when(F.col("listed"), "missing").otherwise("extra").alias("status"))


def universes(responses: DataFrame) -> DataFrame:
    """(market, symbol) for both markets; Indian symbols carry the exchange suffix."""
    us = us_candidates(responses).select(F.lit("US").alias("market"), "symbol")
    india = indian_universe(responses).select(F.lit("IN").alias("market"), add_suffix(F.col("symbol"), INDIAN_SUFFIX).alias("symbol"))
    return us.unionByName(india)


def missing_symbols(responses: DataFrame, master: DataFrame) -> DataFrame:
    """Universe symbols the master lacks, per market (exact, case-sensitive)."""
    known = master.select("market", F.col("ticker").alias("symbol"))
    return universes(responses).join(known, ["market", "symbol"], "left_anti")


def _master_forms(master: DataFrame) -> DataFrame:
    """Master tickers in the form the universe uses: Indian tickers without '.NS' / '.BO'."""
    form = F.when(F.col("market") == "IN", strip_exchange_suffix(F.col("ticker"))).otherwise(F.col("ticker"))
    return master.select("market", "ticker", form.alias("_form"))


def _universe_forms(responses: DataFrame) -> DataFrame:
    us = us_candidates(responses).select(F.lit("US").alias("market"), F.col("symbol").alias("_form"))
    india = indian_universe(responses).select(F.lit("IN").alias("market"), F.col("symbol").alias("_form"))
    return us.unionByName(india)


def stale_symbols(responses: DataFrame, master: DataFrame) -> DataFrame:
    """Master tickers absent from their market's universe: possible delistings, reported only."""
    return (_master_forms(master).join(_universe_forms(responses), ["market", "_form"], "left_anti")
            .select("market", "ticker"))


def reconcile_summary(responses: DataFrame, master: DataFrame) -> DataFrame:
    """Per market: master size, universe size, missing, extra and the size after adding the missing."""
    in_master = master.groupBy("market").agg(F.countDistinct("ticker").alias("in_master"))
    uni = universes(responses)
    in_universe = uni.groupBy("market").agg(F.count(F.lit(1)).alias("in_universe"))
    missing = missing_symbols(responses, master).groupBy("market").agg(F.count(F.lit(1)).alias("missing"))
    extra = (stale_symbols(responses, master).select("market", "ticker").distinct()
             .groupBy("market").agg(F.count(F.lit(1)).alias("extra")))
    markets = master.select("market").unionByName(uni.select("market")).distinct()
    out = (markets.join(in_master, "market", "left").join(in_universe, "market", "left")
           .join(missing, "market", "left").join(extra, "market", "left"))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("in_master", "in_universe", "missing", "extra")]
    out = out.select("market", *counts)
    return out.withColumn("after_insert", F.col("in_master") + F.col("missing"))


def source_contribution(responses: DataFrame) -> DataFrame:
    """How many new Indian symbols each list adds to the lists before it (by source_order, then id).

    Each symbol is credited to the first list that names it (a min over a struct key, computed as
    a partial aggregate), then lists are ranked and a running total taken over the small per-list
    counts.
    """
    lists = indian_lists(responses)
    first = lists.groupBy("symbol").agg(F.min(F.struct("source_order", "response_id", "list_key")).alias("f"))
    per_list = first.groupBy(F.col("f.source_order").alias("source_order"), F.col("f.response_id").alias("response_id"),
                             F.col("f.list_key").alias("list_key")).agg(F.count(F.lit(1)).alias("new_symbols"))
    running = F.sum("new_symbols").over(Window.orderBy("source_order", "response_id")
                                        .rowsBetween(Window.unboundedPreceding, 0))
    return per_list.select("list_key", F.col("source_order").cast("int").alias("source_order"),
                           "new_symbols", running.alias("running_total"))


def _master_rows(rows: DataFrame) -> DataFrame:
    return rows.select(*MASTER_COLUMNS)


def missing_with_profiles(responses: DataFrame, master: DataFrame, now) -> DataFrame:
    """Missing universe symbols as classified master rows queued for backfill; ``company_name`` is NULL without a profile name."""
    profiles = payloads.decode_profiles(responses).withColumnRenamed("ticker", "symbol")
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return _master_rows(missing_symbols(responses, master).join(profiles, "symbol", "left").select(
        "market", F.col("symbol").alias("ticker"), "company_name", F.lit("Y").alias("process_flag"), "sector",
        "industry", F.lit(None).cast("string").alias("sub_industry"), "business_summary", stamp.alias("last_updated")))


def onboard_symbols(responses: DataFrame, master: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Missing universe symbols that have a profile name, as new master rows. Returns (added rows, skipped symbols)."""
    rows = missing_with_profiles(responses, master, now)
    named = F.col("company_name").isNotNull()
    return rows.where(named), rows.where(~named).select("market", F.col("ticker").alias("symbol"))


def onboard_placeholders(responses: DataFrame, master: DataFrame, placeholder: str = "TBD", flag: str = "1") -> DataFrame:
    """Every missing universe symbol as a master row awaiting a real name."""
    none = F.lit(None).cast("string")
    return _master_rows(missing_symbols(responses, master).select(
        "market", F.col("symbol").alias("ticker"), F.lit(placeholder).alias("company_name"),
        F.lit(flag).alias("process_flag"), none.alias("sector"), none.alias("industry"), none.alias("sub_industry"),
        none.alias("business_summary"), F.lit(None).cast("timestamp_ntz").alias("last_updated")))
