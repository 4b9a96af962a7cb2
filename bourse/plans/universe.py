"""Decoded vendor payloads and symbol-universe reconciliation queries.

Queries take ``(spark, root)``; ``*_SQL`` constants state the JSON decoders' results for DuckDB.
CSV- and HTML-derived results have no SQL statement and are checked against a direct parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import universe as uni
from bourse.sources import payloads
from bourse.sources.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def decode_candles(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_candles(_responses(spark, root))


def decode_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_aggregates(_responses(spark, root))


def decode_profiles(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_profiles(_responses(spark, root))


def decode_quotes(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_quotes(_responses(spark, root))


def decode_screener(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_screener(_responses(spark, root)).drop("source_order")


def top_by_market_cap(spark: SparkSession, root: str) -> DataFrame:
    """The US candidate universe: the 2,000 largest screener rows, then distinct symbols."""
    return uni.us_candidates(_responses(spark, root))


def decode_index_members(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_index_members(_responses(spark, root)).select("index_name", "symbol").distinct()


def decode_listings(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode_listings(_responses(spark, root)).select("source_key", "symbol").distinct()


def read_constituents(spark: SparkSession, root: str) -> DataFrame:
    return payloads.read_constituents(_responses(spark, root)).select("file", "symbol").distinct()


def extract_html_symbols(spark: SparkSession, root: str) -> DataFrame:
    return payloads.extract_html_symbols(_responses(spark, root)).select("page", "symbol").distinct()


def union_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of the Indian symbol lists."""
    return uni.indian_universe(_responses(spark, root))


def missing_symbols(spark: SparkSession, root: str) -> DataFrame:
    return uni.missing_symbols(_responses(spark, root), read_table(spark, root, "equity_master"))


def stale_symbols(spark: SparkSession, root: str) -> DataFrame:
    return uni.stale_symbols(_responses(spark, root), read_table(spark, root, "equity_master"))


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    return uni.reconcile_summary(_responses(spark, root), read_table(spark, root, "equity_master"))


def index_constituent_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Index constituents that the master lacks, and master symbols on no constituent list."""
    return uni.constituent_gaps(_responses(spark, root), read_table(spark, root, "equity_master"))


def source_contribution(spark: SparkSession, root: str) -> DataFrame:
    return uni.source_contribution(_responses(spark, root))


_NUM = "TRY_CAST(CASE WHEN regexp_matches(trim({x}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim({x}) END AS DOUBLE)"


def _num(x: str) -> str:
    return _NUM.format(x=x)


DECODE_CANDLES_SQL = f"""
WITH r AS (SELECT response_id, request_key AS pair, target_date, CAST(json_extract(body, '$.candles') AS JSON[]) AS cs
           FROM responses WHERE source = 'candles' AND json_valid(body) AND json_type(body, '$.candles') = 'ARRAY'),
e AS (SELECT response_id, pair, target_date, cs, generate_subscripts(cs, 1) AS i FROM r)
SELECT response_id, CAST(i - 1 AS INTEGER) AS pos, pair, target_date,
       json_extract_string(cs[i], '$.time') AS candle_time,
       COALESCE(CAST(json_extract(cs[i], '$.complete') AS BOOLEAN), false) AS complete,
       COALESCE(CAST(json_extract(cs[i], '$.volume') AS BIGINT), 0) AS volume,
       {_num("json_extract_string(cs[i], '$.mid.o')")} AS open,
       {_num("json_extract_string(cs[i], '$.mid.h')")} AS high,
       {_num("json_extract_string(cs[i], '$.mid.l')")} AS low,
       {_num("json_extract_string(cs[i], '$.mid.c')")} AS close
FROM e"""

DECODE_AGGREGATES_SQL = """
WITH r AS (SELECT response_id, request_key AS vendor_symbol, CAST(json_extract(body, '$.results') AS JSON[]) AS rs
           FROM responses
           WHERE source = 'aggregates' AND json_valid(body)
             AND COALESCE(json_extract_string(body, '$.status'), '') <> 'ERROR'
             AND COALESCE(CAST(json_extract(body, '$.resultsCount') AS BIGINT), 0) > 0
             AND json_type(body, '$.results') = 'ARRAY'),
e AS (SELECT response_id, vendor_symbol, unnest(rs) AS x FROM r)
SELECT response_id, vendor_symbol,
       CAST(to_timestamp(CAST(json_extract(x, '$.t') AS BIGINT) / 1000) AT TIME ZONE 'UTC' AS DATE) AS trading_date,
       CAST(json_extract(x, '$.o') AS DOUBLE) AS open, CAST(json_extract(x, '$.h') AS DOUBLE) AS high,
       CAST(json_extract(x, '$.l') AS DOUBLE) AS low, CAST(json_extract(x, '$.c') AS DOUBLE) AS close,
       CAST(COALESCE(CAST(json_extract(x, '$.v') AS DOUBLE), 0) AS BIGINT) AS volume
FROM e WHERE json_extract(x, '$.t') IS NOT NULL"""

_PROFILE_KEYS = "['longName', 'shortName', 'sector', 'industryDisp', 'industry', 'longBusinessSummary']"

DECODE_PROFILES_SQL = f"""
WITH n AS (SELECT * FROM responses WHERE source = 'info'
           QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY target_date DESC, fetched_at DESC, response_id DESC) = 1),
o AS (SELECT request_key AS ticker, body FROM n
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND len(list_intersect(json_keys(body), {_PROFILE_KEYS})) > 0)
SELECT ticker,
       COALESCE(NULLIF(json_extract_string(body, '$.longName'), ''), NULLIF(json_extract_string(body, '$.shortName'), '')) AS company_name,
       json_extract_string(body, '$.sector') AS sector,
       COALESCE(NULLIF(json_extract_string(body, '$.industryDisp'), ''), NULLIF(json_extract_string(body, '$.industry'), '')) AS industry,
       substring(json_extract_string(body, '$.longBusinessSummary'), 1, 5000) AS business_summary
FROM o"""

_QUOTE_KEYS = "['previousClose', 'bid', 'ask', 'fiftyTwoWeekHigh', 'fiftyTwoWeekLow', 'fiftyDayAverage', 'twoHundredDayAverage', 'exchange', 'marketState']"

DECODE_QUOTES_SQL = f"""
WITH n AS (SELECT * FROM responses WHERE source = 'quote'
           QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1),
o AS (SELECT request_key AS symbol, body FROM n
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND len(list_intersect(json_keys(body), {_QUOTE_KEYS})) > 0)
SELECT symbol,
       {_num("json_extract_string(body, '$.previousClose')")} AS previous_close,
       {_num("json_extract_string(body, '$.bid')")} AS bid,
       {_num("json_extract_string(body, '$.ask')")} AS ask,
       {_num("json_extract_string(body, '$.fiftyTwoWeekHigh')")} AS fifty_two_week_high,
       {_num("json_extract_string(body, '$.fiftyTwoWeekLow')")} AS fifty_two_week_low,
       {_num("json_extract_string(body, '$.fiftyDayAverage')")} AS fifty_day_avg,
       {_num("json_extract_string(body, '$.twoHundredDayAverage')")} AS two_hundred_day_avg,
       COALESCE(json_extract_string(body, '$.exchange'), 'CCY') AS exchange,
       COALESCE(json_extract_string(body, '$.marketState'), 'REGULAR') AS market_state
FROM o"""

_SCREENER_ROWS = """
WITH r AS (SELECT request_key AS exchange, source_order,
                  CAST(COALESCE(json_extract(body, '$.data.table.rows'), json_extract(body, '$.data.rows')) AS JSON[]) AS rs
           FROM responses WHERE source = 'screener' AND json_valid(body)),
e AS (SELECT exchange, source_order, rs, generate_subscripts(rs, 1) AS i FROM r WHERE rs IS NOT NULL),
s AS (SELECT exchange, source_order, CAST(i - 1 AS INTEGER) AS pos, json_extract_string(rs[i], '$.symbol') AS symbol,
             COALESCE(""" + _num("replace(json_extract_string(rs[i], '$.marketCap'), ',', '')") + """, 0.0) AS market_cap
      FROM e)"""

DECODE_SCREENER_SQL = _SCREENER_ROWS + "\nSELECT exchange, pos, symbol, market_cap FROM s"

TOP_BY_MARKET_CAP_SQL = _SCREENER_ROWS + """,
t AS (SELECT trim(symbol) AS symbol, market_cap, source_order, pos FROM s),
k AS (SELECT * FROM t WHERE symbol IS NOT NULL AND symbol <> '' AND NOT regexp_matches(symbol, '[/^$]')
      ORDER BY market_cap DESC, source_order, pos LIMIT 2000)
SELECT DISTINCT symbol FROM k"""

DECODE_INDEX_MEMBERS_SQL = """
WITH r AS (SELECT request_key AS index_name, CAST(json_extract(body, '$.data') AS JSON[]) AS rs
           FROM responses WHERE source = 'index_members' AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT index_name, trim(json_extract_string(unnest(rs), '$.symbol')) AS symbol FROM r)
SELECT DISTINCT index_name, symbol FROM e
WHERE symbol IS NOT NULL AND symbol <> '' AND NOT starts_with(symbol, 'NIFTY') AND NOT contains(symbol, 'India VIX')"""

DECODE_LISTINGS_SQL = """
WITH v AS (SELECT request_key AS source_key, body FROM responses WHERE source = 'listing' AND json_valid(body)),
nested AS (SELECT source_key, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS it FROM v
           WHERE json_type(body, '$.data') = 'ARRAY'),
flat AS (SELECT source_key, unnest(CAST(body AS JSON[])) AS it FROM v WHERE json_type(body) = 'ARRAY'),
syms AS (SELECT source_key, json_extract_string(it, '$.metadata.symbol') AS s FROM nested WHERE json_type(it) = 'OBJECT'
         UNION ALL
         SELECT source_key, json_extract_string(it, '$.symbol') AS s FROM flat WHERE json_type(it) = 'OBJECT')
SELECT DISTINCT source_key, trim(s) AS symbol FROM syms WHERE trim(s) <> ''"""
