"""Decoders for landed vendor responses.

Responses land in one table (``response_id, source, request_key, source_order, target_date,
fetched_at, body``), one row per request. Each decoder filters one ``source`` and parses every
body in parallel: JSON through ``from_json`` / VARIANT functions inside the JVM, CSV and HTML
through small per-partition parsers (``mapInPandas``), since Spark has no reader for text held in
a column. A body that is NULL, not the expected JSON shape, or lacks the named fields yields no
rows; such requests show up in load reports as failures instead.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.numbers import clean_number, clean_whole_number, epoch_ms_utc_date, first_non_empty, parse_market_cap

CANDLES_SCHEMA = ("struct<candles: array<struct<time: string, complete: boolean, volume: string, "
                  "mid: struct<o: string, h: string, l: string, c: string>>>>")
AGGREGATES_SCHEMA = ("struct<status: string, resultsCount: bigint, results: array<struct<t: bigint, "
                     "o: string, h: string, l: string, c: string, v: string>>>")
SCREENER_ROWS = "array<struct<symbol: string, marketCap: string>>"
SCREENER_SCHEMA = f"struct<data: struct<table: struct<rows: {SCREENER_ROWS}>, rows: {SCREENER_ROWS}>>"
MEMBERS_SCHEMA = "struct<data: array<struct<symbol: string>>>"
OBJECT_MAP = "map<string,string>"

PROFILE_KEYS = ["longName", "shortName", "sector", "industryDisp", "industry", "longBusinessSummary"]
QUOTE_FIELDS = [
    ("previous_close", "previousClose"), ("bid", "bid"), ("ask", "ask"),
    ("fifty_two_week_high", "fiftyTwoWeekHigh"), ("fifty_two_week_low", "fiftyTwoWeekLow"),
    ("fifty_day_avg", "fiftyDayAverage"), ("two_hundred_day_avg", "twoHundredDayAverage"),
]
SUMMARY_CHARS = 5000


def of_source(responses: DataFrame, source: str) -> DataFrame:
    return responses.where(F.col("source") == source)


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (newest first); one small group per request key."""
    w = Window.partitionBy(*keys).orderBy(*order, F.col("response_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def whole_json(body: Column) -> Column:
    """``body`` if it is one JSON value and nothing else, NULL if other text follows (which ``from_json`` would ignore)."""
    return F.when(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, body)


def body_map(body: Column) -> Column:
    """A JSON object body as map<string,string> (numbers keep their text); NULL otherwise."""
    return F.from_json(whole_json(body), OBJECT_MAP)


def _field(key: str) -> Column:
    return F.col("m").getItem(key)


def _has_any(m: Column, keys: list[str]) -> Column:
    return F.coalesce(F.exists(F.map_keys(m), lambda k: k.isin(keys)), F.lit(False))


def decode_candles(responses: DataFrame, as_text: bool = False) -> DataFrame:
    """One row per element of ``candles[]`` with its 0-based position; flags and volume defaulted.

    ``as_text=True`` keeps the mid prices as the trimmed text sent, for exact DECIMAL conversion.
    """
    parsed = of_source(responses, "candles").select(
        "response_id", F.col("request_key").alias("pair"), "target_date",
        F.from_json(whole_json(F.col("body")), CANDLES_SCHEMA).getField("candles").alias("_candles"))
    exploded = parsed.select("response_id", "pair", "target_date", F.posexplode("_candles").alias("pos", "c"))
    c = F.col("c")
    return exploded.select(
        "response_id", F.col("pos").cast("int").alias("pos"), "pair", "target_date",
        c.getField("time").alias("candle_time"),
        F.coalesce(c.getField("complete"), F.lit(False)).alias("complete"),
        F.coalesce(clean_whole_number("c.volume"), F.lit(0).cast("bigint")).alias("volume"),
        *[(F.when(clean_number(f"c.mid.{k}").isNotNull(), F.trim(c.getField("mid").getField(k)))
           if as_text else clean_number(f"c.mid.{k}")).alias(name)
          for name, k in (("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"))],
    )


def decode_aggregates(responses: DataFrame, as_text: bool = False) -> DataFrame:
    """Daily bars from aggregate responses; none when the status is 'ERROR' or the count is 0/absent.

    Prices are read as the number text the vendor sent; ``as_text=True`` keeps that text so a
    caller can convert it to an exact DECIMAL without passing through a binary double, and adds the time ``t`` of the result.
    """
    parsed = of_source(responses, "aggregates").select(
        "response_id", F.col("request_key").alias("vendor_symbol"), F.from_json(whole_json(F.col("body")), AGGREGATES_SCHEMA).alias("p"))
    ok = (F.coalesce(F.col("p.status"), F.lit("")) != "ERROR") & (F.coalesce(F.col("p.resultsCount"), F.lit(0)) > 0)
    rows = parsed.where(ok).select("response_id", "vendor_symbol", F.explode("p.results").alias("r"))
    r = F.col("r")

    def price(k: str) -> Column:
        return F.trim(r.getField(k)) if as_text else clean_number(f"r.{k}")

    return rows.where(r.getField("t").isNotNull()).select(
        "response_id", "vendor_symbol", epoch_ms_utc_date(r.getField("t")).alias("trading_date"),
        price("o").alias("open"), price("h").alias("high"), price("l").alias("low"), price("c").alias("close"),
        F.coalesce(clean_number("r.v"), F.lit(0.0)).try_cast("bigint").alias("volume"), *([r.getField("t").alias("t")] if as_text else []),
    )


def decode_profiles(responses: DataFrame) -> DataFrame:
    """Name, classification and summary per ticker from its newest profile response.

    The newest response is chosen first (target date, then fetch time); if its body is not a JSON
    object with at least one profile field, the ticker has no profile.
    """
    newest = latest_per_key(of_source(responses, "info"), ["request_key"],
                            [F.col("target_date").desc(), F.col("fetched_at").desc()])
    m = body_map(F.col("body"))
    parsed = newest.select(F.col("request_key").alias("ticker"), m.alias("m")).where(_has_any(F.col("m"), PROFILE_KEYS))
    g = _field
    return parsed.select(
        "ticker",
        first_non_empty(g("longName"), g("shortName")).alias("company_name"),
        g("sector").alias("sector"),
        first_non_empty(g("industryDisp"), g("industry")).alias("industry"),
        F.substring(g("longBusinessSummary"), 1, SUMMARY_CHARS).alias("business_summary"),
    )


def long_names(responses: DataFrame) -> DataFrame:
    """(ticker, company_name) as the newest profile response of each ticker sends it, '' and NULL included. No row without the field."""
    newest = latest_per_key(of_source(responses, "info"), ["request_key"],
                            [F.col("target_date").desc(), F.col("fetched_at").desc()])
    parsed = newest.select(F.col("request_key").alias("ticker"), body_map(F.col("body")).alias("m"))
    return parsed.where(_has_any(F.col("m"), ["longName"])).select("ticker", _field("longName").alias("company_name"))


def decode_quotes(responses: DataFrame) -> DataFrame:
    """Quote snapshot per pair from its latest quote response; exchange and market state defaulted."""
    newest = latest_per_key(of_source(responses, "quote"), ["request_key"], [F.col("fetched_at").desc()])
    keys = [k for _, k in QUOTE_FIELDS] + ["exchange", "marketState"]
    parsed = newest.select(F.col("request_key").alias("symbol"), body_map(F.col("body")).alias("m")).where(
        _has_any(F.col("m"), keys))
    g = _field
    return parsed.select(
        "symbol", *[clean_number(f"m['{k}']").alias(name) for name, k in QUOTE_FIELDS],
        F.coalesce(g("exchange"), F.lit("CCY")).alias("exchange"),
        F.coalesce(g("marketState"), F.lit("REGULAR")).alias("market_state"),
    )


def decode_screener(responses: DataFrame) -> DataFrame:
    """Screener rows (``data.table.rows[]`` or ``data.rows[]``) with position and parsed market cap."""
    parsed = of_source(responses, "screener").select(
        F.col("request_key").alias("exchange"), "source_order", F.from_json(whole_json(F.col("body")), SCREENER_SCHEMA).alias("p"))
    rows = F.coalesce(F.col("p.data.table.rows"), F.col("p.data.rows"))
    exploded = parsed.select("exchange", "source_order", F.posexplode(rows).alias("pos", "r"))
    return exploded.select(
        "exchange", F.col("pos").cast("int").alias("pos"), F.col("r.symbol").alias("symbol"),
        parse_market_cap("r.marketCap").alias("market_cap"), "source_order")


def usable_symbol(symbol: Column) -> Column:
    return symbol.isNotNull() & (symbol != "")


def decode_index_members(responses: DataFrame) -> DataFrame:
    """Index constituents; the index's own row ('NIFTY ...') and 'India VIX' are dropped."""
    parsed = of_source(responses, "index_members").select(
        F.col("request_key").alias("index_name"), "source_order", "response_id",
        F.explode(F.from_json(whole_json(F.col("body")), MEMBERS_SCHEMA).getField("data")).alias("r"))
    sym = F.trim(F.col("r.symbol"))
    keep = usable_symbol(sym) & ~sym.startswith("NIFTY") & ~sym.contains("India VIX")
    return parsed.select("index_name", "source_order", "response_id", sym.alias("symbol")).where(keep)


def decode_listings(responses: DataFrame) -> DataFrame:
    """Listed symbols from ``data[].metadata.symbol`` or from object items of a top-level array."""
    v = F.try_parse_json(whole_json(F.col("body")))
    parsed = of_source(responses, "listing").select(
        F.col("request_key").alias("source_key"), "source_order", "response_id", v.alias("v"))
    nested = F.try_variant_get("v", "$.data", "array<variant>")
    items = F.coalesce(nested, F.try_variant_get("v", "$", "array<variant>"))
    exploded = parsed.select("source_key", "source_order", "response_id", nested.isNotNull().alias("_nested"),
                             F.explode(items).alias("it"))
    is_object = F.schema_of_variant("it").startswith("OBJECT")
    symbol = F.when(F.col("_nested"), F.try_variant_get("it", "$.metadata.symbol", "string")).otherwise(
        F.try_variant_get("it", "$.symbol", "string"))
    sym = F.trim(symbol)
    return (exploded.where(is_object).select("source_key", "source_order", "response_id", sym.alias("symbol"))
            .where(usable_symbol(F.col("symbol"))))


CSV_OUT = "file string, source_order int, response_id bigint, symbol string"


def _csv_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse each CSV body with its header; files without a 'Symbol' column give nothing."""
    for pdf in batches:
        out = []
        for key, order, rid, body in zip(pdf["request_key"], pdf["source_order"], pdf["response_id"], pdf["body"]):
            if not isinstance(body, str):
                continue
            reader = csv.reader(io.StringIO(body.removeprefix("\ufeff")))
            header = next(reader, None)
            if not header or "Symbol" not in [h.strip() for h in header]:
                continue
            col = [h.strip() for h in header].index("Symbol")
            for row in reader:
                if len(row) > col and row[col].strip():
                    out.append((key, order, rid, row[col].strip()))
        yield pd.DataFrame(out, columns=["file", "source_order", "response_id", "symbol"])


def read_constituents(responses: DataFrame) -> DataFrame:
    """The trimmed, non-empty ``Symbol`` column of every landed CSV constituent file."""
    bodies = of_source(responses, "constituents_csv").select("request_key", "source_order", "response_id", "body")
    return bodies.mapInPandas(_csv_symbols, CSV_OUT)


class _TableCells(HTMLParser):
    """Collects tables as lists of rows of cell texts (entities decoded).

    HTML lets pages leave out the end tags of cells and rows, so the next cell, the next row or the table's end closes a cell.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self._stack: list[list[list[str]]] = []
        self._cells: list[list[str] | None] = []  # the open cell of each open table

    def _close_cell(self):
        if self._cells and self._cells[-1] is not None:
            self._stack[-1][-1].append("".join(self._cells[-1]))
            self._cells[-1] = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self._stack.append([])
            self._cells.append(None)
        elif tag == "tr" and self._stack:
            self._close_cell()
            self._stack[-1].append([])
        elif tag in ("td", "th") and self._stack and self._stack[-1]:
            self._close_cell()
            self._cells[-1] = []

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr"):
            self._close_cell()
        elif tag == "table" and self._stack:
            self._close_cell()
            self._cells.pop()
            self.tables.append(self._stack.pop())

    def handle_data(self, data):
        if self._cells and self._cells[-1] is not None:
            self._cells[-1].append(data)


HTML_OUT = "page string, source_order int, response_id bigint, symbol string"


def _html_symbols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for key, order, rid, body in zip(pdf["request_key"], pdf["source_order"], pdf["response_id"], pdf["body"]):
            if not isinstance(body, str):
                continue
            parser = _TableCells()
            parser.feed(body)
            parser.close()
            for table in parser.tables:
                if not table:
                    continue
                header = [c.strip() for c in table[0]]
                if "Symbol" not in header:
                    continue
                col = header.index("Symbol")
                for row in table[1:]:
                    if len(row) > col and row[col].strip():
                        out.append((key, order, rid, row[col].strip()))
                break
        yield pd.DataFrame(out, columns=["page", "source_order", "response_id", "symbol"])


def extract_html_symbols(responses: DataFrame) -> DataFrame:
    """Symbols of the first table whose header row has a 'Symbol' cell, per landed HTML page."""
    bodies = of_source(responses, "constituents_html").select("request_key", "source_order", "response_id", "body")
    return bodies.mapInPandas(_html_symbols, HTML_OUT)


def complete_candles(candles: DataFrame) -> DataFrame:
    """Drop candles that are still forming (or do not say)."""
    return candles.where(F.col("complete"))


def decode_panel(wide: DataFrame, columns: dict[str, str], date_col: str = "Date") -> DataFrame:
    """A wide multi-instrument frame as long (instrument, trading_date, close) rows.

    ``columns`` maps an instrument to its close column; instruments whose column is absent are
    skipped, as are rows without a close.
    """
    present = {inst: col for inst, col in columns.items() if col in wide.columns}
    if not present:
        return wide.sparkSession.createDataFrame([], "instrument string, trading_date date, close double")
    long = wide.select(F.to_date(F.col(date_col)).alias("trading_date"),
                       *[F.col(c).cast("double").alias(inst) for inst, c in present.items()])
    return (long.unpivot("trading_date", list(present), "instrument", "close")
            .where(F.col("close").isNotNull()).select("instrument", "trading_date", "close"))
