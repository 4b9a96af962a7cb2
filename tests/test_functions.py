import datetime as dt

import pytest
from pyspark.sql import functions as F

from bourse.functions import calendar, numbers
from bourse.operators import master, merge, quality


def _one(spark, col, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first().y


def _one_sql(spark, fn, value, dtype="string"):
    """Apply a function that takes the SQL text of its input to one value."""
    return spark.createDataFrame([(value,)], f"x {dtype}").select(fn("x").alias("y")).first().y


@pytest.mark.parametrize("text,expected", [(" 1.5 ", 1.5), ("1e3", 1000.0), ("", None), ("N/A", None), ("-", None),
                                           ("Infinity", None), ("1,000", None), ("1d", None), ("NaN", None), ("1e400", None),
                                           (None, None)])
def test_clean_number(spark, text, expected):
    assert _one_sql(spark, numbers.clean_number, text) == expected


@pytest.mark.parametrize("text,expected", [("1200.0", 1200), (" 42 ", 42), ("9007199254740993", 9007199254740993),
                                           ("1.9", 1), ("-2.5", -2), ("1e3", 1000), ("1e400", None), ("1,200", None),
                                           ("NaN", None), ("", None), (None, None)])
def test_clean_whole_number(spark, text, expected):
    assert _one_sql(spark, numbers.clean_whole_number, text) == expected


@pytest.mark.parametrize("pe,growth,expected", [(30.0, 0.25, 1.2), (-10.0, 0.2, -0.5), (0.0, 0.2, None),
                                                (30.0, 0.0, None), (30.0, -0.1, None)])
def test_peg_ratio(spark, pe, growth, expected):
    row = spark.createDataFrame([(pe, growth)], "pe double, g double").select(
        numbers.peg_ratio(F.col("pe"), F.col("g")).alias("y")).first()
    assert row.y == expected


@pytest.mark.parametrize("text,expected", [("1,234,000", 1234000.0), ("", 0.0), ("NA", 0.0)])
def test_market_cap(spark, text, expected):
    assert _one_sql(spark, numbers.parse_market_cap, text) == expected


def test_local_trading_date(spark):
    assert _one(spark, numbers.local_date_from_text, "2025-03-21 00:00:00+05:30") == dt.date(2025, 3, 21)


@pytest.mark.parametrize("now,expected", [
    ("2025-11-24 21:59:00", (dt.date(2025, 11, 21), dt.date(2025, 11, 20))),   # Mon 16:59 New York
    ("2025-11-24 22:00:00", (dt.date(2025, 11, 24), dt.date(2025, 11, 21))),   # Mon 17:00 New York
    ("2025-11-23 23:00:00", (dt.date(2025, 11, 21), dt.date(2025, 11, 20))),   # Sun 18:00 New York
])
def test_target_and_fallback(spark, now, expected):
    t, f = calendar.target_and_fallback(F.to_timestamp(F.lit(now)))
    row = spark.range(1).select(t.alias("t"), f.alias("f")).first()
    assert (row.t, row.f) == expected


@pytest.mark.parametrize("sym,expected", [("M&M.NS", "M&M"), ("TAPARIA.BO", "TAPARIA"), ("BRK.B", "BRK.B")])
def test_strip_suffix(spark, sym, expected):
    assert _one(spark, numbers.strip_exchange_suffix, sym) == expected


def test_flags(spark):
    df = spark.createDataFrame([("Y",), ("y",), ("N",), ("1",), (None,)], "f string")
    assert [r.k for r in df.select(master.is_flagged(F.col("f")).alias("k")).collect()] == [True, True, False, False, False]


def test_merge_rules(spark):
    target = spark.createDataFrame([("a", 1, 2), ("b", 3, 4)], "k string, x int, y int")
    batch = spark.createDataFrame([("a", 9, None), ("c", 5, None)], "k string, x int, y int")

    def rows(df):
        return {r.k: (r.x, r.y) for r in df.collect()}

    assert rows(merge.insert_missing(target, batch, ["k"])) == {"a": (1, 2), "b": (3, 4), "c": (5, None)}
    assert rows(merge.upsert(target, batch, ["k"])) == {"a": (9, None), "b": (3, 4), "c": (5, None)}
    assert rows(merge.upsert_non_null(target, batch, ["k"])) == {"a": (9, 2), "b": (3, 4), "c": (5, None)}
    assert rows(merge.patch_existing(target, batch, ["k"])) == {"a": (9, 2), "b": (3, 4)}
    once = merge.upsert_non_null(target, batch, ["k"])
    assert rows(merge.upsert_non_null(once, batch, ["k"])) == rows(once)


def test_sector_share_and_duplicates(spark):
    m = spark.createDataFrame([("US", "A", "X"), ("US", "B", "X"), ("US", "C", "Y"), ("US", "D", None)],
                              "market string, ticker string, sector string")
    got = {r.sector: str(r.percentage) for r in master.sector_share(m).collect()}
    assert got == {"X": "50.00", "Y": "25.00"}
    bars = spark.createDataFrame([("US", "A", 1), ("US", "A", 1), ("US", "A", 1), ("US", "B", 2), ("US", "B", 2), ("US", "C", 3)],
                                 "market string, ticker string, trading_date int")
    assert quality.duplicate_keys(bars).count() == 2


def test_lookback_and_dates(spark):
    from bourse.operators import bars
    row = spark.range(1).select(
        *calendar.lookback_range(F.lit(None).cast("date"), F.to_date(F.lit("2026-12-31")), "incremental"),
        *calendar.lookback_range(F.to_date(F.lit("2026-12-18")), F.to_date(F.lit("2026-12-31")), "incremental"),
        calendar.format_date(calendar.parse_date(F.lit("2026-01-05")))).first()
    assert tuple(row)[:4] == (dt.date(2024, 12, 31), dt.date(2027, 1, 1), dt.date(2026, 12, 11), dt.date(2027, 1, 1))
    assert row[4] == "2026-01-05"
    df = spark.createDataFrame([(dt.date(2026, 1, d),) for d in range(1, 11)], "trading_date date")
    assert bars.date_slice(df, "2026-01-03", "2026-01-05").count() == 3
    assert bars.trailing_period(df, dt.date(2026, 1, 10), 3).count() == 4


def test_pair_codes_and_present(spark):
    row = spark.range(1).select(*numbers.pair_codes(F.lit("AUD"), F.lit("USD"))).first()
    assert tuple(row) == ("AUD_USD", "C:AUDUSD")
    m = spark.createDataFrame([({"industryKey": "k", "industryDisp": None},)], "m map<string,string>")
    got = m.select(numbers.first_present(F.col("m"), ["industryDisp", "industryKey"]).alias("v"),
                   numbers.first_present(F.col("m"), ["longName"], "N/A").alias("w")).first()
    assert (got.v, got.w) == (None, "N/A")


def test_decode_panel_and_seed(spark):
    from bourse.sources import payloads
    wide = spark.createDataFrame([("2026-01-02", 1.0, None), ("2026-01-05", 2.0, 3.0)], "Date string, a double, b double")
    long = payloads.decode_panel(wide, {"vix": "a", "sp500": "b", "dxy": "missing"})
    assert sorted((r.instrument, str(r.trading_date), r.close) for r in long.collect()) == [
        ("sp500", "2026-01-05", 3.0), ("vix", "2026-01-02", 1.0), ("vix", "2026-01-05", 2.0)]
    syms = spark.createDataFrame([("PDD",), ("PDD",), ("ABC",)], "symbol string")
    prof = spark.createDataFrame([("ABC", "Abc Inc")], "ticker string, company_name string")
    got = {r.ticker: r.company_name for r in master.seed_master(syms, prof, "US").collect()}
    assert got == {"PDD": "N/A", "ABC": "Abc Inc"}


def test_a_move_too_large_for_its_column_is_null(spark):
    from bourse.operators.bars import fill_daily_change
    bars = spark.sql("""SELECT CAST(close AS DECIMAL(18,6)) AS close_price, CAST(before AS DECIMAL(18,6)) AS previous_close,
                        CAST(NULL AS DECIMAL(18,6)) AS daily_change, CAST(NULL AS DECIMAL(10,4)) AS daily_change_pct
                        FROM VALUES (90000000, 0.000001), (3, 2) AS t(close, before)""")
    got = {int(row.close_price): row.daily_change_pct and float(row.daily_change_pct) for row in fill_daily_change(bars).collect()}
    assert got == {90000000: None, 3: 50.0}


def test_malformed_values_give_null_and_stop_nothing(spark):
    from bourse.functions.numbers import local_date_from_text, parse_instant
    from bourse.operators.bars import price_change

    # made-up rows: the first is valid, the second damaged
    rows = spark.createDataFrame([("2026-12-01 00:00:00-05:00", "2026-12-01T22:00:00.000000000Z", "1.1", "1.0"),
                                  ("2026-13-77 x", "soon", "900000000", "0.00000001")], "day string, instant string, close string, previous string")
    price = [F.col(name).cast("decimal(18,8)") for name in ("close", "previous")]
    good, bad = rows.select(local_date_from_text(F.col("day")), parse_instant(F.col("instant")), price_change(*price)[1]).collect()
    assert None not in good and tuple(bad) == (None, None, None)


def test_merge_rules_reduce_repeated_batch_keys(spark):
    target = spark.createDataFrame([("a", 1, 2)], "k string, x int, y int")
    batch = spark.createDataFrame([("a", 5, 7), ("a", 6, None), ("b", 8, 9), ("b", 9, None)], "k string, x int, y int")

    def rows(df):
        return sorted(tuple(row) for row in df.collect())

    assert rows(merge.insert_missing(target, batch, ["k"], ["x"])) == [("a", 1, 2), ("b", 8, 9)]
    assert rows(merge.upsert(target, batch, ["k"], order=["x"]).na.fill(-1)) == [("a", 6, -1), ("b", 9, -1)]
    assert rows(merge.upsert_non_null(target, batch, ["k"], ["x"])) == [("a", 6, 7), ("b", 9, 9)]
    assert rows(merge.patch_existing(target, batch, ["k"], ["x"])) == [("a", 6, 7)]


@pytest.mark.parametrize("text,expected", [("1.9999999", 1), ("-1.9999999", -1), ("12.0", 12), (".5", 0), ("1.2E3", 1200), ("9007199254740993", 9007199254740993),
                                           ("1e30", None), ("12x", None), ("", None), (None, None)])
def test_whole_part(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(numbers.clean_whole_number("t")).first()[0] == expected


def test_decoders_accept_one_whole_value_only(spark):
    """Made-up responses: each source once complete and once with text after the JSON."""
    from bourse.sources import payloads
    candle = '{"candles": [{"time": "2026-12-01T22:00:00Z", "complete": true, "volume": 12.0, "mid": {"o": "1", "h": "1", "l": "1", "c": "1"}}]}'
    bodies = {"candles": candle, "listing": '[{"symbol": "ABC"}]', "index_members": '{"data": [{"symbol": "ABC"}]}',
              "screener": '{"data": {"rows": [{"symbol": "ABC", "marketCap": "1,000"}]}}', "info": '{"longName": "Abc"}', "quote": '{"bid": 1.5}',
              "aggregates": '{"status": "OK", "resultsCount": 1, "results": [{"t": 1764547200000, "o": 1, "h": 1, "l": 1, "c": 1, "v": 1e30}]}'}
    rows = [(i, source, f"{source}{i}", 0, dt.date(2026, 12, 1), dt.datetime(2026, 12, 2), body + tail)
            for source, body in bodies.items() for i, tail in enumerate(("", " trailing text"))]
    responses = spark.createDataFrame(rows, "response_id long, source string, request_key string, source_order int, target_date date, "
                                            "fetched_at timestamp, body string")
    for decode in (payloads.decode_listings, payloads.decode_index_members, payloads.decode_screener, payloads.decode_profiles,
                   payloads.decode_quotes, payloads.decode_aggregates, payloads.decode_candles):
        assert decode(responses).count() == 1, decode.__name__
    assert payloads.decode_candles(responses).first().volume == 12


def test_symbol_tables_without_end_tags_and_with_a_byte_order_mark(spark):
    from bourse.sources import payloads
    page = "<table><tr><th>Name<th>Symbol<tr><td>Abc Inc<td>ABC<tr><td>Pdd</td><td> PDD </td></tr></table>"
    rows = [("constituents_html", page), ("constituents_csv", "\ufeffSymbol,Name\nXYZ,Xyz Inc\n")]
    responses = spark.createDataFrame([(source, "key", 0, 1, body) for source, body in rows],
                                      "source string, request_key string, source_order int, response_id long, body string")
    assert [r.symbol for r in payloads.extract_html_symbols(responses).collect()] == ["ABC", "PDD"]
    assert [r.symbol for r in payloads.read_constituents(responses).collect()] == ["XYZ"]
