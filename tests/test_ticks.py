import math
import re

import pandas as pd
import pytest

from bourse.operators import sequences as seqs
from bourse.operators import ticks as ops
from bourse.operators.recursion import reach
from bourse.plans import ticks as plans
from bourse.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (plans.tick_bands, plans.TICK_BANDS_SQL),
    (plans.tick_rsi, plans.TICK_RSI_SQL),
    (plans.tick_running_extremes, plans.TICK_RUNNING_EXTREMES_SQL),
    (plans.tick_momentum, plans.TICK_MOMENTUM_SQL),
    (plans.session_bars, plans.SESSION_BARS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, fn, sql):
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), root, sql, tol=1e-7)


SPLIT = [ops.tick_bands, ops.tick_rsi, ops.tick_running_extremes, ops.tick_momentum]


@pytest.mark.parametrize("fn", SPLIT, ids=[f.__name__ for f in SPLIT])
def test_small_chunks_equal_reference(spark, sf001, fn):
    """Chunks of 150 ticks split every busy symbol; the result must not change."""
    sql = dict((c[0].__name__, c[1]) for c in CASES)[fn.__name__]
    assert_same(fn(read_table(spark, sf001, "ticks"), chunk_rows=150), sf001, sql, tol=1e-7)


@pytest.mark.parametrize("fn", [ops.tick_bands, ops.tick_momentum, ops.tick_rsi, ops.tick_running_extremes], ids=lambda fn: fn.__name__)
def test_no_task_keeps_a_table_of_the_ticks_it_has_seen(spark, sf001, fn):
    """Repeats are told by sorting, which can use the disk; a hash table of all ticks of a task takes several times their size."""
    plan = fn(read_table(spark, sf001, "ticks"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and not re.search(r"Aggregate \[[^\]]*tick_id", plan)


def test_repeated_ticks_are_numbered_once(spark):
    # made-up ticks: two are repeated, two share their time, one has no price
    rows = [(1, "A", 10, 1.0), (2, "A", 20, 2.0), (1, "A", 10, 1.0), (3, "A", 20, 2.0), (2, "A", 20, 2.0), (4, "A", 7300, 4.0),
            (5, "A", 7200, None), (1, "A", 10, 1.0), (6, "B", 5, 1.0)]
    ticks = spark.createDataFrame(rows, "tick_id bigint, symbol string, at bigint, price double").selectExpr(
        "tick_id", "symbol", "timestamp_seconds(at) AS ts", "price")
    got = sorted((r.symbol, r.seq, r.tick_id) for r in ops.kept_ticks(ticks).collect())
    assert got == [("A", 1, 1), ("A", 2, 2), ("A", 3, 3), ("A", 4, 4), ("B", 1, 6)]


def _ticks_of_uneven_hours(spark):
    """Made-up ticks: hours of 0 to 12 ticks, some of them repeated, without a price or without a symbol. Returns them and each symbol's prices in order."""
    rows, prices, n = [], {"A": [], "B": []}, 0
    for hour, count in enumerate([1, 0, 2, 1, 12, 4, 0, 0, 5, 3, 6, 1, 1, 1, 1, 9]):
        for i in range(count):
            for symbol in prices if hour % 3 else ["A"]:
                n += 1
                price = None if n % 11 == 5 else 100.0 + n * 37 % 13
                rows += [(n, symbol, 3600 * hour + i // 2, price)] * (1 + (n % 4 == 0))
                if price is not None:
                    prices[symbol].append((n, price))
            rows.append((1000 + n, None, 3600 * hour + i, 1.0))
    ticks = spark.createDataFrame(rows, "tick_id bigint, symbol string, at bigint, price double").selectExpr(
        "tick_id", "symbol", "timestamp_seconds(at) AS ts", "price")
    return ticks, {symbol: pd.Series(dict(pairs)) for symbol, pairs in prices.items()}


@pytest.mark.parametrize("chunk_rows", [4, 7, ops.DEFAULT_CHUNK_ROWS])
def test_bands_reach_over_short_and_empty_hours(spark, chunk_rows):
    ticks, prices = _ticks_of_uneven_hours(spark)
    got = {row.tick_id: row for row in ops.tick_bands(ticks, chunk_rows=chunk_rows).collect()}
    assert len(got) == sum(map(len, prices.values()))
    for series in prices.values():
        mean, sd = series.rolling(5).mean(), series.rolling(5).std()
        for n in series.index:
            expected = [None] * 3 if math.isnan(mean[n]) else [mean[n], mean[n] + 2 * sd[n], mean[n] - 2 * sd[n]]
            assert [got[n].rolling_avg, got[n].bollinger_upper, got[n].bollinger_lower] == pytest.approx(expected), n


@pytest.mark.parametrize("chunk_rows", [1, 7, ops.DEFAULT_CHUNK_ROWS])
def test_momentum_reaches_over_short_and_empty_hours(spark, chunk_rows):
    ticks, prices = _ticks_of_uneven_hours(spark)
    got = {row.tick_id: row for row in ops.tick_momentum(ticks, chunk_rows=chunk_rows).collect()}
    assert len(got) == sum(map(len, prices.values()))
    for series in prices.values():
        moves = series.diff().fillna(0.0)
        up, down = moves.clip(lower=0).cumsum(), (-moves).clip(lower=0).cumsum()
        for n in series.index:
            assert [got[n].buying_momentum, got[n].selling_momentum] == pytest.approx([up[n], down[n]]), n


def _shuffles(df):
    """What each shuffle of the physical plan deals rows out by."""
    return re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()))


@pytest.mark.parametrize("fn", [ops.tick_bands, ops.tick_momentum], ids=lambda fn: fn.__name__)
def test_only_the_borders_of_hours_are_shuffled_again(spark, sf001, fn):
    ticks = read_table(spark, sf001, "ticks")
    assert set(_shuffles(fn(ticks))) == {"symbol, _bucket", "symbol"}
    borders = seqs.number_rows(ops.kept_ticks(ticks, numbered=False), "symbol", "_bucket", ops.ORDER, border=4)
    assert borders.groupBy("symbol", "_bucket").count().agg({"count": "max"}).first()[0] == 8


def _sequential_ema(root):
    t = pd.read_parquet(f"{root}/ticks.parquet")
    t = t[t.price.notna()].drop_duplicates("tick_id").sort_values(["symbol", "ts", "tick_id"])
    out = {}
    for _, g in t.groupby("symbol"):
        e = None
        for tid, p in zip(g.tick_id, g.price):
            e = p if e is None else (2 / 6) * p + (1 - 2 / 6) * e
            out[tid] = e
    return out


@pytest.mark.parametrize("chunk_rows", [150, ops.DEFAULT_CHUNK_ROWS])
def test_tick_ema_equals_sequential_recursion(spark, sf001, chunk_rows):
    expected = _sequential_ema(sf001)
    got = ops.tick_ema(read_table(spark, sf001, "ticks"), chunk_rows=chunk_rows).select("tick_id", "ema").collect()
    assert len(got) == len(expected)
    for r in got:
        assert math.isclose(r.ema, expected[r.tick_id], rel_tol=1e-12), (r, expected[r.tick_id])


def test_tick_ema_of_a_busy_symbol_is_cut_into_small_pieces(spark):
    """Python holds a whole piece several times over, so a piece must stay small however many ticks a symbol has."""
    ticks = spark.range(250_001).selectExpr("id AS tick_id", "'A' AS symbol", "timestamp_seconds(id) AS ts", "1D + id % 7 AS price")
    assert ops.DEFAULT_CHUNK_ROWS <= 100_000
    expected = pd.Series([1.0 + i % 7 for i in range(250_001)]).ewm(span=ops.EMA_SPAN, adjust=False).mean()
    for row in ops.tick_ema(ticks).where("tick_id % 50000 < 3").collect():
        assert math.isclose(row.ema, expected[row.tick_id], rel_tol=1e-12), row


def test_tick_ema_needs_no_pass_for_where_pieces_start(spark, sf001):
    """Ticks before a piece's halo have a weight of exactly 0, so nothing has to be summed over the whole series and joined."""
    assert (1 - 2 / 6) ** reach(ops.EMA_SPAN) == 0
    plan = ops.tick_ema(read_table(spark, sf001, "ticks"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_tick_ema_remembers_a_huge_price_of_the_piece_before(spark):
    """Made-up prices: one of 1e300 shortly before a piece's end still decides the averages of the next piece."""
    halo = reach(ops.EMA_SPAN)
    ticks = spark.range(3 * halo).selectExpr(
        "id AS tick_id", "'A' AS symbol", "timestamp_seconds(id) AS ts", f"if(id = {halo - 200}, 1e300, 1D + id % 7) AS price")
    prices = pd.Series([1e300 if i == halo - 200 else 1.0 + i % 7 for i in range(3 * halo)])
    expected = prices.ewm(span=ops.EMA_SPAN, adjust=False).mean()
    for row in ops.tick_ema(ticks, chunk_rows=150).collect():
        assert math.isclose(row.ema, expected[row.tick_id], rel_tol=1e-12), row


def test_session_crosses_clock_change(spark):
    # made-up ticks around the 2026-11-01 New York clock change
    rows = [(1, "EUR_USD", "2026-10-30 20:59:00", 1.0), (2, "EUR_USD", "2026-10-30 21:01:00", 2.0),
            (3, "EUR_USD", "2026-11-02 21:59:00", 3.0), (4, "EUR_USD", "2026-11-02 22:01:00", 4.0),
            (4, "EUR_USD", "2026-11-02 22:01:00", 4.0)]
    df = spark.createDataFrame(rows, "tick_id bigint, symbol string, ts string, price double").selectExpr(
        "tick_id", "symbol", "to_timestamp(ts) AS ts", "price")
    got = {(str(r.session_date), r.tick_count) for r in ops.session_bars(df).collect()}
    assert got == {("2026-10-30", 1), ("2026-10-31", 1), ("2026-11-02", 1), ("2026-11-03", 1)}


def test_all_indicators_in_parts_equal_the_single_ones(spark, sf001):
    """Ticks given in three parts, each going on from the state after the one before."""
    ticks = read_table(spark, sf001, "ticks")
    bounds = ["2026-01-01", "2026-10-22", "2026-10-29 13:30", "2027-01-01"]
    state, found = None, {}
    for start, stop in zip(bounds, bounds[1:]):
        part = ops.tick_indicators(ops.kept_ticks(ticks.where(f"ts >= '{start}' AND ts < '{stop}'")), state, chunk_rows=150).checkpoint()
        state = ops.last_state(part, state).checkpoint()
        found |= {row.tick_id: row for row in part.collect()}
    for query in (ops.tick_ema, ops.tick_bands, ops.tick_rsi, ops.tick_running_extremes, ops.tick_momentum):
        single = query(ticks)
        names = single.columns[4:]
        rows = single.collect()
        assert len(rows) == len(found)
        for row in rows:
            for name in names:
                one, two = row[name], found[row.tick_id][name]
                assert (one is None) == (two is None) and (one is None or math.isclose(one, two, rel_tol=1e-6, abs_tol=1e-6)), (name, row)


def test_all_indicators_read_the_ticks_three_times(spark, sf001, workdir):
    """Once for the rows, and twice, with few columns, for what each piece starts from. The finished rows aren't worked out again for it."""
    ops.kept_ticks(read_table(spark, sf001, "ticks")).write.parquet(f"{workdir}/kept")
    plan = ops.tick_indicators(spark.read.parquet(f"{workdir}/kept"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
