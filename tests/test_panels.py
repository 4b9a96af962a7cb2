"""Panels that join tables by date, and averages computed in pieces."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bourse.operators import indicators as ops
from bourse.operators.asof import last_before
from bourse.plans import indicators, panels
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_equity_context_panel_matches_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(panels.equity_context_panel(spark, root), root, panels.EQUITY_CONTEXT_PANEL_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stock_status_board_matches_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(panels.stock_status_board(spark, root), root, panels.STOCK_STATUS_BOARD_SQL)


def test_context_panel_shuffles_bars_once(spark, odd):
    plan = panels.equity_context_panel(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(market") == 2  # bars and company figures, once each


def test_only_strictly_earlier_rows_are_found(spark):
    day = lambda n: dt.date(2026, 1, n)
    left = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(6)), ("b", day(9)), (None, day(9))], "k string, d date")
    right = spark.createDataFrame([("a", day(5), 1.0), ("a", day(4), None), ("c", day(1), 3.0), (None, day(2), 4.0)], "k string, e date, v double")
    found = {(row.k, row.d.day): (row.e and row.e.day, row.v) for row in last_before(left, right, ["k"], "d", "e").collect()}
    assert found == {("a", 1): (None, None), ("a", 5): (4, None), ("a", 6): (5, 1.0), ("b", 9): (None, None), (None, 9): (2, 4.0)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recursive_averages_match_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(indicators.recursive_ema_macd(spark, root), root, indicators.RECURSIVE_EMA_MACD_SQL)


def _bars(spark, closes):
    return spark.createDataFrame([("X", dt.date(2020, 1, 1) + dt.timedelta(i), c) for i, c in enumerate(closes)],
                                 "symbol string, trading_date date, close_price double")


def test_recursive_macd_on_made_up_closes(spark):
    got = ops.recursive_macd(_bars(spark, [10.0, 11.0, 13.0])).orderBy("trading_date").collect()
    assert [round(row.MACD, 6) for row in got] == [0, 0.079772, 0.300907]
    flat = ops.recursive_macd(_bars(spark, [0.1] * 700), chunk_rows=100)
    assert flat.where((F.col("MACD") != 0) | (F.col("EMA_200") != 0.1) | (F.col("MACD_Signal") != ops.BEARISH)).isEmpty()


def test_pieces_of_any_size_give_the_same_averages(spark):
    pick = random.Random(1)
    bars = _bars(spark, [pick.uniform(1, 200) for _ in range(500)])
    whole, cut = ([tuple(row) for row in ops.recursive_macd(bars, chunk_rows=n).orderBy("trading_date").collect()] for n in (1000, 7))
    for one, two in zip(whole, cut, strict=True):
        assert one[6] == two[6] and all(abs(a - b) < 1e-9 for a, b in zip(one[2:6] + one[7:], two[2:6] + two[7:]))
