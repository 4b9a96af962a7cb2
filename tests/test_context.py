import datetime as dt

from bourse.operators import context
from bourse.schemas import CONTEXT_FEATURES

MOVES = "instrument string, trading_date date, close double, pct double, change double"


def test_pivot_keeps_only_dates_with_a_feature(spark):
    d1, d2, d3, d4 = (dt.date(2026, 3, d) for d in (2, 3, 4, 5))
    moves = spark.createDataFrame([
        # A sector fund only reports its return; a close without a previous close gives no feature.
        ("xlk", d1, 10.0, None, None),
        # The volatility index reports its close even on its first day.
        ("vix", d2, 20.0, None, None),
        ("xlk", d2, 11.0, 10.0, 1.0),
        # The yield reports close and absolute change, not the percent move.
        ("us_10y_yield", d3, None, 1.5, None),
        ("us_10y_yield", d4, 4.2, 2.0, 0.1),
        ("nifty_it", d4, None, None, None),
    ], MOVES)
    wide = context.pivot_features(moves)
    assert wide.columns == ["trading_date", *CONTEXT_FEATURES]
    rows = {r.trading_date: r.asDict() for r in wide.collect()}
    assert sorted(rows) == [d2, d4]
    assert rows[d2]["vix_close"] == 20.0 and rows[d2]["vix_change_pct"] is None
    assert rows[d2]["xlk_return_1d"] == 10.0
    assert rows[d4]["us_10y_yield_close"] == 4.2 and rows[d4]["us_10y_yield_change"] == 0.1
    assert sum(v is not None for k, v in rows[d4].items() if k != "trading_date") == 2


def test_merge_never_erases_and_stamps_new_dates(spark):
    features = ", ".join(f"{f} double" for f in CONTEXT_FEATURES)
    stored = spark.createDataFrame(
        [(dt.date(2026, 3, 2), *([1.0] * len(CONTEXT_FEATURES)), dt.datetime(2026, 3, 2, 23, 0))],
        f"trading_date date, {features}, data_fetched_at timestamp_ntz")
    derived = spark.createDataFrame(
        [(dt.date(2026, 3, 2), *([None] * (len(CONTEXT_FEATURES) - 1)), 5.0),
         (dt.date(2026, 3, 3), *([2.0] * len(CONTEXT_FEATURES)))],
        f"trading_date date, {features}")
    now = dt.datetime(2026, 3, 4, 1, 2, 3)
    merged = {r.trading_date: r for r in context.merge_features(stored, derived, now).collect()}
    old = merged[dt.date(2026, 3, 2)]
    assert old[CONTEXT_FEATURES[0]] == 1.0 and old[CONTEXT_FEATURES[-1]] == 5.0
    assert old.data_fetched_at == dt.datetime(2026, 3, 2, 23, 0)
    assert merged[dt.date(2026, 3, 3)].data_fetched_at == now
    patched = context.merge_features(stored, derived, now, insert=False).collect()
    assert [r.trading_date for r in patched] == [dt.date(2026, 3, 2)]
