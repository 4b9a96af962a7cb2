import csv
import datetime as dt
import io
import json
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from bourse.operators import universe
from bourse.plans import universe as plans
from tests.compare import assert_same

CASES = [
    (plans.decode_candles, plans.DECODE_CANDLES_SQL),
    (plans.decode_aggregates, plans.DECODE_AGGREGATES_SQL),
    (plans.decode_profiles, plans.DECODE_PROFILES_SQL),
    (plans.decode_quotes, plans.DECODE_QUOTES_SQL),
    (plans.decode_screener, plans.DECODE_SCREENER_SQL),
    (plans.top_by_market_cap, plans.TOP_BY_MARKET_CAP_SQL),
    (plans.decode_index_members, plans.DECODE_INDEX_MEMBERS_SQL),
    (plans.decode_listings, plans.DECODE_LISTINGS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, fn, sql):
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), root, sql)


# Direct re-parse of the landed lists with the standard library, for the CSV/HTML-based results.

def _lists(root):
    r = pd.read_parquet(f"{root}/responses.parquet").sort_values(["source_order", "response_id"])
    out = []
    for row in r.itertuples():
        syms = []
        try:
            doc = json.loads(row.body) if row.body and row.source in ("index_members", "listing") else None
        except ValueError:
            doc = None
        if row.source == "index_members" and isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for it in doc["data"]:
                s = (it.get("symbol") or "").strip() if isinstance(it, dict) else ""
                if s and not s.startswith("NIFTY") and "India VIX" not in s:
                    syms.append(s)
        elif row.source == "listing":
            items = doc.get("data") if isinstance(doc, dict) else doc
            nested = isinstance(doc, dict)
            for it in items if isinstance(items, list) else []:
                if isinstance(it, dict):
                    v = (it.get("metadata") or {}).get("symbol") if nested else it.get("symbol")
                    if isinstance(v, str) and v.strip():
                        syms.append(v.strip())
        elif row.source == "constituents_csv" and isinstance(row.body, str):
            rows = list(csv.reader(io.StringIO(row.body)))
            head = [h.strip() for h in rows[0]] if rows else []
            if "Symbol" in head:
                k = head.index("Symbol")
                syms += [x[k].strip() for x in rows[1:] if len(x) > k and x[k].strip()]
        else:
            continue
        out.append((row.request_key, row.source_order, syms))
    return out


def _us(root):
    r = pd.read_parquet(f"{root}/responses.parquet")
    rows = []
    for row in r[r.source == "screener"].itertuples():
        try:
            doc = json.loads(row.body)
        except (TypeError, ValueError):
            continue
        data = doc.get("data", {}) if isinstance(doc, dict) else {}
        items = (data.get("table") or {}).get("rows") or data.get("rows") or []
        for pos, it in enumerate(items):
            cap = str(it.get("marketCap") or "").replace(",", "").strip()
            cap = float(cap) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cap) else 0.0
            rows.append((-cap, row.source_order, pos, (it.get("symbol") or "").strip()))
    rows = [x for x in rows if x[3] and not re.search(r"[/^$]", x[3])]
    return {x[3] for x in sorted(rows)[:2000]}


def test_union_and_contribution(spark, sf001):
    lists = _lists(sf001)
    universe = {s for _, _, syms in lists for s in syms}
    got = {r.symbol for r in plans.union_universe(spark, sf001).collect()}
    assert got == universe
    seen, expected = set(), []
    for key, order, syms in lists:
        new = set(syms) - seen
        seen |= new
        if new:
            expected.append((key, order, len(new), len(seen)))
    got = sorted(tuple(r) for r in plans.source_contribution(spark, sf001).collect())
    assert got == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_missing_stale_summary(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    master = pd.read_parquet(f"{root}/equity_master.parquet")
    india = {s for _, _, syms in _lists(root) for s in syms}
    us = _us(root)
    have = {m: set(master[master.market == m].ticker) for m in ("US", "IN")}
    missing = {("US", s) for s in us - have["US"]} | {("IN", s + ".NS") for s in india if s + ".NS" not in have["IN"]}
    assert {tuple(r) for r in plans.missing_symbols(spark, root).collect()} == missing
    stale = {("US", t) for t in have["US"] if t not in us} | {
        ("IN", t) for t in have["IN"] if re.sub(r"\.(NS|BO)$", "", t) not in india}
    assert {tuple(r) for r in plans.stale_symbols(spark, root).collect()} == stale
    summary = {r.market: r for r in plans.reconcile_summary(spark, root).collect()}
    for m, uni in (("US", us), ("IN", {s + ".NS" for s in india})):
        row = summary[m]
        n_missing = len([x for x in missing if x[0] == m])
        assert (row.in_master, row.in_universe, row.missing, row.extra, row.after_insert) == (
            len(have[m]), len(uni), n_missing, len([x for x in stale if x[0] == m]), len(have[m]) + n_missing)


def test_html_symbols_skip_decoy(spark, sf001):
    got = {tuple(r) for r in plans.extract_html_symbols(spark, sf001).collect()}
    assert got and all(r[1] and r[1] == r[1].strip() for r in got)
    assert not any(r[1] in ("Date", "Rebalance", "2026-01-02") for r in got)


def test_csv_without_symbol_column_adds_nothing(spark, sf001):
    files = {r.file for r in plans.read_constituents(spark, sf001).collect()}
    assert "ind_sector_list_0.csv" not in files


def _responses(spark, rows):
    """Made-up responses: (source, request key, body, day of the target date)."""
    return spark.createDataFrame([(i, source, key, 0, dt.date(2026, 1, day), None, body) for i, (source, key, body, day) in enumerate(rows)],
                                 "response_id long, source string, request_key string, source_order int, target_date date, fetched_at timestamp, body string")


PAGE = "<table><tr><th>Symbol</th></tr>%s</table>"
LISTS = [("constituents_html", "p1", PAGE % "<tr><td> AAA </td></tr><tr><td>nan</td></tr><tr><td>A Company Name</td></tr>", 1),
         ("constituents_html", "p2", PAGE % "<tr><td>AAA</td></tr><tr><td>BRK.B</td></tr>", 1),
         ("constituents_csv", "f1", "Name,Symbol\nx,TCS\ny,INFY\nz,nan\n", 1)]


def test_constituent_gaps_on_made_up_lists(spark):
    master = spark.createDataFrame([("US", "BRK.B"), ("US", "aaa"), ("IN", "TCS.NS"), ("IN", "TCS.BO"), ("IN", "OLD.BO"), ("US", None)],
                                   "market string, ticker string")
    got = sorted(tuple(row) for row in universe.constituent_gaps(_responses(spark, LISTS), master).collect())
    assert got == [("IN", "INFY", "missing"), ("IN", "OLD", "extra"), ("US", "AAA", "missing"), ("US", "aaa", "extra")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_constituent_gaps_of_stored_lists(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    master = pd.read_parquet(f"{root}/equity_master.parquet").dropna(subset=["ticker"])
    listed = {("US", r.symbol) for r in plans.extract_html_symbols(spark, root).collect() if len(r.symbol) <= 10 and r.symbol != "nan"}
    listed |= {("IN", r.symbol) for r in plans.read_constituents(spark, root).collect() if r.symbol != "nan"}
    known = {(m, re.sub(r"\.(NS|BO)$", "", t) if m == "IN" else t) for m, t in zip(master.market, master.ticker)}
    expected = {(*key, "missing") for key in listed - known} | {(*key, "extra") for key in known - listed}
    assert sorted(tuple(row) for row in plans.index_constituent_gaps(spark, root).collect()) == sorted(expected)
