"""Runs that bring several stored tables up to date, and report what they wrote.

A query ``name(spark, root)`` runs on branches of the stored tables, which are never changed; the job ``run_name(spark, tables)``
writes to the tables it is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import universe
from bourse.operators.master import is_flagged
from bourse.plans import loads
from bourse.session import scratch_path
from bourse.sources.tables import append_rows, branch_table, open_table, staged, table_path

NOW = dt.datetime(2027, 1, 1)


def _branches(spark: SparkSession, root: str, written: tuple[str, ...], read: tuple[str, ...]) -> dict[str, str]:
    folder = scratch_path(spark, "branch")
    tables = {name: branch_table(spark, table_path(root, name), f"{folder}/{name}") for name in written}
    return tables | {name: table_path(root, name) for name in read}


def run_full_refresh(spark: SparkSession, tables: dict[str, str], as_of: dt.date = loads.AS_OF, now: dt.datetime = loads.NOW) -> DataFrame:
    """The complete refresh: market context, queued equity backfills of both markets, then the day's fundamentals.

    Each stage reads what the stages before it wrote. One without new data writes nothing and the next goes on. Returns one row
    per stage: (position, stage, inserted, updated, stored_after). A second run inserts nothing.
    """
    rejects = tables.get("equity_rejects", f"{tables['equity_bars']}.rejects")

    def backfill(market: str) -> tuple[dict[str, int], DataFrame]:
        added = loads.run_load_equity_history(spark, tables, rejects, as_of, market=market)
        return {"inserted": added, "updated": 0}, open_table(spark, tables["equity_bars"]).where(F.col("market") == market)

    stages = {
        "market_context": lambda: (loads.update_market_context(spark, tables, as_of, now), open_table(spark, tables["market_context"])),
        "equity_IN": lambda: backfill("IN"),
        "equity_US": lambda: backfill("US"),
        "fundamentals": lambda: (loads.update_fundamentals(spark, tables, as_of)[0], open_table(spark, tables["fundamentals"])),
    }
    report = []
    for position, (stage, run) in enumerate(stages.items(), start=1):
        counts, stored = run()
        report.append((position, stage, counts["inserted"], counts["updated"], stored.count()))
    return spark.createDataFrame(report, "position int, stage string, inserted bigint, updated bigint, stored_after bigint")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """What each stage of the complete refresh writes."""
    return run_full_refresh(spark, _branches(spark, root, ("market_context", "equity_bars", "fundamentals"),
                                             ("index_closes", "equity_master", "bar_feed", "responses")))


def run_refresh_universe(spark: SparkSession, tables: dict[str, str], now: dt.datetime = NOW) -> tuple[DataFrame, DataFrame]:
    """Add the universe's named missing symbols to the master; returns the sizes per market and the skipped symbols.

    The symbol lists are decoded once. Each missing symbol is saved with the master row it would get, and the additions, the skips
    and the counts all come from there.
    """
    master = open_table(spark, tables["equity_master"])
    found = staged(spark, universe.missing_with_profiles(open_table(spark, tables["responses"]), master, now), "missing")
    added = found.where("company_name IS NOT NULL")
    counts = found.groupBy("market").agg(F.count("*").alias("missing"), F.count("company_name").alias("added"))
    if not added.isEmpty():
        append_rows(spark, added.select(*master.columns), tables["equity_master"])
    sizes = open_table(spark, tables["equity_master"]).groupBy("market").agg(
        F.count("*").alias("total"), F.count_if(F.coalesce(is_flagged(F.col("process_flag")), F.lit(False))).alias("queued"))
    report = sizes.join(counts, "market", "full_outer").na.fill(0).selectExpr(
        "market", "missing", "added", "missing - added AS skipped", "total", "queued")
    return report, found.where("company_name IS NULL").selectExpr("market", "ticker AS symbol")


def refresh_universe(spark: SparkSession, root: str) -> DataFrame:
    """The sizes per market after adding the universe's named missing symbols to the master."""
    return run_refresh_universe(spark, _branches(spark, root, ("equity_master",), ("responses",)))[0]
