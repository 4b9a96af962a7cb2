"""Reports and work lists over the symbol master (one row per market and ticker).

Text compares and sorts as binary (case-sensitive, untrimmed) and an empty sector is a value
distinct from NULL, except where a rule says otherwise. Every report is a group-by on the market
and a classification column, so it runs as a partial aggregate before a small shuffle; lists of
tickers are bounded by the number of listed companies of a sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_flagged(flag: Column) -> Column:
    """Queued for backfill: 'Y' in either case; 'N', '1' and NULL are not."""
    return F.coalesce(F.upper(flag) == F.lit("Y"), F.lit(False))


def sector_share(master: DataFrame) -> DataFrame:
    """Companies per non-NULL sector with their share of *all* the market's rows, DECIMAL(5,2)."""
    counts = master.groupBy("market", "sector").agg(F.count(F.lit(1)).alias("company_count"))
    total = F.sum("company_count").over(Window.partitionBy("market"))
    pct = F.round(F.col("company_count").cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)"), 2)
    return (counts.withColumn("percentage", pct.cast("decimal(5,2)"))
            .where(F.col("sector").isNotNull())
            .select("market", "sector", "company_count", "percentage"))


def industry_counts(master: DataFrame) -> DataFrame:
    return (master.where(F.col("industry").isNotNull())
            .groupBy("market", "industry").agg(F.count(F.lit(1)).alias("company_count")))


def sector_industry_counts(master: DataFrame) -> DataFrame:
    return (master.where(F.col("sector").isNotNull() & F.col("industry").isNotNull())
            .groupBy("market", "sector", "industry").agg(F.count(F.lit(1)).alias("company_count")))


def distinct_sectors(master: DataFrame) -> DataFrame:
    return master.where(F.col("sector").isNotNull()).select("market", "sector").distinct()


def industries_by_sector(master: DataFrame) -> DataFrame:
    """Each sector's distinct industries, sorted and joined with ', '; NULL when it has none."""
    inds = F.array_sort(F.collect_set("industry"))
    return (master.where(F.col("sector").isNotNull())
            .groupBy("market", "sector").agg(inds.alias("_inds"))
            .select("market", "sector",
                    F.when(F.size("_inds") > 0, F.array_join("_inds", ", ")).alias("industries")))


def tickers_by_sector(master: DataFrame) -> DataFrame:
    return (master.where(F.col("sector").isNotNull())
            .groupBy("market", "sector")
            .agg(F.array_join(F.array_sort(F.collect_list("ticker")), ", ").alias("tickers"),
                 F.count("ticker").alias("ticker_count")))


def companies_in_sector(master: DataFrame, sector: str) -> DataFrame:
    return (master.where(F.col("sector") == F.lit(sector))
            .select("market", "ticker", "company_name", "industry", "sub_industry", "last_updated"))


def unclassified_companies(master: DataFrame) -> DataFrame:
    """Sector or industry IS NULL; an empty sector alone does not count."""
    return (master.where(F.col("sector").isNull() | F.col("industry").isNull())
            .select("market", "ticker", "company_name", "sector", "industry"))


def pending_enrichment(master: DataFrame) -> DataFrame:
    """Two work lists: 'classification' (sector NULL or '') and 'name' (company_name exactly 'TBD')."""
    cols = ["market", "ticker", "company_name", "sector"]
    classification = master.where(F.col("sector").isNull() | (F.col("sector") == "")).select(
        F.lit("classification").alias("kind"), *cols)
    name = master.where(F.col("company_name") == "TBD").select(F.lit("name").alias("kind"), *cols)
    return classification.unionByName(name)


def suffix_audit(master: DataFrame, market: str = "IN", suffix: str = ".NS", examples: int = 5) -> DataFrame:
    """Counts of tickers with and without the suffix, plus the first few lacking it.

    The examples come from a bounded top-k (``orderBy().limit()`` plans as a per-partition
    take-ordered), never from collecting every ticker into one group.
    """
    rows = master.where(F.col("market") == market)
    has = F.col("ticker").endswith(suffix)
    counts = rows.agg(F.count_if(has).alias("with_suffix"), F.count_if(~has).alias("without_suffix"))
    first = rows.where(~has).select("ticker").orderBy("ticker").limit(examples)
    sample = first.agg(F.array_sort(F.collect_list("ticker")).alias("examples"))
    return counts.crossJoin(sample)


def list_symbols(master: DataFrame, offset: int = 10, limit: int = 10) -> DataFrame:
    """One page of classified tickers in (market, ticker) order, with their 1-based rank.

    The page is cut with a bounded top-(offset + limit) before ranking, so only that many rows
    ever meet in one task.
    """
    top = (master.where(F.col("sector").isNotNull() & (F.col("sector") != ""))
           .select("market", "ticker", "sector")
           .orderBy("market", "ticker").limit(offset + limit))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("market", "ticker")).cast("bigint"))
    return ranked.where(F.col("rank") > offset).select("rank", "market", "ticker", "sector")


def master_counts(master: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Per market of the master: all rows, queued rows, and stored fundamentals rows."""
    m = master.groupBy("market").agg(F.count(F.lit(1)).alias("total"),
                                     F.count_if(is_flagged(F.col("process_flag"))).alias("flagged"))
    f = fundamentals.groupBy("market").agg(F.count(F.lit(1)).alias("fundamentals_rows"))
    return (m.join(f, "market", "left")
            .select("market", "total", "flagged", F.coalesce("fundamentals_rows", F.lit(0)).alias("fundamentals_rows")))


def set_flag(master: DataFrame, value: str, market: str | None = None, symbols: DataFrame | None = None) -> DataFrame:
    """Queue rows for backfill: all rows of ``market`` (or every row), or just the given symbols."""
    selected = F.lit(True) if market is None else (F.col("market") == F.lit(market))
    if symbols is not None:
        marked = symbols.select("market", "ticker").distinct().withColumn("_pick", F.lit(True))
        master = master.join(marked, ["market", "ticker"], "left")
        selected = selected & F.coalesce(F.col("_pick"), F.lit(False))
    cols = [F.when(selected, F.lit(value)).otherwise(F.col("process_flag")).alias("process_flag")
            if c == "process_flag" else F.col(c) for c in _master_cols(master)]
    return master.select(*cols)


def _master_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if not c.startswith("_")]


def export_lines(master: DataFrame) -> DataFrame:
    """Distinct tickers of each market with their 1-based line in binary order."""
    tickers = master.select("market", "ticker").distinct()
    line = F.row_number().over(Window.partitionBy("market").orderBy("ticker")).cast("bigint")
    return tickers.select("market", line.alias("line"), "ticker")


def add_missing_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add each absent column as a typed NULL; existing columns and values are never touched."""
    for name, dtype in columns.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def _stamp(now) -> Column:
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def enrich_classification(master: DataFrame, profiles: DataFrame, now) -> DataFrame:
    """Rows lacking a sector (NULL or '') take sector, industry, sub-industry (the profile's
    industry) and summary from their profile, even when NULL, and are stamped ``now``; rows
    without a profile, and every other row, are unchanged."""
    p = profiles.select("ticker", F.col("sector").alias("_p_sector"), F.col("industry").alias("_p_industry"),
                        F.col("business_summary").alias("_p_summary"), F.lit(True).alias("_p"))
    joined = master.join(p, "ticker", "left")
    hit = (F.col("sector").isNull() | (F.col("sector") == "")) & F.coalesce(F.col("_p"), F.lit(False))
    new = {"sector": F.col("_p_sector"), "industry": F.col("_p_industry"), "sub_industry": F.col("_p_industry"),
           "business_summary": F.col("_p_summary"), "last_updated": _stamp(now)}
    cols = [F.when(hit, new[c].cast(master.schema[c].dataType)).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
            for c in master.columns]
    return joined.select(*cols)


def resolve_placeholder_names(master: DataFrame, profiles: DataFrame, placeholder: str = "TBD") -> DataFrame:
    """Names exactly equal to the placeholder take the profile's name when it has one."""
    p = profiles.select("ticker", F.col("company_name").alias("_p_name"))
    joined = master.join(p, "ticker", "left")
    name = F.when((F.col("company_name") == placeholder) & F.col("_p_name").isNotNull(), F.col("_p_name")).otherwise(
        F.col("company_name"))
    return joined.select(*[name.alias(c) if c == "company_name" else F.col(c) for c in master.columns])


def seed_master(symbols: DataFrame, profiles: DataFrame, market: str, default_name: str = "N/A") -> DataFrame:
    """One master row per distinct symbol, named as in ``profiles`` (even if that name is NULL), or ``default_name`` if it isn't there."""
    names = profiles.select("ticker", F.col("company_name").alias("_name"), F.lit(True).alias("_named"))
    rows = symbols.select(F.col("symbol").alias("ticker")).distinct().join(names, "ticker", "left")
    none = F.lit(None).cast("string")
    return rows.select(F.lit(market).alias("market"), "ticker",
                       F.when(F.col("_named"), F.col("_name")).otherwise(default_name).alias("company_name"), none.alias("process_flag"),
                       none.alias("sector"), none.alias("industry"), none.alias("sub_industry"),
                       none.alias("business_summary"), F.lit(None).cast("timestamp_ntz").alias("last_updated"))
