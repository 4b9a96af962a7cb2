"""Symbol-master reports: sector and industry breakdowns, work lists and counts.

Queries take ``(spark, root)``; ``*_SQL`` constants state the same results for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.operators import master as ops
from bourse.sources.tables import read_table


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "equity_master")


def sector_share(spark: SparkSession, root: str) -> DataFrame:
    """Companies per sector and their share of all the market's companies."""
    return ops.sector_share(_master(spark, root))


def industry_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.industry_counts(_master(spark, root))


def sector_industry_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.sector_industry_counts(_master(spark, root))


def distinct_sectors(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_sectors(_master(spark, root))


def industries_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return ops.industries_by_sector(_master(spark, root))


def tickers_by_sector(spark: SparkSession, root: str) -> DataFrame:
    return ops.tickers_by_sector(_master(spark, root))


def companies_in_sector(spark: SparkSession, root: str, sector: str = "Technology") -> DataFrame:
    return ops.companies_in_sector(_master(spark, root), sector)


def unclassified_companies(spark: SparkSession, root: str) -> DataFrame:
    return ops.unclassified_companies(_master(spark, root))


def pending_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return ops.pending_enrichment(_master(spark, root))


def suffix_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.suffix_audit(_master(spark, root))


def list_symbols(spark: SparkSession, root: str, offset: int = 10, limit: int = 10) -> DataFrame:
    return ops.list_symbols(_master(spark, root), offset, limit)


def master_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.master_counts(_master(spark, root), read_table(spark, root, "fundamentals"))


SECTOR_SHARE_SQL = """
WITH c AS (SELECT market, sector, COUNT(*) AS n FROM equity_master GROUP BY ALL),
t AS (SELECT market, COUNT(*) AS total FROM equity_master GROUP BY ALL)
SELECT c.market, c.sector, c.n AS company_count,
       CAST(CAST((c.n * 20000 + t.total) // (2 * t.total) AS DECIMAL(18, 0)) / 100 AS DECIMAL(5, 2)) AS percentage
FROM c JOIN t USING (market) WHERE c.sector IS NOT NULL"""

INDUSTRY_COUNTS_SQL = """
SELECT market, industry, COUNT(*) AS company_count FROM equity_master WHERE industry IS NOT NULL GROUP BY ALL"""

SECTOR_INDUSTRY_COUNTS_SQL = """
SELECT market, sector, industry, COUNT(*) AS company_count FROM equity_master
WHERE sector IS NOT NULL AND industry IS NOT NULL GROUP BY ALL"""

DISTINCT_SECTORS_SQL = "SELECT DISTINCT market, sector FROM equity_master WHERE sector IS NOT NULL"

INDUSTRIES_BY_SECTOR_SQL = """
SELECT market, sector,
       string_agg(DISTINCT industry, ', ' ORDER BY industry COLLATE "binary") AS industries
FROM equity_master WHERE sector IS NOT NULL GROUP BY ALL"""

TICKERS_BY_SECTOR_SQL = """
SELECT market, sector, string_agg(ticker, ', ' ORDER BY ticker COLLATE "binary") AS tickers, COUNT(ticker) AS ticker_count
FROM equity_master WHERE sector IS NOT NULL GROUP BY ALL"""

COMPANIES_IN_SECTOR_SQL = """
SELECT market, ticker, company_name, industry, sub_industry, last_updated FROM equity_master WHERE sector = 'Technology'"""

UNCLASSIFIED_COMPANIES_SQL = """
SELECT market, ticker, company_name, sector, industry FROM equity_master WHERE sector IS NULL OR industry IS NULL"""

PENDING_ENRICHMENT_SQL = """
SELECT 'classification' AS kind, market, ticker, company_name, sector FROM equity_master WHERE sector IS NULL OR sector = ''
UNION ALL
SELECT 'name' AS kind, market, ticker, company_name, sector FROM equity_master WHERE company_name = 'TBD'"""

SUFFIX_AUDIT_SQL = """
SELECT COUNT(*) FILTER (WHERE ends_with(ticker, '.NS')) AS with_suffix,
       COUNT(*) FILTER (WHERE NOT ends_with(ticker, '.NS')) AS without_suffix,
       COALESCE((SELECT list(ticker ORDER BY ticker COLLATE "binary") FROM
                   (SELECT ticker FROM equity_master WHERE market = 'IN' AND NOT ends_with(ticker, '.NS')
                    ORDER BY ticker COLLATE "binary" LIMIT 5)), []) AS examples
FROM equity_master WHERE market = 'IN'"""

LIST_SYMBOLS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY market COLLATE "binary", ticker COLLATE "binary") AS rank, market, ticker, sector
  FROM equity_master WHERE sector IS NOT NULL AND sector <> '')
WHERE rank > 10 AND rank <= 20"""

MASTER_COUNTS_SQL = """
SELECT m.market, COUNT(*) AS total, COUNT(*) FILTER (WHERE upper(process_flag) = 'Y') AS flagged,
       COALESCE(ANY_VALUE(f.n), 0) AS fundamentals_rows
FROM equity_master m LEFT JOIN (SELECT market, COUNT(*) AS n FROM fundamentals GROUP BY ALL) f USING (market)
GROUP BY m.market"""
