import pytest

from bourse.plans import audits, reports
from tests.compare import assert_same

CASES = [
    (reports.sector_share, reports.SECTOR_SHARE_SQL),
    (reports.industry_counts, reports.INDUSTRY_COUNTS_SQL),
    (reports.sector_industry_counts, reports.SECTOR_INDUSTRY_COUNTS_SQL),
    (reports.distinct_sectors, reports.DISTINCT_SECTORS_SQL),
    (reports.industries_by_sector, reports.INDUSTRIES_BY_SECTOR_SQL),
    (reports.tickers_by_sector, reports.TICKERS_BY_SECTOR_SQL),
    (reports.companies_in_sector, reports.COMPANIES_IN_SECTOR_SQL),
    (reports.unclassified_companies, reports.UNCLASSIFIED_COMPANIES_SQL),
    (reports.pending_enrichment, reports.PENDING_ENRICHMENT_SQL),
    (reports.suffix_audit, reports.SUFFIX_AUDIT_SQL),
    (reports.list_symbols, reports.LIST_SYMBOLS_SQL),
    (reports.master_counts, reports.MASTER_COUNTS_SQL),
    (audits.duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    (audits.deduplicate_bars, audits.DEDUPLICATE_BARS_SQL),
    (audits.high_water_marks, audits.HIGH_WATER_MARKS_SQL),
    (audits.coverage, audits.COVERAGE_SQL),
    (audits.snapshot_freshness, audits.SNAPSHOT_FRESHNESS_SQL),
    (audits.recent_snapshot_counts, audits.RECENT_SNAPSHOT_COUNTS_SQL),
    (audits.most_recent_context, audits.MOST_RECENT_CONTEXT_SQL),
    (audits.null_columns_newest, audits.NULL_COLUMNS_NEWEST_SQL),
    (audits.newly_null_columns, audits.NEWLY_NULL_COLUMNS_SQL),
    (audits.conform_fx_bars, audits.CONFORM_FX_BARS_SQL),
    (audits.delete_context_day, audits.DELETE_CONTEXT_DAY_SQL),
    (audits.current_rates, audits.CURRENT_RATES_SQL),
    (audits.repair_previous_close, audits.REPAIR_PREVIOUS_CLOSE_SQL),
    (audits.fill_daily_change, audits.FILL_DAILY_CHANGE_SQL),
    (audits.latest_move, audits.LATEST_MOVE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, scale, fn, sql):
    root = f"{data_dir}/{scale}"
    assert_same(fn(spark, root), root, sql)
