"""Column lists and types shared by several jobs."""

from __future__ import annotations

# The instruments behind the cross-market feature table, and which features each one gives.
# 'close' and a percent change for the two volatility indices; close and absolute change for the
# yield; close and daily return for four broad indices; only the daily return for sector series.
CONTEXT_INSTRUMENTS = {
    "vix": ("close", "change_pct"),
    "india_vix": ("close", "change_pct"),
    "sp500": ("close", "return_1d"),
    "nasdaq_comp": ("close", "return_1d"),
    "nifty50": ("close", "return_1d"),
    "dxy": ("close", "return_1d"),
    "us_10y_yield": ("close", "change"),
    "xlk": ("return_1d",), "xlf": ("return_1d",), "xle": ("return_1d",), "xlv": ("return_1d",),
    "xli": ("return_1d",), "xlc": ("return_1d",), "xly": ("return_1d",), "xlp": ("return_1d",),
    "xlb": ("return_1d",), "xlre": ("return_1d",), "xlu": ("return_1d",),
    "nifty_it": ("return_1d",), "nifty_bank": ("return_1d",), "nifty_pharma": ("return_1d",),
    "nifty_auto": ("return_1d",), "nifty_fmcg": ("return_1d",),
}

CONTEXT_FEATURES = [f"{inst}_{kind}" for inst, kinds in CONTEXT_INSTRUMENTS.items() for kind in kinds]

MASTER_COLUMNS = [
    "market", "ticker", "company_name", "process_flag", "sector", "industry", "sub_industry",
    "business_summary", "last_updated",
]

CLASSIFICATION_COLUMNS = {
    "sector": "string", "industry": "string", "sub_industry": "string",
    "business_summary": "string", "last_updated": "timestamp_ntz",
}

EQUITY_BAR_COLUMNS = [
    "market", "ticker", "company", "trading_date", "open_price", "high_price", "low_price",
    "close_price", "volume", "dividend", "stocksplit",
]

PRICE = "decimal(18,8)"
PERCENT = "decimal(10,4)"

# Fundamentals metrics: table column and the vendor key it comes from, in table order.
FUNDAMENTAL_METRICS = [
    ("market_cap", "marketCap", "bigint"),
    ("enterprise_value", "enterpriseValue", "bigint"),
    ("trailing_pe", "trailingPE", "double"),
    ("forward_pe", "forwardPE", "double"),
    ("price_to_book", "priceToBook", "double"),
    ("price_to_sales", "priceToSalesTrailing12Months", "double"),
    ("peg_ratio", None, "double"),
    ("trailing_eps", "trailingEps", "double"),
    ("forward_eps", "forwardEps", "double"),
    ("book_value", "bookValue", "double"),
    ("profit_margin", "profitMargins", "double"),
    ("operating_margin", "operatingMargins", "double"),
    ("gross_margin", "grossMargins", "double"),
    ("return_on_equity", "returnOnEquity", "double"),
    ("return_on_assets", "returnOnAssets", "double"),
    ("total_revenue", "totalRevenue", "bigint"),
    ("revenue_per_share", "revenuePerShare", "double"),
    ("revenue_growth", "revenueGrowth", "double"),
    ("earnings_growth", "earningsGrowth", "double"),
    ("dividend_rate", "dividendRate", "double"),
    ("dividend_yield", "dividendYield", "double"),
    ("payout_ratio", "payoutRatio", "double"),
    ("total_cash", "totalCash", "bigint"),
    ("total_debt", "totalDebt", "bigint"),
    ("debt_to_equity", "debtToEquity", "double"),
    ("current_ratio", "currentRatio", "double"),
    ("quick_ratio", "quickRatio", "double"),
    ("free_cashflow", "freeCashflow", "bigint"),
    ("operating_cashflow", "operatingCashflow", "bigint"),
    ("beta", "beta", "double"),
    ("fifty_two_week_high", "fiftyTwoWeekHigh", "double"),
    ("fifty_two_week_low", "fiftyTwoWeekLow", "double"),
    ("fifty_day_avg", "fiftyDayAverage", "double"),
    ("two_hundred_day_avg", "twoHundredDayAverage", "double"),
]
