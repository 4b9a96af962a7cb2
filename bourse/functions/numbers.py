"""Column functions that turn vendor text into numbers, dates and symbol forms.

All are native Column expressions (no Python UDFs), so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or exponent number: no thousands separators, no type suffixes ('1d', '1f').
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number_sql(text: str) -> str:
    """SQL for the number written in ``text`` (SQL naming a column, field or map value), else NULL.

    Spark's own cast would read '1d' as 1.0 and 'Infinity' as infinity, so the trimmed text must
    match a strict pattern first; that also rules out every spelling of "no value" ('', 'N/A',
    'NaN', '-', ...), none of which has a digit. Digit strings too large for a double ('1e400')
    overflow to infinity and are NULL as well.
    """
    t = f"trim(cast({text} AS STRING))"
    value = f"if({t} RLIKE r'{NUMBER_PATTERN}', try_cast({t} AS DOUBLE), NULL)"
    return f"if(abs({value}) < double('Infinity'), {value}, NULL)"


def clean_whole_number_sql(text: str) -> str:
    """As ``clean_number_sql``, but the whole part as BIGINT (exact for integers beyond 2^53)."""
    t = f"trim(cast({text} AS STRING))"
    digits = f"try_cast(regexp_extract({t}, r'^[+-]?[0-9]+', 0) AS BIGINT)"
    return f"if({t} RLIKE r'^[+-]?[0-9]+([.][0-9]*)?$', {digits}, try_cast({clean_number_sql(text)} AS BIGINT))"


def clean_number(text: str) -> Column:
    """The number written in ``text`` as DOUBLE, NULL for missing words, non-numbers and non-finite values.

    ``text`` is SQL naming the input ("close", "r.v", "m['marketCap']"); the whole rule is one
    parsed expression, so building many cleaned columns stays cheap on the Python side.
    """
    return F.expr(clean_number_sql(text))


def clean_whole_number(text: str) -> Column:
    """As ``clean_number``, but the whole part as BIGINT (exact for integers beyond 2^53)."""
    return F.expr(clean_whole_number_sql(text))


def parse_market_cap(text: str) -> Column:
    """Commas removed and trimmed; empty or unparsable text is 0, not NULL."""
    without_commas = f"regexp_replace({text}, ',', '')"
    return F.expr(f"coalesce({clean_number_sql(without_commas)}, 0D)")


def peg_ratio(pe: Column, growth: Column) -> Column:
    """round(pe / (growth * 100), 4) when the P/E is non-zero and growth is positive, else NULL."""
    return F.when((pe != 0) & (growth > 0), F.round(pe / (growth * F.lit(100.0)), 4))


def first_non_empty(*cols: Column) -> Column:
    """The first value that is neither NULL nor ''."""
    return F.coalesce(*[F.when(c != "", c) for c in cols])


def local_date_from_text(text: Column) -> Column:
    """The calendar date written at the start of a local timestamp text such as
    '2026-12-01 00:00:00-05:00' or '2026-12-01T00:00:00+05:30': the exchange's own date, offset
    ignored, so a late-evening UTC instant never moves a bar to the previous day. NULL if the text is no date."""
    return F.try_to_timestamp(F.substring(F.trim(text), 1, 10), F.lit("yyyy-MM-dd")).cast("date")


def epoch_ms_utc_date(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def strip_exchange_suffix(symbol: Column) -> Column:
    """Remove one trailing '.NS' or '.BO'; other dots (BRK.B) stay."""
    return F.regexp_replace(symbol, r"\.(NS|BO)$", "")


def add_suffix(symbol: Column, suffix: str = ".NS") -> Column:
    return F.concat(symbol, F.lit(suffix))


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant with an explicit zone ('...T22:00:00.000000000Z'); fractions beyond
    microseconds are dropped so the text parses independently of the session time zone. NULL if the text is no instant."""
    return F.try_to_timestamp(F.regexp_replace(text, r"(\.[0-9]{1,6})[0-9]*", "$1"))


def pair_codes(currency_from: Column, currency_to: Column) -> tuple[Column, Column]:
    """The two spellings of a currency pair: 'AUD_USD' and the vendor form 'C:AUDUSD'."""
    return F.concat_ws("_", currency_from, currency_to), F.concat(F.lit("C:"), currency_from, currency_to)


def first_present(m: Column, keys: list[str], default: str | None = None) -> Column:
    """The value of the first key that exists in the map, even when that value is NULL or ''.

    Differs from ``first_non_empty``: a present key stops the search.
    """
    out = F.lit(default).cast("string")
    for k in reversed(keys):
        out = F.when(F.map_contains_key(m, F.lit(k)), m.getItem(k)).otherwise(out)
    return out
