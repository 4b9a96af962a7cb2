"""Trading-calendar column functions (weekdays only; exchange holidays are not modelled)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def previous_weekday(d: Column, n: int = 1) -> Column:
    """The date ``n`` weekdays before ``d``; a weekend date first rolls forward to Monday."""
    wd = F.weekday(d)  # 0 = Monday
    monday = F.when(wd == 5, F.date_add(d, 2)).when(wd == 6, F.date_add(d, 1)).otherwise(d)
    wdm = F.weekday(monday)
    back = F.lit(n) + F.lit(2) * F.floor((F.lit(n + 4) - wdm) / F.lit(5))
    return F.date_sub(monday, back.cast("int"))


def target_and_fallback(now_utc: Column, close_hour: int = 17) -> tuple[Column, Column]:
    """The session to load at ``now_utc`` and the weekday before it.

    On a weekday at or after ``close_hour`` New York time the target is that day; otherwise the
    previous weekday.
    """
    local = F.from_utc_timestamp(now_utc, NEW_YORK)
    day = F.to_date(local)
    closed = (F.weekday(day) < 5) & (F.hour(local) >= close_hour)
    target = F.when(closed, day).otherwise(previous_weekday(day, 1))
    return target, previous_weekday(target, 1)


def parse_date(text: Column) -> Column:
    """'YYYY-MM-DD' text to a date; malformed text raises an error."""
    return F.to_date(text, "yyyy-MM-dd")


def format_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


LOOKBACK_MODES = {
    "incremental": (7, 1),   # last stored date - 7 .. as_of + 1
    "backfill": (730, 1),    # as_of - 730 .. as_of + 1
    "repair": (5, 1),        # day - 5 .. day + 1
    "range": (10, 10),       # start - 10 .. end + 10
}


def lookback_range(anchor: Column, as_of: Column, mode: str) -> tuple[Column, Column]:
    """(start, end) of the fetch window for a load mode.

    ``incremental`` starts 7 days before the anchor (the newest stored date) and falls back to the
    730-day backfill when there is no anchor; the others count back from ``as_of``.
    """
    back, ahead = LOOKBACK_MODES[mode]
    if mode == "incremental":
        start = F.coalesce(F.date_sub(anchor, back), F.date_sub(as_of, LOOKBACK_MODES["backfill"][0]))
    elif mode == "range":
        start = F.date_sub(anchor, back)
    else:
        start = F.date_sub(as_of, back)
    return start, F.date_add(as_of, ahead)
