"""Tick-level indicators and daily session bars.

Kept ticks are the distinct ``tick_id`` values (repeats are exact copies) with a price; each
symbol's ticks are ordered by ``ts``, ties by ``tick_id``. Per-symbol sequences are split into
bounded chunks (see ``bourse.operators.sequences``), so a symbol with a third of all ticks still
spreads over many tasks:

* rolling windows (RSI, and bands at the borders of hours) run per (symbol, chunk) with a halo of preceding ticks;
* running extremes and momentum add the totals carried from earlier chunks or hours;
* the recursive EMA runs per (symbol, chunk) with a halo of all preceding ticks that still have a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bourse.operators import sequences as seqs
from bourse.operators.recursion import exponential_averages, reach
from bourse.operators.sequences import CHUNK, HALO, PLACE, SEQ

ORDER = ("ts", "tick_id", "price")
BUCKET = "_bucket"
BEFORE = "_before"
DEFAULT_CHUNK_ROWS = 100_000
EMA_SPAN = 5
RSI_SPAN = 14


def kept_ticks(ticks: DataFrame, bucket_micros: int = seqs.HOUR_MICROS, numbered: bool = True) -> DataFrame:
    """Distinct priced ticks numbered 1.. per symbol in (ts, tick_id) order, as ``seq``.

    Repeats are exact copies, so they sort next to each other and are left out there: ticks are scanned and shuffled once,
    and no task keeps a table of the ticks it has seen. Without ``numbered`` they have no ``seq``, but the time bucket that they are
    shuffled by, their place in it and the price before theirs in it.
    """
    df = (ticks.where(F.col("price").isNotNull() & F.col("symbol").isNotNull())
          .select("symbol", "tick_id", "ts", "price")
          .withColumn(BUCKET, seqs.time_bucket(F.col("ts"), bucket_micros))
          .repartition("symbol", BUCKET))
    # the first copy of a tick, which is the one that stays, comes right after another tick
    df = df.withColumn(BEFORE, F.lag("price").over(seqs.bucket_window("symbol", BUCKET, ORDER)))
    rows = seqs.distinct_rows(df, "symbol", BUCKET, ORDER)
    return seqs.number_rows(rows, "symbol", BUCKET, ORDER).drop(BUCKET, PLACE, BEFORE) if numbered else rows


def _rolling(kept: DataFrame, chunk_rows: int, halo: int) -> tuple[DataFrame, Window]:
    return seqs.halo_chunks(kept, chunk_rows, halo), seqs.chunk_window("symbol")


def tick_bands(ticks: DataFrame, n: int = 5, k: float = 2.0, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """n-tick rolling mean and mean +/- k sample deviations; all NULL while fewer than n ticks exist.

    From the n-th tick of an hour on, all n ticks are in the hour's own partition. Only the few ticks at the borders of hours are shuffled
    again, to meet those of the hours before.
    """
    def bands(rows: DataFrame, w: WindowSpec, position: str) -> DataFrame:
        frame = w.rowsBetween(-(n - 1), 0)
        full = F.col(position) >= n
        avg, sd = F.avg("price").over(frame), F.stddev_samp("price").over(frame)
        return rows.select("*", F.when(full, avg).alias("rolling_avg"),
                           F.when(full, avg + F.lit(k) * sd).alias("bollinger_upper"),
                           F.when(full, avg - F.lit(k) * sd).alias("bollinger_lower"))

    kept = kept_ticks(ticks, numbered=False)
    within = bands(kept, seqs.bucket_window("symbol", BUCKET, ORDER), PLACE).where(F.col(PLACE) >= n)
    borders, w = _rolling(seqs.number_rows(kept, "symbol", BUCKET, ORDER, border=n - 1), chunk_rows, n - 1)
    across = bands(borders, w, SEQ).where(~F.col(HALO) & (F.col(PLACE) < n))
    names = ["symbol", "tick_id", "ts", "price", "rolling_avg", "bollinger_upper", "bollinger_lower"]
    return within.select(*names).unionByName(across.select(*names))


def tick_rsi(ticks: DataFrame, n: int = 14, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """n-tick RSI with simple means; NULL (undefined) when the mean loss is 0."""
    df, w = _rolling(kept_ticks(ticks), chunk_rows, n)
    prev = F.lag("price").over(w)
    df = df.withColumn("_move", F.when(F.col(SEQ) > 1, F.col("price") - prev).otherwise(F.lit(0.0)))
    frame = w.rowsBetween(-(n - 1), 0)
    gain = F.avg(F.greatest(F.col("_move"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_move"), F.lit(0.0))).over(frame)
    rsi = F.when(loss != 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
    out = df.select("symbol", "tick_id", "ts", "price", HALO, rsi.alias("rsi"))
    return out.where(~F.col(HALO)).drop(HALO)


def tick_running_extremes(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Highest and lowest price of the symbol so far, never reset."""
    df, w = _rolling(kept_ticks(ticks), chunk_rows, 0)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_hi", F.max("price").over(upto)).withColumn("_lo", F.min("price").over(upto))
    totals = df.groupBy("symbol", CHUNK).agg(F.max("price").alias("hi"), F.min("price").alias("lo"))
    carry = seqs.carry_forward(totals, "symbol", {"hi": "max", "lo": "min"})
    return (df.join(carry, ["symbol", CHUNK])
            .select("symbol", "tick_id", "ts", "price",
                    F.greatest("_hi", "_carry_hi").alias("daily_high"),
                    F.least("_lo", "_carry_lo").alias("daily_low")))


def tick_momentum(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Running sums of up-moves and of absolute down-moves between consecutive kept ticks.

    They are summed within each hour, where the ticks already are. What each hour starts from, the sums of the hours before and the move
    from their last tick, comes from the first and last tick of every hour.
    """
    def moves(move: Column) -> list[Column]:
        move = F.coalesce(move, F.lit(0.0))
        return [F.greatest(move, F.lit(0.0)).alias("_up"), F.greatest(-move, F.lit(0.0)).alias("_down")]

    names = ["symbol", "tick_id", "ts", "price"]
    upto = seqs.bucket_window("symbol", BUCKET, ORDER).rowsBetween(Window.unboundedPreceding, 0)
    within = (kept_ticks(ticks, numbered=False)
              .select(*names, BUCKET, PLACE, *moves(F.col("price") - F.col(BEFORE)))
              .select(*names, BUCKET, PLACE, F.sum("_up").over(upto).alias("_up_run"), F.sum("_down").over(upto).alias("_down_run")))
    borders, w = _rolling(seqs.number_rows(within, "symbol", BUCKET, ORDER, border=1), chunk_rows, 1)
    into_hour = F.when(F.col(PLACE) == 1, F.col("price") - F.lag("price").over(w))
    hours = (borders.select("symbol", BUCKET, HALO, "_up_run", "_down_run", *moves(into_hour)).where(~F.col(HALO))
             .groupBy("symbol", F.col(BUCKET).alias(CHUNK))
             .agg(F.sum("_up").alias("_up"), F.sum("_down").alias("_down"),
                  (F.sum("_up") + F.max("_up_run")).alias("up"), (F.sum("_down") + F.max("_down_run")).alias("down")))
    carry = seqs.carry_forward(hours, "symbol", {"up": "sum", "down": "sum"}, keep=["_up", "_down"]).withColumnRenamed(CHUNK, BUCKET)
    return (within.join(carry, ["symbol", BUCKET])
            .select(*names,
                    (F.coalesce("_carry_up", F.lit(0.0)) + F.col("_up") + F.col("_up_run")).alias("buying_momentum"),
                    (F.coalesce("_carry_down", F.lit(0.0)) + F.col("_down") + F.col("_down_run")).alias("selling_momentum")))


def tick_ema(ticks: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """True recursive five-tick EMA (alpha = 2/6) of each symbol's kept tick prices, from its first tick on.

    A piece has up to ``chunk_rows`` ticks, or twice the halo if that is more. The halo holds all earlier ticks that still have a weight.
    """
    halo = reach(EMA_SPAN)
    pieces, _ = _rolling(kept_ticks(ticks), max(chunk_rows - halo, halo), halo)
    averaged = exponential_averages(pieces.drop(SEQ), "symbol", "price", [EMA_SPAN], chunk_rows, order=ORDER)
    return averaged.select("symbol", "tick_id", "ts", "price", F.col(f"EMA_{EMA_SPAN}").alias("ema"))


TOTALS = {"high": "max", "low": "min", "up": "sum", "down": "sum"}
INDICATORS = ["ema", "rolling_avg", "bollinger_upper", "bollinger_lower", "rsi", "daily_high", "daily_low",
              "buying_momentum", "selling_momentum"]


def tick_indicators(kept: DataFrame, before: DataFrame | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """All tick indicators of ``kept`` ticks (see ``kept_ticks``), which may go on from earlier ticks of their symbols.

    ``before`` has one row per symbol, as ``last_state`` gives it: how many ticks there were, their last prices and averages. The
    result has the columns of ``INDICATORS`` and those that ``last_state`` needs, with ``seq`` counted from the first tick ever.
    ``kept`` is read three times, so it should be stored.
    """
    rows = kept.select("symbol", "tick_id", "ts", "price", F.col(SEQ).alias("_own_seq"), SEQ)
    if before is not None:
        rows = rows.join(before.select("symbol", "n"), "symbol", "left").withColumn(SEQ, F.col(SEQ) + F.coalesce("n", F.lit(0))).drop("n")
        earlier = before.select("symbol", "n", F.size("recent").alias("_size"), F.posexplode("recent").alias("_at", "price"))
        rows = rows.unionByName(earlier.select("symbol", "price", (F.col("n") - F.col("_size") + F.col("_at") + 1).alias(SEQ)),
                                allowMissingColumns=True)
    df, w = seqs.halo_chunks(rows, chunk_rows, RSI_SPAN), seqs.chunk_window("symbol")
    df = df.withColumn("_move", F.when(F.col(SEQ) > 1, F.col("price") - F.lag("price").over(w)).otherwise(F.lit(0.0)))
    five, fourteen = w.rowsBetween(-(EMA_SPAN - 1), 0), w.rowsBetween(-(RSI_SPAN - 1), 0)
    full, avg, sd = F.col(SEQ) >= EMA_SPAN, F.avg("price").over(five), F.stddev_samp("price").over(five)
    gain, loss = (F.avg(F.greatest(sign * F.col("_move"), F.lit(0.0))).over(fourteen) for sign in (F.lit(1.0), F.lit(-1.0)))
    df = df.select("*", F.when(full, avg).alias("rolling_avg"), F.when(full, avg + 2 * sd).alias("bollinger_upper"),
                   F.when(full, avg - 2 * sd).alias("bollinger_lower"),
                   F.when(loss != 0, 100.0 - F.lit(100.0) / (1.0 + gain / loss)).alias("rsi"))
    df = df.where(~F.col(HALO) & F.col("tick_id").isNotNull()).select(
        "*", F.col("price").alias("high"), F.col("price").alias("low"),
        F.greatest("_move", F.lit(0.0)).alias("up"), F.greatest(-F.col("_move"), F.lit(0.0)).alias("down"))
    combine = {"max": (F.max, F.greatest), "min": (F.min, F.least), "sum": (F.sum, lambda *parts: sum(F.coalesce(p, F.lit(0.0)) for p in parts))}
    carry = seqs.carry_forward(df.groupBy("symbol", CHUNK).agg(*[combine[how][0](c).alias(c) for c, how in TOTALS.items()]), "symbol", TOTALS)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    df = df.select(*[c for c in df.columns if c not in TOTALS], *[combine[how][0](c).over(upto).alias(c) for c, how in TOTALS.items()])
    df = df.join(carry, ["symbol", CHUNK])
    if before is None:
        ever = [F.lit(None).cast("double").alias(f"_ever_{c}") for c in TOTALS]
        df = df.select("*", *ever)
    else:
        df = df.join(before.select("symbol", *[F.col(c).alias(f"_ever_{c}") for c in TOTALS]), "symbol", "left")
    names = dict(zip(TOTALS, INDICATORS[5:]))
    df = df.select("symbol", "tick_id", "ts", "price", F.col(SEQ).alias("_seq_ever"), F.col("_own_seq").alias(SEQ), *INDICATORS[1:5],
                   *[combine[how][1](F.col(c), F.col(f"_carry_{c}"), F.col(f"_ever_{c}")).alias(names[c]) for c, how in TOTALS.items()])
    averaged = exponential_averages(df, "symbol", "price", [EMA_SPAN], chunk_rows,
                                    None if before is None else before.withColumnRenamed("ema", f"EMA_{EMA_SPAN}"), series=kept)
    return averaged.withColumnRenamed(f"EMA_{EMA_SPAN}", "ema").drop(SEQ).withColumnRenamed("_seq_ever", SEQ).select(
        "symbol", "tick_id", "ts", "price", SEQ, *INDICATORS)


def last_state(indicators: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """What later ticks go on from, one small row per symbol: tick count, average, extremes, momenta and the last 14 prices."""
    last = indicators.groupBy("symbol").agg(F.max_by(F.struct(
        F.col(SEQ).alias("n"), "ema", F.col("daily_high").alias("high"), F.col("daily_low").alias("low"),
        F.col("buying_momentum").alias("up"), F.col("selling_momentum").alias("down")), SEQ).alias("last")).select("symbol", "last.*")
    tail = indicators.join(last.select("symbol", "n"), "symbol").where(F.col(SEQ) > F.col("n") - RSI_SPAN).select("symbol", SEQ, "price")
    if before is not None:
        tail = tail.unionByName(before.select("symbol", "n", F.size("recent").alias("_size"), F.posexplode("recent").alias("_at", "price")).select(
            "symbol", (F.col("n") - F.col("_size") + F.col("_at") + 1).alias(SEQ), "price"))
        last = last.unionByName(before.drop("recent").join(last.select("symbol"), "symbol", "left_anti"))
    prices = tail.groupBy("symbol").agg(F.transform(F.slice(F.reverse(F.array_sort(F.collect_list(F.struct(SEQ, "price")))), 1, RSI_SPAN),
                                                    lambda tick: tick["price"]).alias("recent"))
    return last.join(prices.withColumn("recent", F.reverse("recent")), "symbol")


def session_date(ts, zone: str = "America/New_York", close_hour: int = 17):
    """The trading session a UTC instant belongs to: sessions end at ``close_hour`` local time,
    so the date of (local time + (24 - close_hour) hours). Follows the zone's clock changes."""
    local = F.from_utc_timestamp(ts, zone)
    return F.to_date(local + F.expr(f"INTERVAL {24 - close_hour} HOURS"))


def session_bars(ticks: DataFrame, zone: str = "America/New_York", close_hour: int = 17) -> DataFrame:
    """Daily OHLC per symbol and session, with the number of kept ticks as volume.

    Repeats, which are exact copies, are removed first, then one aggregate with partial (map-side) aggregation, so a
    busy symbol-session is combined inside each task before anything is shuffled.
    """
    kept = ticks.where(F.col("price").isNotNull()).select("symbol", "tick_id", "ts", "price").distinct()
    order = F.struct("ts", "tick_id")
    return (kept.withColumn("session_date", session_date(F.col("ts"), zone, close_hour))
            .groupBy("symbol", "session_date")
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"),
                 F.min("price").alias("low"), F.max_by("price", order).alias("close"),
                 F.count(F.lit(1)).alias("tick_count")))
