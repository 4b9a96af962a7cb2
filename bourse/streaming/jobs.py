"""Structured Streaming versions of the incremental jobs.

Every stream reads landed files (one folder per source, new files appended by the landing
process), keeps its progress in a checkpoint folder, and can be stopped and restarted at any
point. ``foreachBatch`` sinks may replay a batch after a failure, so each one applies an
idempotent merge (insert-missing or non-NULL merge) rather than a blind append.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bourse.operators import context, loads
from bourse.operators.ticks import kept_ticks, last_state, session_bars, session_date, tick_indicators
from bourse.schemas import CONTEXT_FEATURES, EQUITY_BAR_COLUMNS
from bourse.sources.feed import decode_bars
from bourse.sources.tables import append_rows, open_table, replace_table, write_table


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that its scheme names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


# --- new daily bars -----------------------------------------------------------------------


def start_new_bars(spark: SparkSession, landing: str, feed_schema, tables: dict[str, str], checkpoint: str,
                   appended_log: str, as_of: dt.date, files_per_batch: int = 1) -> StreamingQuery:
    """Catch-up load of landed daily bars as a restartable stream.

    The per-symbol start dates (last stored date + 1, or as_of - 365) are frozen the first time
    the stream starts and kept beside its checkpoint, so the stream loads exactly what one batch
    run over the whole feed would, whatever the batch sizes, and a restart does not move them.
    Each batch keeps the earliest delivery per key and appends only keys not stored yet, so a bar
    delivered again, or a replayed batch, changes nothing. A batch's new rows are saved under its number before either output
    is written, and both outputs can be repeated, so a stop between the two loses nothing.
    """
    marks_path = f"{checkpoint}/start_marks"
    if not _exists(spark, f"{marks_path}/_SUCCESS"):
        stored = open_table(spark, tables["equity_bars"])
        marks = stored.groupBy("market", "ticker").agg(F.max("trading_date").alias("_last"))
        marks.write.mode("overwrite").parquet(marks_path)

    def find_new(batch: DataFrame) -> DataFrame:
        master = open_table(spark, tables["equity_master"])
        marks = spark.read.parquet(marks_path)
        stored = open_table(spark, tables["equity_bars"])
        rows = decode_bars(batch).join(master.select("ticker", "market", F.col("company_name").alias("company")), "ticker")
        rows = rows.join(marks, ["market", "ticker"], "left")
        start = F.coalesce(F.date_add("_last", 1), F.date_sub(F.lit(str(as_of)).cast("date"), 365))
        rows = rows.where(F.col("trading_date").between(start, F.lit(str(as_of)).cast("date")) & F.col("close_price").isNotNull())
        first = loads._first_delivery(rows, loads.BAR_KEY).select(*EQUITY_BAR_COLUMNS)
        return first.join(stored.select(*loads.BAR_KEY), loads.BAR_KEY, "left_anti")

    def load_batch(batch: DataFrame, epoch: int) -> None:
        saved = f"{checkpoint}/batches/{epoch}"
        if not _exists(spark, f"{saved}/_SUCCESS"):
            write_table(find_new(batch), saved, mode="overwrite")
        new = spark.read.parquet(saved)
        stored = open_table(spark, tables["equity_bars"])
        missing = new.join(stored.select(*loads.BAR_KEY), loads.BAR_KEY, "left_anti")
        append_rows(spark, missing.select(*stored.columns), tables["equity_bars"])
        write_table(new, f"{appended_log}/epoch={epoch}", mode="overwrite")

    stream = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing))
    return (stream.writeStream.foreachBatch(load_batch).option("checkpointLocation", f"{checkpoint}/progress")
            .trigger(availableNow=True).start())


# --- late and corrected index closes --------------------------------------------------------


def start_context_revisions(spark: SparkSession, landing: str, closes_schema, context_path: str, checkpoint: str,
                            as_of: dt.date, now: dt.datetime, files_per_batch: int = 1) -> StreamingQuery:
    """Merge late and corrected index closes into the feature table as they arrive.

    Every batch is added to the closes received so far (kept beside the checkpoint); the window
    (newest stored date at first start - 7 days .. as_of) is re-derived from them and merged
    without erasing stored values. A close changes its own date's moves and the next date's,
    and re-deriving the small window covers both. Late rows are merged, never dropped.
    """
    received = f"{checkpoint}/closes_received"
    bounds_path = f"{checkpoint}/bounds"
    if not _exists(spark, f"{bounds_path}/_SUCCESS"):
        context.incremental_bounds(open_table(spark, context_path), as_of).write.mode("overwrite").parquet(bounds_path)

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        write_table(batch, received)
        closes = spark.read.parquet(received)
        derived = context.derive_features(spark, closes, spark.read.parquet(bounds_path))
        stored = open_table(spark, context_path)
        replace_table(spark, context.merge_features(stored, derived, now).select(
            "trading_date", *CONTEXT_FEATURES, "data_fetched_at"), context_path)

    stream = spark.readStream.schema(closes_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return (stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{checkpoint}/progress")
            .trigger(availableNow=True).start())


# --- tick indicators in event order ---------------------------------------------------------

TICK = ["symbol", "tick_id", "ts", "price"]


def _advance_ticks(spark: SparkSession, folder: str, step: int, batch: DataFrame | None, delay: dt.timedelta) -> None:
    """Take in a batch of ticks and release those that no later arrival may precede; without a batch, all that wait.

    Everything is derived from the files of the step before, and the clock is written last. A repeated step therefore writes the
    same files again, and one that was complete does nothing.
    """
    def at(part: str, number: int = step) -> str:
        return f"{folder}/{part}/step={number}"

    if _exists(spark, f"{at('clock')}/_SUCCESS"):
        return
    clock = spark.read.parquet(at("clock", step - 1)).first() if step else None
    before = spark.read.parquet(at("state", step - 1)) if step else None
    waiting = [spark.read.parquet(at("waiting", step - 1))] if step else []
    if batch is not None:
        new = batch.where(F.col("price").isNotNull()).select(*TICK)
        if clock is not None and clock.released is not None:
            late = new.where(F.col("ts") < F.lit(clock.released)).dropDuplicates(["tick_id"])
            first = late.agg(F.min("ts")).first()[0]
            if first is not None:
                # repeats of ticks that were released or reported before aren't late
                for part in ("indicators", "late"):
                    known = functools.reduce(DataFrame.unionByName, [
                        spark.read.schema("tick_id bigint, ts timestamp").parquet(at(part, n)) for n in range(step)])
                    late = late.join(known.where(F.col("ts") >= F.lit(first)).select("tick_id"), "tick_id", "left_anti")
            new = new.where(F.col("ts") >= F.lit(clock.released))
        else:
            late = new.limit(0)
        write_table(late.select(*TICK), at("late"), mode="overwrite")
        waiting.append(new)
    ticks = functools.reduce(DataFrame.unionByName, waiting)
    newest = ticks.agg(F.max("ts")).first()[0]
    released = clock.released if clock is not None else None
    if newest is not None:
        until = newest - delay if batch is not None else newest + dt.timedelta(microseconds=1)
        released = until if released is None else max(until, released)
        ready = F.col("ts") < F.lit(released)
    else:
        ready = F.lit(False)
    write_table(ticks.where(~ready).dropDuplicates(["tick_id"]), at("waiting"), mode="overwrite")
    write_table(kept_ticks(ticks.where(ready)), at("released"), mode="overwrite")
    write_table(tick_indicators(spark.read.parquet(at("released")), before), at("indicators"), mode="overwrite")
    write_table(last_state(spark.read.parquet(at("indicators")), before), at("state"), mode="overwrite")
    write_table(spark.createDataFrame([(step, released)], "step int, released timestamp"), at("clock"), mode="overwrite")


def start_tick_indicators(ticks: DataFrame, folder: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=12)) -> StreamingQuery:
    """Tick indicators in event order, whatever order the ticks arrive in.

    Ticks wait in ``folder`` until one that is ``delay`` younger has arrived. They are then released in order, go on from the state of
    their symbol (``last_state``), and their indicators are appended to ``folder/indicators``. A tick that arrives after its time was
    released goes to ``folder/late`` instead; repeats are ignored. Released ticks are computed like a batch, with a busy
    symbol spread over many tasks.
    """
    def advance(batch: DataFrame, epoch: int) -> None:
        _advance_ticks(batch.sparkSession, folder, epoch, batch, delay)

    return ticks.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def release_waiting_ticks(spark: SparkSession, folder: str) -> None:
    """Release the ticks that still wait, once the stream has ended for good."""
    step = 0
    while _exists(spark, f"{folder}/clock/step={step}/_SUCCESS"):
        step += 1
    if step:
        _advance_ticks(spark, folder, step, None, dt.timedelta())


# --- daily session bars -------------------------------------------------------------------


def _advance_sessions(folder: str, step: int, batch: DataFrame, delay: dt.timedelta) -> None:
    """Store a batch of ticks by session and write the bars of the sessions that it closes.

    The clock, the first session that is still open, is written last, so a step that was stopped is repeated. Its ticks are then
    stored twice, which changes nothing, since repeats count once.
    """
    spark = batch.sparkSession
    if _exists(spark, f"{folder}/clock/step={step}/_SUCCESS"):
        return
    opened = spark.read.parquet(f"{folder}/clock/step={step - 1}").first()[0] if step else None
    new = batch.where(F.col("price").isNotNull() & F.col("ts").isNotNull()).select(*TICK).withColumn("session_date", session_date(F.col("ts")))
    first, until = new.agg(F.min("session_date"), session_date(F.max("ts") - F.lit(delay))).first()
    if first is not None:
        stored = f"{folder}/ticks"
        if opened is not None and first < opened:
            known = spark.read.parquet(stored).where(F.col("session_date").between(F.lit(first), F.lit(opened)))
            late = new.where(F.col("session_date") < F.lit(opened)).dropDuplicates(["tick_id"]).join(known.select("tick_id"), "tick_id", "left_anti")
            write_table(late, f"{folder}/late/step={step}", mode="overwrite")
            new = new.where(F.col("session_date") >= F.lit(opened))
        write_table(new, stored, partition_by=["session_date"])
        if opened is None or until > opened:
            closed = F.col("session_date") < F.lit(until)
            if opened is not None:
                closed &= F.col("session_date") >= F.lit(opened)
            write_table(session_bars(spark.read.parquet(stored).where(closed)), f"{folder}/bars/step={step}", mode="overwrite")
            opened = until
    write_table(spark.range(1).select(F.lit(opened).cast("date").alias("opened")), f"{folder}/clock/step={step}", mode="overwrite")


def start_session_bars(ticks: DataFrame, folder: str, checkpoint: str, delay: dt.timedelta = dt.timedelta(hours=6)) -> StreamingQuery:
    """Daily 17:00 New York session bars, each written to ``folder/bars`` once a tick has arrived that is ``delay`` younger than its close.

    Ticks wait for the close in files, one folder per session, so memory doesn't grow with the ticks of a day. A tick that arrives
    after the bar of its session was written goes to ``folder/late`` instead; repeats are ignored.
    """
    def advance(batch: DataFrame, epoch: int) -> None:
        _advance_sessions(folder, epoch, batch, delay)

    return ticks.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
