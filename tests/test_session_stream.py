"""Session bars from ticks that arrive in any order, in batches, with the stream restarted for each."""

from bourse.streaming import jobs


def test_ticks_wait_in_files_until_their_session_closes(spark, workdir):
    """Nothing is kept in memory between batches; a tick counts once if its session is open, and is reported if not."""
    def arrive(*rows):  # made-up ticks
        ticks = spark.createDataFrame(rows, "tick_id bigint, at string, price double").selectExpr(
            "tick_id", "'A' AS symbol", "to_timestamp(at) AS ts", "price")
        ticks.write.mode("append").parquet(f"{workdir}/landing")
        source = spark.readStream.schema(ticks.schema).parquet(f"{workdir}/landing")
        query = jobs.start_session_bars(source, f"{workdir}/out", f"{workdir}/checkpoint")
        query.awaitTermination()
        assert query.recentProgress and not any(progress.stateOperators for progress in query.recentProgress)

    arrive((1, "2026-10-20 14:00:00", 1.0), (2, "2026-10-20 16:00:00", 3.0), (8, "2026-10-20 16:30:00", None))
    arrive((2, "2026-10-20 16:00:00", 3.0), (3, "2026-10-20 15:00:00", 5.0), (4, "2026-10-21 02:00:00", 2.0))
    arrive((5, "2026-10-20 12:00:00", 0.5), (6, "2026-10-21 04:00:00", 2.5))
    arrive((3, "2026-10-20 15:00:00", 5.0), (7, "2026-10-20 13:00:00", 9.0), (7, "2026-10-20 13:00:00", 9.0))
    bars = spark.read.parquet(f"{workdir}/out/bars").drop("step").collect()
    assert [(row.symbol, str(row.session_date), *row[2:]) for row in bars] == [("A", "2026-10-20", 0.5, 5.0, 0.5, 3.0, 4)]
    assert [row.tick_id for row in spark.read.parquet(f"{workdir}/out/late").collect()] == [7]
