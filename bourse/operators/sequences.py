"""Ordered per-key computations that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task. For tick data a single
currency pair can carry a tenth or more of all rows, so these helpers split each key's sequence:

1. ``number_rows`` gives each row its 1-based position in its key. Rows are hash-partitioned by
   (key, time bucket); a per-bucket row count (a small table) is turned into bucket offsets with
   a running sum, and each row's position is its offset plus its rank inside the bucket.
2. ``halo_chunks`` cuts each key's sequence into chunks of ``chunk_rows`` positions and copies
   the last ``halo`` rows of every chunk into the next one, flagged as halo. A window of up to
   ``halo + 1`` rows evaluated per (key, chunk) then equals the window over the whole key, and
   each chunk partition holds at most ``chunk_rows + halo`` rows.
3. ``carry_forward`` turns per-chunk totals into the total of all earlier chunks of the key, for
   running sums and running extremes.

Windows of a few rows mostly lie within a bucket, where ``distinct_rows`` has put the rows together. Then only the rows at the borders
of buckets need steps 1 and 2, and the others aren't shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEQ = "seq"
PLACE = "_place"
CHUNK = "_chunk"
HALO = "_halo"
HOUR_MICROS = 3600 * 1_000_000


def time_bucket(ts: Column, width_micros: int = HOUR_MICROS) -> Column:
    """Bucket number of a timestamp (never NULL, so a NULL time cannot drop a row from the join)."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(width_micros)), F.lit(0))


def bucket_window(key: str, bucket: str, order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(key, bucket).orderBy(*order)


def distinct_rows(df: DataFrame, key: str, bucket: str, order: Sequence[str]) -> DataFrame:
    """Each distinct row with ``_place``, its 1-based position within (key, bucket) under ``order``. Rows that tie are copies, and one stays.

    ``df`` should already be partitioned by (key, bucket); the ranking then needs no further shuffle, and copies are told by their rank
    in the sort that it needs anyway.
    """
    place = bucket_window(key, bucket, order)
    return df.select("*", F.dense_rank().over(place).alias(PLACE),
                     (F.rank().over(place) == F.row_number().over(place)).alias("_first")).where("_first").drop("_first")


def number_rows(df: DataFrame, key: str, bucket: str, order: Sequence[str], border: int | None = None) -> DataFrame:
    """The result ``df`` of ``distinct_rows`` with ``seq``, the 1-based position of each row within ``key``.

    ``bucket`` must be non-decreasing along ``order`` within a key (a time bucket of the order timestamp). The bucket
    counts are a second pass over the same shuffled data that reduces to one row per (key, bucket)
    before its running sum; only that small table is joined back, by broadcast when its measured
    size allows.

    With ``border``, only the first and last ``border`` rows of each bucket are numbered and returned, partitioned by ``key``. They hold
    the bucket counts themselves, so nothing is joined.
    """
    if border is not None:
        whole = bucket_window(key, bucket, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = df.withColumn("_n", F.max(PLACE).over(whole))
        rows = rows.where((F.col(PLACE) <= border) | (F.col(PLACE) > F.col("_n") - border))
        before = Window.partitionBy(key).orderBy(bucket).rangeBetween(Window.unboundedPreceding, -1)
        earlier = F.sum(F.when(F.col(PLACE) == F.col("_n"), F.col("_n"))).over(before)
        return rows.withColumn(SEQ, (F.coalesce(earlier, F.lit(0)) + F.col(PLACE)).cast("bigint")).drop("_n")
    counts = df.groupBy(key, bucket).agg(F.max(PLACE).alias("_n"))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (df.join(offsets, [key, bucket])
            .withColumn(SEQ, (F.col("_offset") + F.col(PLACE)).cast("bigint"))
            .drop("_offset"))


def halo_chunks(df: DataFrame, chunk_rows: int, halo: int) -> DataFrame:
    """Assign ``_chunk`` from ``seq`` and add halo copies of each chunk's last ``halo`` rows."""
    if halo > chunk_rows:
        raise ValueError("halo must not exceed chunk_rows")
    idx = F.col(SEQ) - 1
    chunk = F.floor(idx / F.lit(chunk_rows))
    own = F.struct(chunk.alias(CHUNK), F.lit(False).alias(HALO))
    if halo == 0:
        return df.withColumn(CHUNK, chunk).withColumn(HALO, F.lit(False))
    copy = F.struct((chunk + 1).alias(CHUNK), F.lit(True).alias(HALO))
    tail = F.pmod(idx, F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    copies = F.when(tail, F.array(own, copy)).otherwise(F.array(own))
    return df.select("*", F.inline(copies))


def chunk_window(key: str):
    return Window.partitionBy(key, CHUNK).orderBy(SEQ)


def carry_forward(chunk_totals: DataFrame, key: str, aggs: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """For each (key, chunk), combine the totals of all earlier chunks.

    ``aggs`` maps a total column to 'sum', 'max' or 'min'; the result has ``_carry_<col>``
    (NULL for the first chunk) and the columns of ``keep``. The input has one row per chunk, so this window is small.
    """
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    fns = {"sum": F.sum, "max": F.max, "min": F.min}
    return chunk_totals.select(key, CHUNK, *keep, *[fns[how](col).over(before).alias(f"_carry_{col}")
                                                    for col, how in aggs.items()])
