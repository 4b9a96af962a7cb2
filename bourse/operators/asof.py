"""As-of joins: every row with the newest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_before(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, right_time: str) -> DataFrame:
    """Each ``left`` row with the columns of the ``right`` row of its key that is dated last before it, NULL if there is none.

    Rows dated at the same time or later never count. Both tables are merged by key and time and the newest ``right`` row is carried
    forward, so the cost is one shuffle on the key and one sort, without a range join. Of several ``right`` rows
    of one key and time, the largest in column order counts. Apart from ``keys``, the tables must not share column names.

    One key's rows are sorted by one task, which suits daily series. Without keys, use it on distinct times only.
    """
    own = [name for name in left.columns if name not in keys]
    found = [name for name in right.columns if name not in keys]
    merged = left.select(*keys, F.col(time).alias("_at"), F.struct(*own).alias("_own"), F.lit(None).cast(
        right.select(F.struct(*found)).schema[0].dataType).alias("_found")).unionByName(
        right.select(*keys, F.col(right_time).alias("_at"), F.lit(None).cast(left.select(F.struct(*own)).schema[0].dataType).alias("_own"),
                     F.struct(*found).alias("_found")))
    # at equal times the left row comes first, so it doesn't see the right one
    order = Window.partitionBy(*keys).orderBy("_at", F.col("_found").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return (merged.withColumn("_found", F.last("_found", ignorenulls=True).over(order)).where(F.col("_own").isNotNull())
            .select(*keys, "_own.*", "_found.*"))
