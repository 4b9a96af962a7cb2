"""Merge rules for loading a batch into a stored table.

Parquet tables are immutable files, so each rule is a pure function from (stored table, batch)
to the new table contents; the jobs write the result through ``replace_table``. All rules are
one full outer (or left) join on the key plus per-column choices, so Spark plans a single
shuffle on the key (or a broadcast of a batch whose measured size is small).

* ``insert_missing``   stored row wins; only new keys are added.
* ``upsert``           incoming row wins on the listed columns, even when NULL; new keys added.
* ``upsert_non_null``  incoming non-NULL wins cell by cell; NULL never erases; new keys added.
* ``patch_existing``   as ``upsert_non_null`` but never inserts.

A key that the batch repeats is reduced to one row first: the first under ``order`` for ``insert_missing``, the last for
``upsert``, and the last non-NULL value of each column for the other two. ``order`` lists batch columns; without it the
other columns' values decide, so a rerun chooses the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored yet."""
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")


def one_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str) -> DataFrame:
    """One row per key: the 'first' or 'last' one, or the last non-NULL value of each column ('last_values')."""
    rest = [c for c in batch.columns if c not in keys]
    if not rest:
        return batch.distinct()
    rank = F.struct(*(order or rest), *(rest if order else []))
    groups = batch.groupBy(*keys)
    if keep == "last_values":
        return groups.agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), rank)).alias(c) for c in rest])
    choose = F.min_by if keep == "first" else F.max_by
    return groups.agg(choose(F.struct(*rest), rank).alias("_row")).select(*keys, "_row.*")


def insert_missing(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    return target.unionByName(one_per_key(new_rows(batch, target, keys), keys, order, "first"), allowMissingColumns=True)


def _tagged(df: DataFrame, tag: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{tag}{c}") for c in df.columns], F.lit(True).alias(f"{tag}_present"))


def _merge(target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str] | None,
           order: Sequence[str], non_null: bool, insert: bool) -> DataFrame:
    cols = target.columns
    batch = one_per_key(batch, keys, order, "last_values" if non_null else "last")
    update_cols = set(columns) if columns is not None else set(batch.columns) - set(keys)
    t, b = _tagged(target, "t_"), _tagged(batch, "b_")
    cond = [F.col(f"t_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys]
    joined = t.join(b, cond, "full_outer" if insert else "left")
    in_batch = F.coalesce(F.col("b__present"), F.lit(False))
    out = []
    for c in cols:
        old = F.col(f"t_{c}")
        if c in keys:
            new = F.coalesce(old, F.col(f"b_{c}"))
        elif c in update_cols and c in batch.columns:
            incoming = F.col(f"b_{c}").cast(target.schema[c].dataType)
            new = F.coalesce(incoming, old) if non_null else F.when(in_batch, incoming).otherwise(old)
        else:
            new = old
        out.append(new.alias(c))
    return joined.select(*out)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
           order: Sequence[str] = ()) -> DataFrame:
    return _merge(target, batch, keys, columns, order, non_null=False, insert=True)


def upsert_non_null(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    return _merge(target, batch, keys, None, order, non_null=True, insert=True)


def patch_existing(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    return _merge(target, batch, keys, None, order, non_null=True, insert=False)


def classify_changes(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each batch row 'insert' or 'update' (a stored key, even with identical values)."""
    stored = target.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return (batch.join(stored, list(keys), "left")
            .withColumn("action", F.when(F.col("_stored"), F.lit("update")).otherwise(F.lit("insert")))
            .drop("_stored"))
