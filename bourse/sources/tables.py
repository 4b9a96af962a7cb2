"""Reading and writing stored tables.

A table is named by its path, ``<root>/<name>.parquet``, which may hold Parquet data from elsewhere. Jobs never change or remove stored
files. A write puts its rows into a new folder under ``<path>.versions/`` and then, as its last step, adds a version file that lists
the folders that make up the table from now on. Readers follow the newest version file. So a job that stops at any point leaves the
old table or the new one, and what a running query reads stays in place.

A version may leave out some dates of an older folder, so that a load rewrites the rows of its own dates only. Each table has one writer
at a time. Folders that no recent version lists can be expired by the storage system.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import scratch_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; projections and filters applied later reach the Parquet reader."""
    return open_table(spark, table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write plain Parquet files that aren't a versioned table, such as logs."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _folder(spark: SparkSession, path: str):
    """The file system and folder of a table's version files."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.versions")
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def _newest(spark: SparkSession, path: str) -> tuple[int, list[dict]]:
    """Number and parts of the table's newest version; 0 if it was only written from elsewhere."""
    files, folder = _folder(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(folder)] if files.exists(folder) else []
    number = max((int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()), default=0)
    if not number:
        plain = files.exists(spark._jvm.org.apache.hadoop.fs.Path(path))
        return 0, [{"folder": path, "column": None, "without": []}] if plain else []
    stream = files.open(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}.json"))
    try:
        return number, json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, path: str, number: int, parts: list[dict]) -> None:
    """Make ``parts`` the table. The version file gets its name only once it is complete."""
    files, folder = _folder(spark, path)
    draft = spark._jvm.org.apache.hadoop.fs.Path(folder, f"_draft-{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(json.dumps(parts).encode()))
    stream.close()
    if not files.rename(draft, spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:010d}.json")):
        raise RuntimeError(f"version {number} of {path} could not be added")


def _write_part(df: DataFrame, path: str) -> dict:
    folder = f"{path}.versions/data-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return {"folder": folder, "column": None, "without": []}


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_newest(spark, path)[1])


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``. Parts that leave out the same dates are one scan."""
    groups: dict[tuple, list[str]] = {}
    for part in _newest(spark, path)[1] or [{"folder": path, "column": None, "without": []}]:
        groups.setdefault((part["column"], *part["without"]), []).append(part["folder"])
    table = None
    for (column, *without), folders in groups.items():
        rows = spark.read.parquet(*folders)
        if without:
            rows = rows.where(F.col(column).isNull() | ~F.col(column).isin([F.lit(day).cast("date") for day in without]))
        table = rows if table is None else table.unionByName(rows)
    return table


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that its users don't compute it again."""
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def branch_table(spark: SparkSession, source: str, path: str) -> str:
    """A table at ``path`` that starts with the contents of ``source``. Nothing is copied, and writes don't reach ``source``."""
    _commit(spark, path, _newest(spark, path)[0] + 1, _newest(spark, source)[1])
    return path


def append_rows(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Add rows; no duplicate check, the merge operators decide what to add."""
    number, parts = _newest(spark, path)
    _commit(spark, path, number + 1, [*parts, _write_part(df, path)])


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Make ``df``, which may itself read the table, its new contents. Returns the new table."""
    number = _newest(spark, path)[0]
    _commit(spark, path, number + 1, [_write_part(df, path)])
    return open_table(spark, path)


def merge_dates(spark: SparkSession, path: str, batch: DataFrame, column: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Rewrite the rows of the batch's dates as ``merge(stored rows of these dates, batch)``; other rows keep their files.

    The dates, at most as many as the calendar has, are collected, so that they reach the scan as literals. The batch is read
    twice and should be saved. A batch without rows changes nothing.
    """
    days = sorted(str(row[0]) for row in batch.select(column).where(F.col(column).isNotNull()).distinct().collect())
    if days:
        number, parts = _newest(spark, path)
        if any(part["column"] not in (None, column) for part in parts):
            raise ValueError(f"{path} is already divided by another column than {column}")
        stored = open_table(spark, path).where(F.col(column).isin([F.lit(day).cast("date") for day in days]))
        new = _write_part(merge(stored, batch), path)
        kept = [{**part, "column": column, "without": sorted({*part["without"], *days})} for part in parts]
        _commit(spark, path, number + 1, [*kept, new])
    return open_table(spark, path)
