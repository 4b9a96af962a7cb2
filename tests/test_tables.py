"""Versioned tables: a stopped write leaves the old table, and a load rewrites its own dates only."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from bourse.operators import merge
from bourse.sources import tables
from bourse.sources.tables import append_rows, branch_table, merge_dates, open_table, replace_table


def _table(spark, rows, path=None):
    df = spark.createDataFrame([(dt.date(2026, 1, day), name, value) for day, name, value in rows], "day date, name string, value int")
    if path:
        df.write.parquet(path)
    return df


def _rows(spark, path):
    return sorted((row.day.day, row.name_, row.value) for row in open_table(spark, path).withColumnRenamed("name", "name_").collect())


OLD = [(1, "a", 1), (1, "b", 2), (2, "a", 3), (3, "a", 4)]


@pytest.fixture()
def path(spark, workdir):
    _table(spark, OLD, f"{workdir}/t.parquet")
    return f"{workdir}/t.parquet"


def test_table_may_be_replaced_by_what_it_gives(spark, path):
    replace_table(spark, open_table(spark, path).where("value > 1"), path)
    append_rows(spark, _table(spark, [(5, "c", 9)]), path)
    assert _rows(spark, path) == [*OLD[1:], (5, "c", 9)]


@pytest.mark.parametrize("step", ["_write_part", "_commit"])
def test_stopped_write_leaves_the_old_table_and_can_be_repeated(spark, path, monkeypatch, step):
    write = getattr(tables, step)

    def stop(*args):
        if step == "_write_part":
            write(*args)  # the rows are written, but the version isn't
        raise RuntimeError("stopped for the test")

    new = open_table(spark, path).withColumn("value", F.col("value") + 1)
    monkeypatch.setattr(tables, step, stop)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        replace_table(spark, new, path)
    assert _rows(spark, path) == OLD
    monkeypatch.undo()
    replace_table(spark, new, path)
    assert _rows(spark, path) == [(day, name, value + 1) for day, name, value in OLD]


def test_merge_rewrites_only_the_loaded_dates(spark, path):
    upsert = lambda old, new: merge.upsert(old, new, ["day", "name"])
    merge_dates(spark, path, _table(spark, [(1, "b", 20), (4, "z", 5)]), "day", upsert)
    assert _rows(spark, path) == [(1, "a", 1), (1, "b", 20), (2, "a", 3), (3, "a", 4), (4, "z", 5)]
    written = {row.day.day for folder in glob.glob(f"{path}.versions/data-*") for row in spark.read.parquet(folder).collect()}
    assert written == {1, 4}
    merge_dates(spark, path, _table(spark, [(4, "z", 6)]), "day", upsert)
    merge_dates(spark, path, _table(spark, []), "day", upsert)
    assert _rows(spark, path)[-1] == (4, "z", 6) and len(_rows(spark, path)) == 5


def test_branch_shares_files_but_not_writes(spark, path, workdir):
    branch = branch_table(spark, path, f"{workdir}/branch")
    append_rows(spark, _table(spark, [(9, "q", 1)]), branch)
    assert _rows(spark, branch) == [*OLD, (9, "q", 1)] and _rows(spark, path) == OLD
