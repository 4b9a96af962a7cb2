"""True recursive exponential averages, computed in parallel over pieces of a series.

The average of a row is ``a * x + (1 - a) * previous average``. Over a piece of n rows this makes the average at its end
``A * start + B`` with ``A = (1 - a) ** n``, whatever the average at its start. Each piece's B is a plain weighted sum, so it is
aggregated before any shuffle. The pairs (A, B) of a series are then combined in order, which gives every piece the exact average
it starts from, and the pieces are computed independently.

With a short span the first step isn't needed. A row's weight shrinks by (1 - a) with every row after it, until a double can't tell it
from 0 (see ``reach``). Pieces that begin with that many earlier rows get the same averages without a pass over the series for their starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.sequences import CHUNK, HALO, SEQ


def reach(span: int) -> int:
    """The number of rows after which a row's weight in the average is exactly 0 as a double, as exp(-746) is."""
    return math.ceil(-746 / math.log(1 - 2 / (span + 1)))


def _start_averages(rows: DataFrame, key: str, value: str, spans: Sequence[int], chunk_rows: int) -> DataFrame:
    """For each piece after the first, the averages at the end of the piece before it, as ``_start_<span>``."""
    sums, folds = [], []
    for span in spans:
        share = 2.0 / (span + 1)
        # the first row of a new series counts in full
        weight = (f"if({SEQ} = 1 AND _before_{span} IS NULL, 1D, {share!r}D) * "
                  f"pow({1 - share!r}D, ({CHUNK} + 1) * {chunk_rows}L - {SEQ})")
        sums += [F.sum(F.expr(f"{value} * {weight}")).alias(f"_sum_{span}"), F.max(f"_before_{span}").alias(f"_before_{span}")]
        kept = f"{(1 - share) ** chunk_rows!r}D"
        # a piece of equal values draws the average towards exactly that value
        folds.append(F.expr(f"""aggregate(_earlier, _before_{span}, (average, piece) -> if(piece._low = piece._high,
            piece._low + (coalesce(average, piece._low) - piece._low) * {kept},
            coalesce(average, 0) * {kept} + piece._sum_{span}))""").alias(f"_start_{span}"))
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy(key, CHUNK).agg(F.min(value).alias("_low"), F.max(value).alias("_high"), *sums)
    pieces = pieces.withColumn("_earlier", F.collect_list(F.struct("_low", "_high", *[f"_sum_{span}" for span in spans])).over(before))
    return pieces.where(F.size("_earlier") > 0).select(key, CHUNK, *folds)


def exponential_averages(rows: DataFrame, key: str, value: str, spans: Sequence[int], chunk_rows: int,
                         before: DataFrame | None = None, series: DataFrame | None = None, order: Sequence[str] = (SEQ,)) -> DataFrame:
    """``rows`` with ``EMA_<span>`` for each span: ``value`` on a series' first row, then the recursion with a = 2 / (span + 1).

    ``rows`` are numbered from 1 per ``key`` in the column ``seq``, and ``value`` is a double that is never NULL. ``before`` has the
    averages (``key``, ``EMA_<span>``) of series that go on from earlier rows. A task holds up to ``chunk_rows`` rows of a
    series. A constant series gives exactly its value. ``series`` may give ``key``, ``seq`` and ``value`` of the same rows once more, where
    that is cheaper than working out ``rows`` a second time.

    ``rows`` may also come from ``halo_chunks`` with a halo of ``reach`` of the longest span. Then they stay in these pieces and need
    neither ``before`` nor ``series``. With ``order``, the columns that they were numbered by, ``seq`` can be left out of the shuffle.
    """
    cut_already = HALO in rows.columns
    names = [name for name in rows.columns if name not in (CHUNK, HALO)]
    schema = rows.select(*names).schema
    for span in spans:
        schema = schema.add(f"EMA_{span}", "double")

    def cut(part: DataFrame) -> DataFrame:
        pieces = part.withColumn(CHUNK, F.floor((F.col(SEQ) - 1) / F.lit(chunk_rows)))
        if before is None:
            return pieces.select("*", *[F.lit(None).cast("double").alias(f"_before_{span}") for span in spans])
        return pieces.join(before.select(key, *[F.col(f"EMA_{span}").alias(f"_before_{span}") for span in spans]), key, "left")

    if cut_already:
        started = rows.repartition(key, CHUNK).sortWithinPartitions(key, CHUNK, *order)
    else:
        starts = _start_averages(cut(rows if series is None else series.select(key, SEQ, value)), key, value, spans, chunk_rows)
        started = cut(rows).join(starts, [key, CHUNK], "left").select(
            *names, CHUNK, *[F.coalesce(f"_start_{span}", f"_before_{span}").alias(f"_start_{span}") for span in spans])

    def average(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece if cut_already else piece.sort_values(SEQ)
        out = piece[names].copy()
        for span in spans:
            start, series = None if cut_already else piece[f"_start_{span}"].iloc[0], piece[value]
            if pd.notna(start):
                series = pd.concat([pd.Series([start]), series])
            out[f"EMA_{span}"] = series.ewm(span=span, adjust=False).mean().to_numpy()[-len(piece):]
        return out[~piece[HALO]] if cut_already else out

    return started.groupBy(key, CHUNK).applyInPandas(average, schema)
