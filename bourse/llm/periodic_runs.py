"""Finding stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that is at least 24 words and
three periods long and can't be extended. Periods are searched in octaves (up to 15, 16 to 31, 32 to 63 and so on):

* Tiles: each document is cut into overlapping tiles, longer ones for longer periods. A run must repeat at least one aligned
  block of words one period later. Tiles without such a block are left out, which is most of them.
* Solving: for each period of a tile, the Z values of its block boundaries (for how many words from there the text equals the text
  one period later, and likewise backwards) give fragments of runs. Tiles are solved independently, so a long document is
  spread over many tasks.
* Stitching: fragments are shuffled by document and period and joined where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text, saved, span_hashes, text_blocks, word_spans

MIN_WORDS, MIN_PERIODS = 24, 3
FIRST_BLOCK = 8  # a run of 24 words with a period of up to 15 repeats at least 16 words
TILE = 4096
_CHUNK = 1 << 20
_BASE = 0xD1342543DE82EF95

KEY = ["doc_id", "text_key"]
TILE_SCHEMA = ("doc_id long, text_key long, block int, start long, words array<int>, "
               "boundaries array<int>, periods array<int>")
RUNS = "array<struct<start: long, length: long, period: long>>"


def least_length(period):
    """The least number of words of a run."""
    return np.maximum(MIN_WORDS, MIN_PERIODS * period)


class WordHashes:
    """Compares stretches of a sequence of word codes by polynomial hashes."""

    def __init__(self, codes: np.ndarray):
        self.powers = np.full(len(codes) + 1, _BASE, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[:-1], out=self.sums[1:])

    def repeats(self, at, period, length) -> np.ndarray:
        """Whether the ``length`` words from ``at`` occur again ``period`` words later."""
        here, later = self.sums[at + length] - self.sums[at], self.sums[at + period + length] - self.sums[at + period]
        return here * self.powers[period] == later


def _prime_factors(numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct prime: the places of the numbers it divides, and the numbers divided by it."""
    rest = numbers.copy()
    prime = 2
    while prime * prime <= rest.max(initial=1):
        at = np.flatnonzero(rest % prime == 0)
        if len(at):
            yield at, numbers[at] // prime
            while len(found := np.flatnonzero(rest % prime == 0)):
                rest[found] //= prime
        prime += 1
    at = np.flatnonzero(rest > 1)
    yield at, numbers[at] // rest[at]


def repeated_blocks(hashes: WordHashes, first: np.ndarray, block: int, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks that may belong to a run with a period from ``low`` to 2 * ``block`` - 1, and that period.

    ``first`` has the number of each text's first word. A run repeats a whole block and, to one side of it, enough words to be long
    enough. Periods that are multiples of a smaller one are left out.
    """
    counts = np.maximum((np.diff(first) - block - low) // block + 1, 0)
    counts[np.diff(first) < least_length(low)] = 0
    text = np.repeat(np.arange(len(counts)), counts)
    at = first[text] + block * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    end = first[text + 1]
    periods = np.arange(low, 2 * block)
    found_at, found_periods = [], []
    step = max(1, _CHUNK // len(periods))
    for i in range(0, len(at), step):
        here, limit = at[i : i + step, None], end[i : i + step, None]
        inside = here + periods + block <= limit
        rows, columns = np.nonzero(hashes.repeats(here, np.where(inside, periods, 0), block) & inside)
        here, limit, period, start = here[rows, 0], limit[rows, 0], periods[columns], first[text[i : i + step][rows]]
        length = block + (least_length(period) - period - block + 1) // 2
        right = here + period + length <= limit
        right &= hashes.repeats(here, np.where(right, period, 0), np.where(right, length, 0))
        back = here + block - length
        left = back >= start
        left &= hashes.repeats(np.where(left, back, 0), np.where(left, period, 0), np.where(left, length, 0))
        keep = right | left
        here, period = here[keep], period[keep]
        smallest = np.ones(len(period), bool)
        for places, shorter in _prime_factors(period):
            smallest[places] &= ~hashes.repeats(here[places], shorter, period[places] - shorter)
        found_at.append(here[smallest])
        found_periods.append(period[smallest])
    return np.concatenate(found_at or [at]), np.concatenate(found_periods or [at])


def mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with whether it has a block that may belong to a run."""
    for batch in batches:
        marks = np.zeros(len(batch), bool)
        for offset, data, offsets in text_blocks(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            hashes, block, low = WordHashes(span_hashes(data, starts, ends)), FIRST_BLOCK, 1
            while max(low * MIN_PERIODS, MIN_WORDS) <= np.diff(first).max(initial=0):
                at, _ = repeated_blocks(hashes, first, block, low)
                marks[offset + np.searchsorted(first, at, "right") - 1] = True
                low, block = 2 * block, 2 * block
        yield pa.record_batch([*batch.columns, pa.array(marks)], [*batch.schema.names, "repeats"])


def cut_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tiles of each text in which blocks are repeated, with word numbers in place of words."""
    fields = [part.split() for part in TILE_SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32())}
    for batch in batches:
        ids, keys = batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()
        for offset, data, offsets in text_blocks(batch["text"]):
            starts, ends, first = word_spans(data, offsets)
            if np.diff(first).max(initial=0) < MIN_WORDS:
                continue
            codes = span_hashes(data, starts, ends)
            hashes, block, low = WordHashes(codes), FIRST_BLOCK, 1
            while low * MIN_PERIODS <= np.diff(first).max():
                at, periods = repeated_blocks(hashes, first, block, low)
                rows = []
                text = np.searchsorted(first, at, "right") - 1
                core = max(TILE, 4 * block)
                tile = (at - first[text]) // core
                order = np.lexsort((tile, text))
                at, periods, text, tile = at[order], periods[order], text[order], tile[order]
                edges = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(tile) != 0))) if len(at) else at
                for one, two in zip(edges.tolist(), [*edges[1:].tolist(), len(at)]):
                    begin, stop = first[text[one]], first[text[one] + 1]
                    low_end = max(begin, begin + tile[one] * core - block)
                    high_end = min(stop, begin + (tile[one] + 1) * core + 3 * block)
                    words = np.unique(codes[low_end:high_end], return_inverse=True)[1]
                    row = int(text[one]) + offset
                    rows.append((ids[row], keys[row], block, int(low_end - begin), words.astype(np.int32),
                                 (at[one:two] - low_end).astype(np.int32), periods[one:two].astype(np.int32)))
                for i in range(0, len(rows), 256):
                    columns = zip(*rows[i : i + 256])
                    yield pa.record_batch([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)],
                                          [name for name, _ in fields])
                low, block = 2 * block, 2 * block


def solve_tile(words: np.ndarray, boundaries: np.ndarray, periods: np.ndarray, block: int) -> Iterator[tuple[int, int, int]]:
    """Fragments (period, start, stop): each word from start to stop equals the one a period later.

    The Z value of a boundary is its distance from the next word that differs; the previous one gives the start.
    """
    for period in np.unique(periods).tolist():
        breaks = np.flatnonzero(words[period:] != words[:-period])
        breaks = np.concatenate([[-1], breaks, [len(words) - period]])
        at = boundaries[periods == period]
        after = np.searchsorted(breaks, at)
        for i in np.unique(after[breaks[after] - at >= block]).tolist():
            yield period, int(breaks[i - 1]) + 1, int(breaks[i])


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in range(len(batch)):
            words, boundaries, periods = (batch[name][row].values.to_numpy() for name in ("words", "boundaries", "periods"))
            own = batch["doc_id"][row].as_py(), batch["text_key"][row].as_py()
            begin = batch["start"][row].as_py()
            rows += [(*own, period, begin + start, begin + stop)
                     for period, start, stop in solve_tile(words, boundaries, periods, batch["block"][row].as_py())]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.record_batch([pa.array(column, pa.int64()) for column in columns], [*KEY, "period", "start", "stop"])


def find_runs(rows: DataFrame) -> DataFrame:
    """All runs of every text (doc_id, text_key, text): (doc_id, text_key, start, length, period), counted in words."""
    tiles = rows.mapInArrow(cut_tiles, TILE_SCHEMA).repartition(*KEY, "block", "start")
    fragments = tiles.mapInArrow(solve_tiles, "doc_id long, text_key long, period long, start long, stop long").distinct()
    order = Window.partitionBy(*KEY, "period").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    stitched = fragments.withColumn("opens", F.when(F.col("start") <= before, 0).otherwise(1)).withColumn("run", F.sum("opens").over(order))
    return (stitched.groupBy(*KEY, "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .withColumn("length", F.col("stop") - F.col("start") + F.col("period"))
            .where(f"length >= greatest({MIN_WORDS}, {MIN_PERIODS} * period)").select(*KEY, "start", "length", "period"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
            words = text.as_buffer().to_pybytes().split()
            if runs:
                change = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            texts.append(b" ".join(words).decode())
        yield pa.record_batch([batch["doc_id"], batch["runs"], pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document with its runs and its text without their repetitions.

    Returns (doc_id, runs, collapsed), one row per input row. ``runs`` lists start, length and period in words, by start and then
    period. ``collapsed`` has the words that no run contains after its first period, joined by one space. NULL, empty
    and blank texts have no runs and collapse to an empty text. Repeated rows are reported each. An empty table gives an
    empty result. Words are runs without white space and compare as written.

    Rows that repeat a doc_id are told apart by a hash of their text. Only texts that repeat a block are shuffled.
    """
    keyed = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    marked = saved(spark, keyed.mapInArrow(mark_repeats, "doc_id long, text string, text_key long, repeats boolean"), "marked")
    rows = marked.where("repeats").drop("repeats")
    runs = (find_runs(rows).groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("of_text"))
            .agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("found")))
    found = rows.join(runs.hint("merge"), rows.doc_id.eqNullSafe(runs.of) & (rows.text_key == runs.of_text), "left").select(
        "doc_id", "text", F.expr(f"CAST(coalesce(transform(found, r -> struct(r.start, r.length, r.period)), array()) AS {RUNS})").alias("runs"))
    joined = found.unionByName(marked.where("NOT repeats").select("doc_id", "text", F.expr(f"CAST(array() AS {RUNS})").alias("runs")))
    return joined.mapInArrow(_collapse, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repeated run, and digests of all its runs and of its collapsed text."""
    found = collapse_runs(spark, docs)
    best = F.expr("array_max(transform(runs, r -> struct(r.length / r.period AS times, -r.start AS start, -r.period AS period, r.length AS length)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
