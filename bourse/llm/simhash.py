"""Near-duplicate detection with SimHash fingerprints that meet in the middle.

Two 64-bit fingerprints are linked if they differ in at most three bits. Each one is sent to all its variants within half of
that distance, and fingerprints that meet at a variant are compared. Half of three is one and a half, so the two sides of a
pair share the work: a fingerprint with an even number of ones flips up to one bit, an odd one up to two.

* A distance of one or three always joins an even and an odd fingerprint, and one of two joins two alike ones that meet after
  one flip each.
* Of three differing bits, two lie in the same half of the word, so the odd side flips only pairs of bits within a half.

Fingerprints that reached a variant in one flip differ by two bits at most from each other, and by three from those that needed
two flips. So all that meet at a variant are linked with one of the first kind, its hub, and no pairs are made among them. At
most 2,081 fingerprints can meet at a variant, however large the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.text import id_and_text, saved
from bourse.sources.tables import read_table

DISTANCE = 3
WIDTH = 3
SEED = 42
#: A fingerprint held by more than this share of the documents is joined by broadcast; there are at most 1,000 of them.
HOT_SHARE = 0.001
#: Each fingerprint has some 600 variants on average.
VALUES_PER_TASK = 5_000
_CHUNK = 1 << 16
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    Words are runs without white space, with A-Z lower-cased. Every run of ``width`` words is hashed, repeats included; a shorter
    text is one run. A bit is 1 if it is set in over half of the hashes. A text without words gives 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1)[min(width, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        hashes = b"".join([digest(joined[start:end], SEED) for start, end in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, fingerprint) of every document, as a signed number. A NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_buffer().to_pybytes(), width) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(compute, "doc_id long, fingerprint long")


def _half_flips() -> list[tuple[str, str]]:
    """SQL text of the bit masks with up to one and with up to two bits, for the lower and the upper half of the word."""
    texts = []
    for half in (range(32), range(32, 64)):
        bits = [1 << i for i in half]
        masks = [0, *bits, *(a | b for a, b in combinations(bits, 2))]
        text = [f"{mask}L" if mask < 1 << 63 else f"shiftleft(1L, 63) | {mask - (1 << 63)}L" for mask in masks]
        texts.append((f"array({', '.join(text[:33])})", f"array({', '.join(text)})"))
    return texts


def close_fingerprints(values: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints (``fingerprint``) that connect all that differ in up to three bits.

    Every link is such a pair itself, and any other such pair is connected through a common hub.

    Variants are shuffled by one half of their bits. All variants that flip bits of the other half go to the same place, so
    they are sent as one row and made there; only those that flip a bit of this half are sent one by one.
    """
    (low_one, low_two), (high_one, high_two) = _half_flips()
    sent = values.select("fingerprint", F.expr(f"inline(array(struct(true AS by_low, {low_one} AS flips), struct(false AS by_low, {high_one} AS flips)))"))
    sent = sent.select("fingerprint", "by_low", F.explode("flips").alias("flip"))
    shared = F.expr("(fingerprint ^ flip) & if(by_low, 4294967295L, -4294967296L)")
    tasks = 1 + values.count() // VALUES_PER_TASK
    made = sent.withColumn("shared", shared).repartition(tasks, "shared").select("fingerprint", "shared", F.expr(f"""explode(CASE
        WHEN flip != 0 THEN array(flip)
        WHEN bit_count(fingerprint) % 2 = 0 THEN if(by_low, {high_one}, {low_one})
        ELSE if(by_low, {high_two}, {low_two}) END)""").alias("flip"))
    near = F.when(F.expr("bit_count(flip) <= 1"), F.col("fingerprint"))
    meeting = made.withColumn("variant", F.expr("fingerprint ^ flip")).withColumn("hub", F.min(near).over(Window.partitionBy("variant", "shared")))
    return (meeting.where(f"fingerprint != hub AND bit_count(fingerprint ^ hub) <= {DISTANCE}")
            .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct())


def simhash_duplicates(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns (doc_id, fingerprint, component_id), one row per input row; ``component_id`` is the smallest doc_id of the group. Texts
    without words (NULL, empty, white space) all have fingerprint 0 and are linked like any other. Repeated rows are
    reported each. An empty table gives an empty result. Documents of one fingerprint are merged before links are
    searched, so copies cost nothing more.
    """
    marked = saved(spark, fingerprints(docs, width), "fingerprints")
    values = saved(spark, marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")), "values")
    groups = connected_components(spark, close_fingerprints(values.select("fingerprint")))
    placed = (values.join(groups, values.fingerprint == groups.node, "left")
              .select(F.col("fingerprint").alias("of"), "first", "size", F.coalesce("component", "fingerprint").alias("component")))
    least = placed.groupBy(F.col("component").alias("group")).agg(F.min("first").alias("component_id"))
    placed = saved(spark, placed.join(least, placed.component == least.group).select("of", "size", "component_id"), "placed")
    hot = placed.where(F.col("size") > HOT_SHARE * marked.count())
    common = marked.join(F.broadcast(hot), marked.fingerprint == hot.of)
    rare = marked.join(F.broadcast(hot.select("of")), marked.fingerprint == hot.of, "left_anti")
    rare = rare.join(placed, rare.fingerprint == placed.of)
    return common.unionByName(rare).select("doc_id", "fingerprint", "component_id")


def simhash_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its fingerprint in hexadecimal digits and the smallest doc_id of its group."""
    found = simhash_duplicates(spark, read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
