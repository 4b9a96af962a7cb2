"""Shift-resistant document fingerprints by content-defined chunking.

A gear hash over the last 16 bytes decides where chunks end, so an insertion only changes the chunks around it.
Chunk sizes are normalised: up to the normal size only a rare hash value ends a chunk, beyond it a common one. A
fingerprint is the set of a text's chunk digests, each weighted by the chunk's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text, span_hashes
from bourse.sources.tables import read_table

SHORTEST, NORMAL, LONGEST = 16, 48, 192
RARE, COMMON = np.uint32(0xFF << 8), np.uint32(0x0F << 8)
_GEAR = np.random.default_rng(48).integers(0, 2**32, 256, dtype=np.uint32)
_LENGTH = np.uint64(0xFF)


def _next_end(hits: np.ndarray) -> memoryview:
    """For each byte, the end (exclusive) of the first hit at or after it; past the end where there is none."""
    size = len(hits)
    ends = np.where(hits, np.arange(1, size + 1, dtype=np.int64), size + LONGEST)
    return memoryview(np.minimum.accumulate(ends[::-1])[::-1].copy())


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct chunks of each text: 56 bits of digest and 8 bits of length each."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    gear, width = _GEAR[data], 1
    while width < SHORTEST:
        gear[width:] += gear[:-width] << np.uint32(width)
        width *= 2
    rare, common = _next_end(gear & RARE == 0), _next_end(gear & COMMON == 0)
    starts: list[int] = []
    counts, at = [0], 0
    for text in texts:
        end = at + len(text)
        while at < end:
            starts.append(at)
            if end - at <= SHORTEST:
                at = end
                continue
            cut = rare[at + SHORTEST]
            if cut > at + NORMAL:
                cut = common[at + NORMAL] if at + NORMAL < end else end
            at = min(cut, at + LONGEST, end)
        counts.append(len(starts))
    first = np.array(starts, np.int64)
    last = np.append(first[1:], len(data))
    chunks = span_hashes(data, first, last) & ~_LENGTH | (last - first).astype(np.uint64)
    return [np.unique(chunks[a:b]) for a, b in zip(counts, counts[1:])]


def containment(own: np.ndarray, other: np.ndarray) -> float:
    """The share of one fingerprint, by chunk length, that the other contains; 1 if both are empty."""
    if not len(own):
        return float(not len(other))
    found = other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own if len(other) else np.zeros(len(own), bool)
    lengths = (own & _LENGTH).astype(np.int64)
    return float(lengths[found].sum() / lengths.sum())


def as_text(chunks: np.ndarray) -> str:
    return chunks.astype(">u8").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """The fingerprint of every whole text: (doc_id, fingerprint), one row per input row.

    Equal texts have equal fingerprints; that of an empty or NULL text is empty.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                found = fingerprints(part["text"].cast(pa.binary()).to_pylist())
                yield pa.record_batch([part["doc_id"], pa.array(map(as_text, found), pa.string())], ["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(fingerprint, "doc_id long, fingerprint string")


def with_next_documents(docs: DataFrame, ranges: int) -> DataFrame:
    """Lay the documents out so that each is followed by the next one, by descending doc_id, in its partition.

    The ids are cut into ranges of about equal size. The first document of each range is also copied to the end
    of the range before it (``extra``), and the very first to the end of the last, so no partition needs another.
    Only one id for each range passes through the driver.
    """
    rows = id_and_text(docs).withColumn("place", F.coalesce("doc_id", F.lit(-(2**63))).cast("double"))
    cuts = rows.agg(F.percentile_approx("place", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="range").transform(rows).drop("place")
    tops = rows.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy("range").collect()
    heads = [(low["top"], high["range"]) for low, high in zip([tops[-1], *tops[:-1]], tops)] if tops else []
    edges = docs.sparkSession.createDataFrame(heads, "top long, range double")
    extra = rows.drop("range").join(F.broadcast(edges), rows.doc_id.eqNullSafe(edges.top)).drop("top")
    everything = rows.withColumn("extra", F.lit(False)).unionByName(extra.withColumn("extra", F.lit(True)))
    return (everything.repartition(max(1, ranges // 3), "range")
            .sortWithinPartitions("range", "extra", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")))


def edit_resistance(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """How well fingerprints recognise a half-replaced text and tell the next document apart.

    The edited text is the document with its last floor(n_chars / 2) characters replaced by as many first ones (or
    all) of the next document in descending doc_id order; after the last document comes the first. Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one row per input row. Rows with the same
    doc_id are ordered by a hash of their text. A document without another one is its own next.
    """
    import hashlib

    ranges = ranges or 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """Results for all rows but the last and the extra ones."""
        prints = fingerprints([text.encode() for _, text, _, _ in rows])
        own = [i for i in range(len(rows) - 1) if not rows[i][3]]
        edited = []
        for i in own:
            text, following = rows[i][1], rows[i + 1][1]
            half = len(text) // 2
            edited.append((text[: len(text) - half] + following[:half]).encode())
        changed = fingerprints(edited) if edited else []
        return pa.record_batch([
            pa.array([rows[i][0] for i in own], pa.int64()), pa.array([len(rows[i][1]) for i in own], pa.int64()),
            pa.array([hashlib.sha256(text).hexdigest() for text in edited], pa.string()),
            pa.array([as_text(prints[i]) for i in own], pa.string()), pa.array(map(as_text, changed), pa.string()),
            pa.array([containment(prints[i], other) for i, other in zip(own, changed)], pa.float64()),
            pa.array([containment(prints[i], prints[i + 1]) for i in own], pa.float64())], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                waiting += zip(*(part[name].to_pylist() for name in ("doc_id", "text", "range", "extra")))
                yield compared(waiting)
                waiting = waiting[-1:]

    return with_next_documents(docs, ranges).select("doc_id", "text", "range", "extra").mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all stored documents, with their likeness to an edited copy and to the next document."""
    return edit_resistance(read_table(spark, root, "documents"))
