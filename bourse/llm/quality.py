"""Text quality scores: random-indexing word vectors, pooled per document, under a small neural network.

Every word has a fixed sparse random index vector. Its word vector is the sum of the index vectors of its neighbours over the
whole corpus, so words used alike have similar vectors, and no pass trains them. Its own index vector is added, so that they still
differ. The most frequent words of the corpus have vectors of their own. Rarer and unseen ones share that of their form: the
last two bytes, the letter case and the length class.
A document is the mean of its word vectors and of the products of neighbouring ones, which show repetition. A
two-layer network turns that into a score, and a temperature fitted on left-out documents calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.language_id import fold
from bourse.llm.text import id_and_text, span_hashes, text_blocks, word_spans
from bourse.sources.tables import read_table

FORM_BITS, WIDTH, NONZERO = 12, 32, 4
#: How many words have a vector of their own.
COMMON = 8192
ENTRIES = (1 << FORM_BITS) + COMMON
SAMPLE = 20_000
POSITIVE = 0.3
_random = np.random.default_rng(77)
INDEX_PLACES = np.argsort(_random.random((ENTRIES, WIDTH)), axis=1)[:, :NONZERO]
INDEX_SIGNS = _random.choice([-1.0, 1.0], (ENTRIES, NONZERO))


def common_words(docs: DataFrame, size: int = COMMON) -> np.ndarray:
    """The sorted hashes of the ``size`` most frequent words of all texts. Ties go to the smaller hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"], 1 << 24):
                starts, ends, _ = word_spans(data, offsets)
                words, times = np.unique(span_hashes(data, starts, ends), return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(times, pa.int64())], ["word", "times"])

    counts = id_and_text(docs).select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "word").limit(size).collect()
    return np.sort(np.array([row["word"] for row in top], np.int64).view(np.uint64))


def word_entries(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vector number of each word, its own or that of its form, and, for each text, the number of its first word."""
    starts, ends, first = word_spans(data, offsets)
    last, length = data[ends - 1].astype(np.uint64), ends - starts
    before = np.where(length > 1, data[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    second = data[np.minimum(starts + 1, ends - 1)]
    case = np.uint64(2) * ((data[starts] >= 65) & (data[starts] <= 90)) + ((second >= 65) & (second <= 90))
    sizes = np.minimum(np.log2(length).astype(np.uint64), np.uint64(5))
    forms = ((last * np.uint64(256) + before) * np.uint64(4) + case) * np.uint64(8) + sizes
    entries = (forms * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FORM_BITS)).astype(np.int64)
    if len(common):
        words = span_hashes(data, starts, ends)
        place = np.minimum(np.searchsorted(common, words), len(common) - 1)
        entries = np.where(common[place] == words, (1 << FORM_BITS) + place, entries)
    return entries, first


def word_vectors(docs: DataFrame, common: np.ndarray) -> np.ndarray:
    """A vector for each common word and each form, from the neighbours of all words of all documents."""
    cells = ENTRIES * WIDTH

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(cells)
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"]):
                entries, first = word_entries(data, offsets, common)
                joined = np.ones(len(entries), bool)
                joined[first[first < len(entries)]] = False
                right = np.flatnonzero(joined)
                for word, neighbour in ((entries[right], entries[right - 1]), (entries[right - 1], entries[right])):
                    for i in range(NONZERO):
                        sums += np.bincount(word * WIDTH + INDEX_PLACES[neighbour, i], INDEX_SIGNS[neighbour, i], cells)
        used = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(sums[used].astype(np.int64), pa.int64())], ["cell", "total"])

    totals = (id_and_text(docs).select("text").mapInArrow(gather, "cell long, total long")
              .groupBy("cell").agg(F.sum("total").alias("total")).toArrow())  # at most one row per cell
    vectors, own = np.zeros(cells), np.zeros((ENTRIES, WIDTH))
    vectors[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    vectors = vectors.reshape(-1, WIDTH)
    np.put_along_axis(own, INDEX_PLACES, INDEX_SIGNS / NONZERO**0.5, axis=1)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1) + own).astype(np.float32)


def pooled(data: np.ndarray, offsets: np.ndarray, common: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The features of each text: mean word vector and mean product of neighbours; zeros for texts without words."""
    entries, first = word_entries(data, offsets, common)
    found = np.zeros((len(offsets) - 1, 2 * WIDTH), np.float32)
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    if len(full):
        words = vectors[entries]
        alike = np.zeros_like(words)
        alike[1:] = words[1:] * words[:-1]
        alike[first[full]] = 0
        found[full] = np.hstack([np.add.reduceat(words, first[full]), np.add.reduceat(alike, first[full])]) / counts[full, None]
    return found


@dataclass
class QualityModel:
    common: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, shift, outer, bias = self.layers
        return np.maximum((features - self.centre) / self.scale @ inner + shift, 0) @ outer + bias

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, rate: float = 3e-3) -> tuple:
    """A two-layer network (rectified hidden units, one logit) fitted with Adam on the log loss."""
    random = np.random.default_rng(1)
    weights = [random.normal(0, features.shape[1] ** -0.5, (features.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 256):
            x, y = features[order[at : at + 256]], labels[order[at : at + 256]]
            active = np.maximum(x @ weights[0] + weights[1], 0)
            error = (1 / (1 + np.exp(-np.clip(active @ weights[2] + weights[3], -30, 30))) - y) / len(y)
            back = error[:, None] * weights[2] * (active > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(0), active.T @ error, error.sum(keepdims=True))):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                weights[i] = weights[i] - rate * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Learn from ``labels`` (doc_id, quality 0 or 1); word vectors come from the texts of all ``docs``.

    The network is fitted on at most ``sample`` labelled documents, those with the smallest hash of their doc_id.
    Rows with a NULL label are left out; of a doc_id labelled twice the larger label counts. None if nothing is labelled.
    """
    common = common_words(docs)
    vectors = word_vectors(docs, common)
    drawn = (labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(sample).withColumnRenamed("doc_id", "labelled"))
    texts = id_and_text(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                part = batch.slice(first, len(offsets) - 1)
                yield pa.record_batch([part["doc_id"], part["quality"], pa.array([x.tobytes() for x in pooled(data, offsets, common, vectors)], pa.binary())],
                                      ["doc_id", "quality", "features"])

    # the sample is bounded, so it can go to every task
    rows = (texts.join(F.broadcast(drawn), texts.doc_id == drawn.labelled).select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(pool, "doc_id long, quality int, features binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda row: (row["doc_id"] * 2654435761 % 2**32, row["features"]))
    features = np.array([np.frombuffer(row["features"], np.float32) for row in rows], float)
    truth = np.array([row["quality"] for row in rows], float)
    kept = max(1, len(rows) * 4 // 5)
    centre, scale = features.mean(0), features.std(0) + 1e-6
    model = QualityModel(common, vectors, centre, scale, fit_network((features[:kept] - centre) / scale, truth[:kept]))
    logits, truth = (model.logits(features[kept:]), truth[kept:]) if rows[kept:] else (model.logits(features), truth)
    choices = np.geomspace(0.2, 10, 50)
    losses = [np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() for t in choices]
    model.temperature = float(choices[int(np.argmin(losses))])
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The calibrated probability that a text is good: (doc_id, score), one row per input row.

    NULL and empty texts are scored like a text whose word vectors cancel out. Without a model every score is 0.5.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                found = model.score(pooled(data, offsets, model.common, model.vectors)) if model else np.full(len(offsets) - 1, 0.5)
                yield pa.record_batch([batch.slice(first, len(found))["doc_id"], pa.array(found, pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of all stored documents; the labels of a fifth of them are held out from learning."""
    docs = read_table(spark, root, "documents")
    held = F.coalesce(fold(5) == 0, F.lit(False))
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels").where(~held)))
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))
