"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Character 2- and 3-grams of the lower-cased letters are hashed to a fixed number of features. Document frequencies cover all
training documents. The weights are learned on a bounded sample of every language with follow-the-regularised-leader,
whose L1 and L2 penalties keep most of them at zero, and a temperature fitted on left-out documents calibrates the
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text
from bourse.sources.tables import read_table

FEATURE_BITS = 14
SAMPLE = 6_000
LEAST = 50  # documents of each language, however many languages there are
NO_LANGUAGE = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else a space."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def gram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The feature of each 2- and 3-gram (two rows), where each text starts, and whether it has letters.

    Two spaces stand before and after each text, so no n-gram joins two texts.
    """
    lowered = ["  " + text.lower() for text in texts]
    points = _letters()[np.frombuffer("".join([*lowered, "  "]).encode("utf-32-le", "replace"), np.uint32)].astype(np.uint64)
    starts = np.cumsum([0, *map(len, lowered[:-1])])
    pairs = points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + points[2:] * np.uint64(0x94D049BB133111EB)
    shift = np.uint64(64 - FEATURE_BITS)
    grams = np.stack([(pairs * np.uint64(0xD6E8FEB86659FD93)) >> shift, (triples ^ (triples >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> shift])
    return grams.astype(np.int64), starts, np.add.reduceat((points[:-2] != 32).astype(np.int64), starts) > 0


def sparse_counts(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text and their relative frequencies."""
    grams, starts, _ = gram_features(texts)
    found = []
    for a, b in zip(starts, [*starts[1:], grams.shape[1]]):
        features, times = np.unique(grams[:, a:b], return_counts=True)
        found.append((features, times / times.sum()))
    return found


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages, with the inverse document frequencies multiplied in
    bias: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language and its probability; ``und`` and 0 for texts without letters."""
        grams, starts, lettered = gram_features(texts)
        totals = np.add.reduceat(self.weights[grams[0]] + self.weights[grams[1]], starts, axis=0)
        lengths = np.diff(np.append(starts, grams.shape[1])) * 2
        chances = softmax((totals / lengths[:, None] + self.bias) / self.temperature)
        best = chances.argmax(1)
        return ([self.languages[i] if known else NO_LANGUAGE for i, known in zip(best, lettered)],
                np.where(lettered, chances.max(1), 0.0))


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on documents that the weights were not learned from."""
    choices = np.geomspace(0.05, 20, 60)
    losses = [-np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, features: int, epochs: int = 2,
             rate: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights (features x classes) by per-coordinate follow-the-regularised-leader with an elastic-net penalty."""
    pull, power = np.zeros((features, classes)), np.zeros((features, classes))

    def current(at: np.ndarray) -> np.ndarray:
        z = pull[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(power[at])) / rate + l2))

    for _ in range(epochs):
        for (at, values), label in zip(rows, labels):
            weights = current(at)
            error = softmax(values @ weights)
            error[label] -= 1
            slope = values[:, None] * error
            grown = power[at] + slope * slope
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(power[at])) / rate * weights
            power[at] = grown
    return current(np.arange(features))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents each feature occurs. Every task adds up its own documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 128):
                texts = batch.slice(at, 128)["text"].to_pylist()
                grams, starts, _ = gram_features(texts)
                present = np.zeros((len(texts), 1 << FEATURE_BITS), bool)
                present[np.repeat(np.arange(len(texts)), np.diff(np.append(starts, grams.shape[1]))), grams] = True
                seen += present.sum(0)
        yield pa.record_batch([pa.array(np.flatnonzero(seen), pa.int64()), pa.array(seen[seen > 0], pa.int64())], ["feature", "documents"])

    result = np.zeros(1 << FEATURE_BITS)
    rows = id_and_text(docs).select("text").mapInArrow(count, "feature long, documents long")
    for feature, documents in rows.groupBy("feature").agg(F.sum("documents")).collect():
        result[feature] = documents
    return result


def quota(counts: list[int], sample: int) -> int:
    """How many documents of each language make up the sample, if languages with fewer give all they have."""
    left = sample
    for i, count in enumerate(sorted(counts)):
        if count * (len(counts) - i) > left:
            return max(LEAST, left // (len(counts) - i))
        left -= count
    return max(counts)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from (doc_id, text, lang); rows without a language are left out. None if there are no rows to learn from.

    The weights are learned from about ``sample`` documents at most, or ``LEAST`` of each language if that is more: those of
    each language with the smallest hash of their doc_id. So no language is too rare to be learned.
    """
    docs = docs.where("lang IS NOT NULL").select("doc_id", "text", "lang", F.xxhash64("doc_id", F.lit(5)).alias("draw"))
    counts = docs.groupBy("lang").agg(F.count("*").alias("documents"), F.min("draw").alias("first")).collect()
    if not counts:
        return None
    each = quota([row["documents"] for row in counts], sample)
    lasts = [(row["lang"], max(row["first"], min((each << 64) // row["documents"], (1 << 64) - 1) - (1 << 63))) for row in counts]
    drawn = docs.join(F.broadcast(docs.sparkSession.createDataFrame(lasts, "lang string, last long")), "lang").where("draw <= last")
    seen = document_frequencies(docs)
    total = max(seen.max(), 1.0)
    inverse = np.log((1 + total) / (1 + seen)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                found = sparse_counts(part["text"].to_pylist())
                yield pa.record_batch([part["draw"], part["lang"], pa.array([x.astype(np.int32).tobytes() for x, _ in found], pa.binary()),
                                       pa.array([y.astype(np.float32).tobytes() for _, y in found], pa.binary())], ["draw", "lang", "at", "share"])

    drawn = (drawn.select(F.xxhash64("draw").alias("draw"), "lang", F.coalesce("text", F.lit("")).alias("text"))
             .mapInArrow(features, "draw long, lang string, at binary, share binary").collect())
    drawn.sort(key=lambda row: (row["draw"], row["lang"], row["at"]))
    languages = sorted({row["lang"] for row in drawn})
    places = {lang: i for i, lang in enumerate(languages)}
    labels = np.array([places[row["lang"]] for row in drawn])
    rows, held, met = [], np.zeros(len(drawn), bool), np.zeros(len(languages), int)
    for i, row in enumerate(drawn):
        met[labels[i]] += 1
        held[i] = met[labels[i]] % 5 == 0  # a fifth of each language, and none of one with under five documents
        at = np.frombuffer(row["at"], np.int32)
        rows.append((at, np.frombuffer(row["share"], np.float32) * inverse[at] * 10))
    learned, left = np.flatnonzero(~held), np.flatnonzero(held if held.any() else ~held)
    weights = fit_ftrl([rows[i] for i in learned], labels[learned], len(languages), 1 << FEATURE_BITS)
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in left])
    temperature = fit_temperature(logits, labels[left])
    return LanguageModel(languages, (weights * inverse[:, None] * 10).astype(np.float32), np.zeros(len(languages)), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every whole text: (doc_id, lang_pred, score), one row per input row.

    NULL texts and texts without letters get ``und`` and score 0, as all do without a model.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                found, score = model.predict(part["text"].to_pylist()) if model else ([NO_LANGUAGE] * len(part), np.zeros(len(part)))
                yield pa.record_batch([part["doc_id"], pa.array(found, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fold(folds: int) -> Column:
    """A fixed fold of each document, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of all stored documents; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    held = F.coalesce(fold(4) == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def drop_unidentified(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """Leave out documents without letters and those whose likeliest language has a probability under ``least``.

    If no row has a language to learn from, all documents with letters stay.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).where((F.col("lang_pred") != NO_LANGUAGE) & (F.col("score") >= least))
    found = found.select(F.col("doc_id").alias("identified"))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["identified"]), "left_semi")
