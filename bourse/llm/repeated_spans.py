"""Removal of long byte strings that an earlier document already contains, with suffix arrays.

Comparing all suffixes of a corpus in one array doesn't distribute, so the 50-byte strings are first dealt out by content.
Each has an anchor: its 16-byte window with the smallest hash. Neighbouring strings mostly share their anchor and travel
together as one passage, and equal strings have equal anchors, so they always meet.

1. Passages are grouped by anchor, by hashes only. A passage that occurs in an earlier document as it is, is covered.
2. Where an anchor has different passages, they may still overlap in 50 bytes. Their bytes are fetched, those that
   don't agree beyond the anchor on either side are set aside, and a suffix array of the rest is built for a few groups at a time.
3. On its Burrows-Wheeler transform, the intervals of all strings of length 1, 2, 3 ... are extended backwards by one
   byte at a time. That finds the common prefixes of neighbouring suffixes by increasing length, and stops at 50.
4. An anchor with very many passages, such as a phrase in a third of all texts, would fill one task. Those passages are cut into
   their 50-byte strings, which are dealt out anew by their own hashes. Each task sends a string only once.
5. The covered runs of each document are joined and cut out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text, mix, saved, span_hashes, text_blocks
from bourse.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR + 1
SIDE = (LENGTH - ANCHOR) // 2
BLOCK = 1 << 20
#: An anchor with more passages than this is spread over all tasks, string by string.
CROWD = 1 << 13
#: A passage: its anchor (low half of the hash), the digest of its bytes, its document and place there, how many 50-byte strings
#: it holds, and where in it the anchor is.
PASSAGE = np.dtype([("anchor", "<u4"), ("digest", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("strings", "u1"), ("at", "u1")])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(passages: np.ndarray) -> bytes:
    """Compressed columns; documents and places as differences, which are small."""
    parts = [passages[name] for name in ("digest", "anchor", "strings", "at")]
    parts += [np.diff(passages[name], prepend=passages[name].dtype.type(0)) for name in ("doc", "start")]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(part.tobytes() for part in parts))


def unpack(blob: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(blob)
    passages, at = np.empty(len(data) // PASSAGE.itemsize, PASSAGE), 0
    for name in ("digest", "anchor", "strings", "at", "doc", "start"):
        kind = PASSAGE[name]
        part = np.frombuffer(data, kind, len(passages), at)
        passages[name] = np.cumsum(part, dtype=kind) if name in ("doc", "start") else part
        at += part.nbytes
    return passages


def find_passages(data: np.ndarray, offsets: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All passages of some texts, and the upper half of each one's anchor hash."""
    size = len(data)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size) >= LENGTH
    begins = np.flatnonzero(room)
    if not len(begins):
        return np.empty(0, PASSAGE), np.empty(0, np.uint64)
    hashes, width = mix(data.astype(np.uint64) + np.uint64(1)), 1
    while width < ANCHOR:
        hashes[:-width] = (hashes[:-width] * _MULTIPLIER) ^ (hashes[width:] + (hashes[:-width] >> np.uint64(31)))
        width *= 2
    hashes = mix(hashes)
    least, width = hashes.copy(), 1
    while 2 * width <= REACH:
        np.minimum(least[:-width], least[width:], out=least[:-width])
        width *= 2
    if REACH > width:
        rest = REACH - width
        least[:-rest] = np.minimum(least[:-rest], least[rest:])
    chosen, first = least[begins], np.ones(len(begins), bool)
    # a new passage starts where the smallest hash changes or its first occurrence drops out
    first[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(begins) > 1) | (hashes[begins[:-1]] == chosen[:-1])
    heads = np.flatnonzero(first)
    starts, anchors = begins[heads], chosen[heads]
    strings = np.diff(np.append(heads, len(begins)))
    at = np.zeros(len(starts), np.uint8)
    for i in range(REACH - 1, -1, -1):
        at[hashes[starts + i] == anchors] = i
    passages = np.empty(len(starts), PASSAGE)
    text = np.searchsorted(offsets, starts, "right") - 1
    passages["anchor"] = (anchors & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    passages["digest"] = span_hashes(data, starts, starts + strings + LENGTH - 1)
    passages["doc"], passages["start"] = docs[text], starts - offsets[text]
    passages["strings"], passages["at"] = strings, at
    return passages, anchors >> np.uint64(32)


def groups_of(keys: list[np.ndarray]) -> np.ndarray:
    """Where a new combination of sorted keys starts."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return new


def split_repeats(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort passages by anchor and digest; separate those whose bytes an earlier document has."""
    passages = passages[np.lexsort((passages["start"], passages["doc"], passages["digest"], passages["anchor"]))]
    if not len(passages):
        return passages, passages
    new = groups_of([passages["anchor"], passages["digest"]])
    repeated = passages["doc"] > passages["doc"][np.flatnonzero(new)][np.cumsum(new) - 1]
    return passages[~repeated], passages[repeated]


def spans(passages: np.ndarray) -> np.ndarray:
    """(start, end) of whole passages."""
    return np.stack([passages["start"], passages["start"] + passages["strings"].astype(np.int32) + LENGTH - 1], axis=1)


def by_document(docs: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The values of each document as one binary value."""
    order = np.argsort(docs, kind="stable")
    docs, values = docs[order], np.ascontiguousarray(values[order])
    cuts = np.flatnonzero(np.append(groups_of([docs]), True)) if len(docs) else np.zeros(1, int)
    return docs[cuts[:-1]], [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


def common_prefix_groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``symbols`` and where, along it, suffixes start that differ from the one before in 50 symbols.

    Suffixes are sorted by prefix doubling from 7 symbols to 56. Then strings are extended backwards, all of one length at a
    time: suffixes agree in n + 1 symbols if they agree in the first and their successors agree in n.
    """
    size = len(symbols)
    padded = np.append(symbols, np.zeros(64, symbols.dtype)).astype(np.uint64)
    keys = np.zeros(size, np.uint64)
    for i in range(7):
        keys = keys << np.uint64(9) | padded[i : i + size]
    width = 7
    while True:
        order = np.argsort(keys, kind="stable")
        new = groups_of([keys[order]])
        if width >= LENGTH or new.all():
            break
        ranks = np.zeros(size + width, np.uint64)
        ranks[order] = np.cumsum(new).astype(np.uint64)
        keys = ranks[:size] << np.uint64(32) | ranks[width:]
        width *= 2
    place = np.empty(size + 1, np.int64)
    place[order] = np.arange(size)
    place[size] = size
    following = place[order + 1]  # where the suffix without its first symbol is
    differs = groups_of([symbols[order]])
    undecided = np.flatnonzero(~differs)
    for _ in range(LENGTH - 1):
        group = np.append(np.cumsum(differs), -1)
        split = group[following[undecided]] != group[following[undecided - 1]]
        if not len(undecided):
            break
        differs[undecided[split]] = True
        undecided = undecided[~split]
    return order, differs


def overlaps(passages: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Documents and spans of the 50-byte strings that a passage with the same anchor has in an earlier document."""
    none = np.empty(0, np.int64), np.empty((0, 2), np.int32)
    if len(passages) < 2:
        return none
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data, first = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths
    middle = first + passages["at"]
    # two passages can only share 50 bytes if they agree in the anchor and 17 bytes before or after it
    alive = np.zeros(len(passages), bool)
    for fits, low, high in ((passages["at"] >= SIDE, middle - SIDE, middle + ANCHOR),
                            (passages["at"] + ANCHOR + SIDE <= lengths, middle, middle + ANCHOR + SIDE)):
        chosen = np.flatnonzero(fits)
        if len(chosen):
            _, which, times = np.unique(span_hashes(data, low[chosen], high[chosen]), return_inverse=True, return_counts=True)
            alive[chosen[times[which] > 1]] = True
    kept = np.flatnonzero(alive)
    if len(kept) < 2:
        return none
    # the same bytes at several places of a document are compared once
    _, sample, same = np.unique(passages["digest"][kept], return_index=True, return_inverse=True)
    own = kept[sample]
    symbols = np.frombuffer(b"\0".join(texts[i] for i in own) + b"\0", np.uint8).astype(np.uint16) + 1
    begins = np.cumsum(lengths[own] + 1) - lengths[own] - 1
    symbols[begins + lengths[own]] = 0
    order, differs = common_prefix_groups(symbols)
    strings = passages["strings"][own].astype(np.int64)
    number = np.repeat(np.arange(len(own)), strings)
    inner = np.arange(len(number)) - np.repeat(np.cumsum(strings) - strings, strings)
    docs = np.full(len(symbols), np.iinfo(np.int64).max)
    docs[begins[number] + inner] = passages["doc"][own][number]
    earliest = np.empty(len(symbols), np.int64)
    earliest[order] = np.minimum.reduceat(docs[order], np.flatnonzero(differs))[np.cumsum(differs) - 1]
    hit = np.flatnonzero(earliest[begins[number] + inner] < passages["doc"][own][number])
    if not len(hit):
        return none
    run = np.flatnonzero(groups_of([number[hit], inner[hit] - np.arange(len(hit))]))
    owner, low, high = number[hit][run], inner[hit][run], inner[hit][np.append(run[1:], len(hit)) - 1]
    # back to all places of the same bytes
    ordered = np.argsort(same, kind="stable")
    places = np.bincount(same, minlength=len(own))
    begin = np.cumsum(places) - places
    times = places[owner]
    which = np.repeat(np.arange(len(owner)), times)
    target = kept[ordered[np.repeat(begin[owner], times) + np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times)]]
    start = passages["start"][target]
    return passages["doc"][target], np.stack([start + low[which], start + high[which] + LENGTH], axis=1).astype(np.int32)


DEALT = "part int, passages binary, bytes binary, doc_id long, covered binary"
FOUND = "doc_id long, covered binary, asked binary, crowded binary"


def dealt_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Rows of ``DEALT``."""
    kinds = pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                                      ["part", "passages", "bytes", "doc_id", "covered"])


def deal(passages: np.ndarray, part: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Passages packed by range, without those that an earlier document of this batch has; these are given as covered spans."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    done, rows = [passages[:0]], []
    for i in np.flatnonzero(np.diff(cuts)):
        kept, repeated = split_repeats(passages[order[cuts[i] : cuts[i + 1]]])
        done.append(repeated)
        rows.append((int(i), pack(kept[np.lexsort((kept["start"], kept["doc"]))]), None, None, None))
    repeated = np.concatenate(done)
    rows += [(int(doc) % ranges, None, None, int(doc), own) for doc, own in zip(*by_document(repeated["doc"], spans(repeated)))]
    return dealt_rows(rows)


def spans_found(docs, **columns) -> pa.RecordBatch:
    """Rows of ``FOUND``; columns that aren't given are NULL."""
    return pa.record_batch([pa.array(docs, pa.int64()), *(pa.array(columns.get(name, [None] * len(docs)), pa.binary())
                                                          for name in ("covered", "asked", "crowded"))], ["doc_id", "covered", "asked", "crowded"])


def repeats(blobs: list[bytes]) -> tuple[np.ndarray, pa.RecordBatch]:
    """The passages of one range that no earlier document has as they are, and the spans of the others."""
    kept, repeated = split_repeats(np.concatenate([unpack(blob) for blob in blobs]))
    docs, own = by_document(repeated["doc"], spans(repeated))
    return kept, spans_found(docs, covered=own)


def by_range(dealt: DataFrame, parts: int, finish: Callable[[list[tuple]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Bring each range together and ``finish`` its rows (passages, bytes). Spans that are known already pass through."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, blobs = None, []
        for batch in batches:
            ready = batch.filter(batch["doc_id"].is_valid())
            if len(ready):
                yield spans_found(ready["doc_id"], covered=ready["covered"])
            for part, *blob in zip(*(batch[name].to_pylist() for name in ("part", "passages", "bytes"))):
                if blob[0] is None:
                    continue
                if part != current and blobs:
                    yield from finish(blobs)
                    blobs = []
                current = part
                blobs.append(blob)
        if blobs:
            yield from finish(blobs)

    return dealt.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(gather, FOUND)


def covered_passages(texts: DataFrame, parts: int, ranges: int) -> DataFrame:
    """Spans that an earlier document has, and passages that must be compared with others of their anchor.

    Those are in ``crowded`` if their anchor has more than ``CROWD`` of them, else in ``asked``.
    """
    crowd = CROWD

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found, uppers = batch["doc_id"].to_numpy(), [np.empty(0, PASSAGE)], [np.empty(0, np.int64)]
            for first, data, offsets in text_blocks(batch["text"]):
                passages, upper = find_passages(data, offsets, docs[first : first + len(offsets) - 1])
                found.append(passages)
                uppers.append((upper % np.uint64(ranges)).astype(np.int64))
            yield deal(np.concatenate(found), np.concatenate(uppers), ranges)

    def finish(blobs: list[tuple]) -> Iterator[pa.RecordBatch]:
        kept, covered = repeats([blob for blob, _ in blobs])
        yield covered
        group = np.cumsum(groups_of([kept["anchor"]])) - 1
        variants = np.bincount(group, groups_of([kept["anchor"], kept["digest"]]))[group]
        many = np.bincount(group)[group] > crowd
        for name, chosen in (("asked", ~many), ("crowded", many)):
            some = kept[chosen & (variants > 1)]
            docs, own = by_document(some["doc"], some)
            yield spans_found(docs, **{name: own})

    return by_range(texts.mapInArrow(cut, DEALT), parts, finish)


def single_strings(data: np.ndarray, offsets: np.ndarray, asked: list[bytes]) -> np.ndarray:
    """The 50-byte strings of the passages asked of each text, each as a passage of its own."""
    own = [np.frombuffer(blob, PASSAGE) for blob in asked]
    passages = np.concatenate(own)
    strings = passages["strings"].astype(np.int64)
    which = np.repeat(np.arange(len(passages)), strings)
    found = passages[which]
    found["start"] += (np.arange(len(which)) - np.repeat(np.cumsum(strings) - strings, strings)).astype(np.int32)
    low = np.repeat(offsets[:-1], [len(x) for x in own])[which] + found["start"]
    found["digest"], found["strings"], found["at"] = span_hashes(data, low, low + LENGTH), 1, 0
    return found


def overlapping_passages(texts: DataFrame, found: DataFrame, parts: int, ranges: int) -> DataFrame:
    """(doc_id, covered): spans found by comparing the bytes of the passages asked for and the strings of the crowded ones."""

    def asked_bytes(texts: pa.Array, asked: list) -> pa.RecordBatch:
        wanted, pieces = [np.empty(0, PASSAGE)], []
        for text, own in zip(texts, asked):
            if own:
                passages, data = np.frombuffer(b"".join(own), PASSAGE), text.as_buffer().to_pybytes()
                wanted.append(passages)
                pieces += [data[a:b] for a, b in spans(passages).tolist()]
        passages = np.concatenate(wanted)
        part = passages["anchor"] % np.uint32(ranges)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        groups = ((int(i), order[cuts[i] : cuts[i + 1]]) for i in np.flatnonzero(np.diff(cuts)))
        return dealt_rows([(i, pack(passages[own]), b"".join(pieces[j] for j in own), None, None) for i, own in groups])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield asked_bytes(batch["text"], batch["asked"].to_pylist())
            crowds = batch.filter(pc.greater(pc.list_value_length(batch["crowded"]), 0))
            for first, data, offsets in text_blocks(crowds["text"]):
                strings = single_strings(data, offsets, [b"".join(own) for own in crowds["crowded"].slice(first, len(offsets) - 1).to_pylist()])
                yield deal(strings, (strings["digest"] % np.uint64(ranges)).astype(np.int64), ranges)

    def finish(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        strings, blobs = [blob for blob, data in rows if data is None], [row for row in rows if row[1] is not None]
        if strings:
            yield repeats(strings)[1]
        if not blobs:
            return
        passages = np.concatenate([unpack(blob) for blob, _ in blobs])
        lengths = passages["strings"].astype(np.int64) + LENGTH - 1
        first, data = np.cumsum(lengths) - lengths, b"".join(own for _, own in blobs)
        order = np.argsort(passages["anchor"], kind="stable")
        ends = np.cumsum(lengths[order])
        borders = np.append(np.flatnonzero(groups_of([passages["anchor"][order]])), len(order))
        low = 0
        while low < len(order):  # whole groups of about a megabyte
            limit = np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK)
            high = borders[max(np.searchsorted(borders, low, "right"), np.searchsorted(borders, limit, "right") - 1)]
            own = order[low:high]
            docs, covered = by_document(*overlaps(passages[own], [data[first[i] : first[i] + lengths[i]] for i in own]))
            yield spans_found(docs, covered=covered)
            low = high

    wanted = (found.where("asked IS NOT NULL OR crowded IS NOT NULL").groupBy("doc_id")
              .agg(F.collect_list("asked").alias("asked"), F.collect_list("crowded").alias("crowded")).withColumnRenamed("doc_id", "asker"))
    dealt = texts.join(wanted, texts.doc_id == wanted.asker, "left").select("text", "asked", "crowded").mapInArrow(fetch, DEALT)
    return by_range(dealt, parts, finish).select("doc_id", "covered")


def remove_repeated_spans(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cut out each byte that lies in a 50-byte string which also starts in a document with a smaller doc_id.

    Texts are taken as UTF-8 bytes, strings never cross documents, and all are judged on the input. Returns (doc_id, n_bytes,
    removed, kept), one row per input row: ``removed`` lists the maximal removed runs (start, end) in bytes and ``kept`` the
    remaining bytes. NULL and empty texts lose nothing; neither do rows with a NULL doc_id, which are
    compared with nothing. Rows that repeat a doc_id count as one document and don't cover each other.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = id_and_text(docs).repartition(parts, "doc_id")
    found = saved(spark, covered_passages(id_and_text(docs).where("doc_id IS NOT NULL"), parts, 8 * parts), "passages")
    more = overlapping_passages(texts, found, parts, 8 * parts)
    covered = (found.where("covered IS NOT NULL").select("doc_id", "covered").unionByName(more)
               .groupBy("doc_id").agg(F.collect_list("covered").alias("covered")).withColumnRenamed("doc_id", "owner"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["covered"].to_pylist()):
                runs: list[list[int]] = []
                for low, high in sorted(np.frombuffer(b"".join(own or []), np.int32).reshape(-1, 2).tolist()):
                    if runs and low <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], high)
                    else:
                        runs.append([low, high])
                sizes.append(len(text))
                removed.append([{"start": low, "end": high} for low, high in runs])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())],
                                  ["doc_id", "n_bytes", "removed", "kept"])

    return (texts.join(covered, texts.doc_id == covered.owner, "left").select("doc_id", "text", "covered")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: bigint, end: bigint>>, kept binary"))


def repeated_span_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every stored document earlier documents already contain, and a digest of the rest."""
    return remove_repeated_spans(spark, read_table(spark, root, "documents")).selectExpr(
        "doc_id", "n_bytes", "aggregate(removed, 0L, (sum, run) -> sum + run.end - run.start) AS n_removed",
        "cast(size(removed) AS bigint) AS n_spans", "sha2(kept, 256) AS kept_sha256")
