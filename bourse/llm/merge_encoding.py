"""Exact SentencePiece BPE encoding by backtracking, and decoding.

BPE merges the best-scored adjacent pair until none is left. The result can also be found from left to right: a
sequence of pieces is the encoding exactly if each two neighbours stay apart when they are merged again from
scratch. So the encoder takes the longest piece at each position (Aho-Corasick), checks it against the piece
before it, tries shorter pieces where they don't fit, and steps back where none does. A bitfield marks
positions from which no encoding exists, so that none is tried twice.

No piece joins a word's end to the white space after it, so texts are cut into words, and each task remembers
the ids of the words it has met.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text
from bourse.sources.tables import read_table

GAP = "▁"


class MergeEncoder:
    """Encodes and decodes with the pieces and scores of a BPE model with byte fallback."""

    def __init__(self, model: bytes, memory: int = 600_000):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.vocab_size()
        names = library.id_to_piece(list(range(size)))
        self.end = library.eos_id()
        self.byte_ids = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if library.unk_id() in self.byte_ids:
            raise ValueError("only models with byte fallback are supported")
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: library.get_score(i) for i in plain}
        self.letters = {name for name in self.ids if len(name) == 1}
        if any(GAP in name.lstrip(GAP) or not self.letters.issuperset(name) for name in self.ids):
            raise ValueError("pieces that span words or hold letters outside the vocabulary are not supported")
        self.bytes_of = [name.replace(GAP, " ").encode() for name in names]
        for i in range(size):
            if library.is_control(i):
                self.bytes_of[i] = b""
            elif library.is_unknown(i):
                self.bytes_of[i] = " ⁇ ".encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        whole = {name for name in self.ids if self.merged(name) == [name]}
        self.automaton = ahocorasick.Automaton()
        for name in whole:
            self.automaton.add_word(name, name)
        self.automaton.make_automaton()
        self.shorter = {name: next((name[:n] for n in range(len(name) - 1, 0, -1) if name[:n] in whole), None) for name in whole}
        known = "".join(map(re.escape, sorted(self.letters)))
        self.runs = re.compile(f"[{known}]+|[^{known}]")
        # white space and the word after it; a line end also starts a new unit if no piece holds it
        self.units = re.compile(f"{GAP}+[^{GAP}\n]*|\n|[^{GAP}\n]+" if "\n" not in self.letters else f"{GAP}+[^{GAP}]*|[^{GAP}]+").findall
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.fits: dict[str, dict[str, bool]] = {}
        self.tested = 0

    def merged(self, text: str) -> list[str]:
        """Merge the letters of a short text: best score first, leftmost among equals."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their letters are merged again."""
        known = self.fits.setdefault(left, {})
        found = known.get(right)
        if found is None:
            if self.tested > self.memory:
                self.fits.clear()
                self.tested = 0
            self.tested += 1
            found = known[right] = self.merged(left + right) == [left, right]
        return found

    def pieces(self, word: str) -> list[str]:
        """The pieces of a text whose letters are all in the vocabulary."""
        longest, size = self.automaton.iter_long, len(word)
        chosen: list[str] = []
        at, failed, last = 0, 0, ""
        piece: str | None = next(longest(word))[1]
        while at < size:
            while piece is not None:
                end = at + len(piece)
                if not (failed and failed >> end & 1) and (not last or self.compatible(last, piece)):
                    break
                piece = self.shorter[piece]
            if piece is None:
                failed |= 1 << at
                at -= len(last)
                piece = self.shorter[chosen.pop()]
                last = chosen[-1] if chosen else ""
            else:
                chosen.append(piece)
                at, last = end, piece
                if at < size:
                    piece = next(longest(word, at))[1]
        return chosen

    def unit(self, text: str) -> bytes:
        """The ids of one unit as 32-bit integers."""
        ids: list[int] = []
        for run in self.runs.findall(text):
            if run[0] in self.letters:
                ids += map(self.ids.__getitem__, self.pieces(run))
            else:
                ids += map(self.byte_ids.__getitem__, run.encode())
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text as 32-bit integers, the end id included."""
        if not text:
            return np.int32(self.end).tobytes()
        known = self.known
        units = self.units(GAP + text.replace(" ", GAP))
        try:
            return b"".join(map(known.__getitem__, units)) + np.int32(self.end).tobytes()
        except KeyError:
            if len(known) > self.memory:
                known.clear()
            for unit in set(units).difference(known):
                known[unit] = self.unit(unit)
            return b"".join(map(known.__getitem__, units)) + np.int32(self.end).tobytes()

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes_of.__getitem__, ids))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def encoder(model: bytes) -> MergeEncoder:
    """The encoder of a model, built once per Python process."""
    return MergeEncoder(model)


def encode_documents(docs: DataFrame, model: bytes, keep: Sequence[str] = ()) -> DataFrame:
    """Encode every whole text and decode it again: (doc_id, ids, decoded) and the columns ``keep``, one row per input row.

    ``model`` is the content of a SentencePiece BPE model file. The ids end with the model's end id; a NULL or empty
    text has that id only and decodes to an empty text.
    """
    kept = [field for field in docs.schema if field.name in keep]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(model)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = list(map(codec.encode, part["text"].to_pylist()))
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                  pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(ids))]))
                decoded = [codec.decode(np.frombuffer(x, np.int32).tolist()) for x in ids]
                yield pa.record_batch([part["doc_id"], column, pa.array(decoded, pa.string()), *[part[name] for name in names]],
                                      ["doc_id", "ids", "decoded", *names])

    names = [field.name for field in kept]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *names)
    return rows.mapInArrow(encode, ", ".join(["doc_id long, ids array<int>, decoded string",
                                              *[f"`{field.name}` {field.dataType.simpleString()}" for field in kept]]))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The 32,000-piece model of the tokenizer folder (TOKENIZER_DIR unless given)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoding_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """For every stored document, its number of ids and digests of the ids and of the decoded text."""
    return encoding_digests(encode_documents(read_table(spark, root, "documents"), read_model(tokenizer_dir)))


def encoding_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
