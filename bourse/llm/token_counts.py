"""Token counts under a byte-level BPE tokenizer, without encoding whole texts.

Byte-level BPE never merges across its pre-tokens, so the number of tokens of a text is the sum, over its
distinct pre-tokens, of frequency times pieces. Each task counts the pieces of every distinct pre-token it
meets once, keeps that table while it reads on, and joins it to the pre-token frequencies of each document.
No token ids are kept and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bourse.llm.text import id_and_text
from bourse.sources.tables import read_table

#: The published split pattern of byte-level BPE vocabularies of this kind.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512


class PieceCounter:
    """Counts tokens of texts, remembering the number of pieces of up to ``memory`` distinct pre-tokens."""

    def __init__(self, definition: str, memory: int = 400_000):
        config = json.loads(definition)
        split = config["pre_tokenizer"]
        if config["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only byte-level BPE without a normalizer or a prefix space is supported")
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory = memory
        self.pieces: dict[str, int] = {}

    def _frequencies(self, text: str) -> tuple[int, Counter]:
        """Special tokens in a text (one token each) and how often each pre-token between them occurs."""
        if self.special is None or not self.special.search(text):
            return 0, Counter(self.pre_tokens(text))
        parts = self.special.split(text)
        return len(parts) - 1, Counter(token for part in parts for token in self.pre_tokens(part))

    def counts(self, texts: list[str]) -> list[int]:
        frequencies = [self._frequencies(text) for text in texts]
        if len(self.pieces) > self.memory:
            self.pieces = {}
        new = list({token for _, found in frequencies for token in found if token not in self.pieces})
        self.pieces.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
        pieces = self.pieces
        return [special + sum([pieces[token] * times for token, times in found.items()]) for special, found in frequencies]


@lru_cache(1)
def _counter(definition: str) -> PieceCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """The number of tokens of every whole text: (doc_id, n_bytes, n_tokens), one row per input row.

    ``definition`` is the JSON text of the tokenizer. Begin and end tokens are not added; strings of special tokens
    inside a text count as one token each, the tokenizer's default. NULL and empty texts have no tokens.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                numbers = counter.counts(part["text"].to_pylist())
                yield pa.record_batch([part["doc_id"], part["n_bytes"], pa.array(numbers, pa.int64())],
                                      ["doc_id", "n_bytes", "n_tokens"])

    rows = id_and_text(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size and token count of every stored document, and whether it exceeds a context of 512 tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counted = count_tokens(read_table(spark, root, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
