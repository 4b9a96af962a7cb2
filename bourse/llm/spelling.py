"""Grouping words with their commoner spellings, found through suffix-rank searches with one error.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The error lies in one half of the word,
so the other half matches exactly. Both halves are tried as a search scheme on an index in both directions:

* An FM index of the vocabulary, with a delimiter before and after each word, gives the suffixes that start with the letters read so
  far as an interval of suffix ranks. It is read from the end of the word: the right half exactly, the left half with one error.
* The same index of the reversed words does the left half exactly and the right half with one error.

The vocabulary is dealt into blocks by the parts that near words share (their first or last half), so that each index has a bounded size
and no word is compared with the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import saved

LETTERS = r"[a-zÀ-ÿ]+"
MIN_LENGTH, MIN_COUNT = 6, 5
#: A spelling is a variant of a near word that occurs at least so many times as often.
DOMINANCE = 5
#: About how many words share an index.
BLOCK = 40_000


class WordIndex:
    """FM index of distinct words, given as their letters one after the other and the place where each begins."""

    def __init__(self, letters: np.ndarray, begins: np.ndarray):
        words = len(begins) - 1
        self.first_letter = words + 1  # smaller symbols are the delimiters, one before each word and one at the end
        size = len(letters) + words + 1
        ranks = np.empty(size, np.int64)
        delimiters = begins + np.arange(words + 1)
        ranks[delimiters] = np.arange(words + 1)
        inside = np.ones(size, bool)
        inside[delimiters] = False
        ranks[inside] = letters + self.first_letter
        symbols, step = ranks, 1
        while step == 1 or ranks.max() < size - 1:
            later = np.zeros(size, np.int64)
            later[:-step] = ranks[step:] + 1
            ranks = np.unique(ranks * (max(size, int(ranks.max()) + 1) + 1) + later, return_inverse=True)[1]
            step *= 2
        order = np.empty(size, np.int64)
        order[ranks] = np.arange(size)
        self.before = symbols[order - 1]  # the symbol before each suffix, by rank
        self.size = size
        rows = np.flatnonzero(self.before >= self.first_letter)
        self.places = np.sort((self.before[rows] - self.first_letter) * size + rows)
        self.word_rows = np.flatnonzero(self.before < words)
        self.word_at = self.before[self.word_rows]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes that start with ``letter`` and then a suffix ranked from ``low`` to ``high``."""
        return (self.first_letter + np.searchsorted(self.places, letter * self.size + low),
                self.first_letter + np.searchsorted(self.places, letter * self.size + high))

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that precedes a suffix of each interval: the number of the interval, and the letter."""
        which, rows = _ranges(low, high)
        letter = self.before[rows] - self.first_letter
        found = np.unique(which[letter >= 0] * self.size + letter[letter >= 0])
        return found // self.size, found % self.size

    def words_in(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with a suffix of each interval: the number of the interval, and the word."""
        which, rows = _ranges(np.searchsorted(self.word_rows, low), np.searchsorted(self.word_rows, high))
        return which, self.word_at[rows]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``low`` to ``high`` (exclusive) of each pair, and the number of the pair."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)


def one_error_before(letters: np.ndarray, begins: np.ndarray, errors_until: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, near word) that differ by one error among the first ``errors_until`` letters of the word.

    All words are read together, from their ends. At each letter that may be wrong, a copy of the search goes on after each
    possible error, and must match exactly from there.
    """
    index = WordIndex(letters, begins)
    word = np.arange(len(begins) - 1)
    left = np.diff(begins)  # letters still to read
    low, high = np.zeros(len(word), np.int64), np.full(len(word), index.first_letter)
    found = []

    def finish(word, left, low, high):
        """Read the rest exactly; whole words are what is left."""
        while len(word):
            done = left == 0
            which, near = index.words_in(low[done], high[done])
            found.append((word[done][which], near))
            word, left, low, high = (values[~done] for values in (word, left, low, high))
            low, high = index.extend(letters[begins[word] + left - 1], low, high)
            alive = low < high
            word, left, low, high = word[alive], left[alive] - 1, low[alive], high[alive]

    while len(word):
        at = np.flatnonzero(left <= errors_until[word])
        if len(at):
            # words that end alike share an interval, whose preceding letters are listed once
            lows, shared = np.unique(low[at], return_inverse=True)
            highs = np.zeros(len(lows), np.int64)
            highs[shared] = high[at]
            interval, letter = index.letters_before(lows, highs)
            first = np.searchsorted(interval, np.arange(len(lows) + 1))
            which, choice = _ranges(first[shared], first[shared + 1])
            source, letter = at[which], letter[choice]
            low_after, high_after = index.extend(letter, low[source], high[source])
            finish(word[source], left[source], low_after, high_after)  # the near word has a letter more
            replaced = left[source] > 0
            replaced[replaced] = letters[begins[word[source[replaced]]] + left[source[replaced]] - 1] != letter[replaced]
            finish(word[source[replaced]], left[source[replaced]] - 1, low_after[replaced], high_after[replaced])
            fewer = at[left[at] > 0]
            finish(word[fewer], left[fewer] - 1, low[fewer], high[fewer])
        more = left > 0
        word, left, low, high = word[more], left[more], low[more], high[more]
        low, high = index.extend(letters[begins[word] + left - 1], low, high)
        left = left - 1
    return np.concatenate([pair[0] for pair in found]), np.concatenate([pair[1] for pair in found])


def near_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of distinct ``words`` that are near, in both orders."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letters = np.unique(points, return_inverse=True)[1].astype(np.int64)
    one, two = one_error_before(letters, begins, sizes // 2)
    which, places = _ranges(begins[:-1], begins[1:])
    backwards = letters[begins[which] + begins[which + 1] - 1 - places]
    three, four = one_error_before(backwards, begins, sizes - sizes // 2)
    pairs = np.unique(np.concatenate([one, three]) * len(words) + np.concatenate([two, four]))
    return pairs // len(words), pairs % len(words)


def word_counts(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words of all whole texts: runs of the letters a-z and U+00C0 to U+00FF, with A-Z lower-cased."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(counts: DataFrame, block_words: int = BLOCK) -> DataFrame:
    """(word, near, near_n) for each pair of near words among ``counts`` (word, n), in both orders.

    Of two near words of 6 letters or more, the longer having m, either the first or the last m // 2 letters agree. A word is
    therefore placed in the blocks of its first and last halves, rounded down and up. Words that share a half
    (three letters at least) meet in one block, which is the largest unit that one task holds.
    """
    blocks = max(1, -(-3 * counts.count() // block_words))
    keys = F.expr(f"""explode(array_distinct(transform(
        array(concat('<', left(word, length(word) div 2)), concat('<', left(word, (length(word) + 1) div 2)),
              concat('>', right(word, length(word) div 2)), concat('>', right(word, (length(word) + 1) div 2))),
        part -> pmod(xxhash64(part), {blocks}))))""")

    def search(block: pa.Table) -> pa.Table:
        words = block["word"].to_pylist()
        one, two = near_pairs(words)
        return pa.table({"word": block["word"].take(pa.array(one)), "near": block["word"].take(pa.array(two)),
                         "near_n": block["n"].take(pa.array(two))})

    return (counts.select("word", "n", keys.alias("block")).groupBy("block")
            .applyInArrow(search, "word string, near string, near_n long").distinct())


def spelling_variants(spark: SparkSession, docs: DataFrame, dominance: int = DOMINANCE, **blocks) -> DataFrame:
    """Every frequent word with the commoner word that it is a variant of, if any.

    Words have at least 6 letters and 5 occurrences. Returns (word, form, root, n, n_near, form_n): ``form`` is the most frequent near
    word (ties: the first in code-point order), if it occurs at least ``dominance`` times as often as the word, else NULL.
    ``root`` is where following forms ends, the word itself without a form. ``n_near`` counts the near words.
    NULL and empty texts have no words; repeated rows count each; an empty table gives an empty result.
    """
    counts = saved(spark, word_counts(docs), "words")
    best = near_words(counts, **blocks).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    chosen = F.col("n") * dominance <= -F.col("best.order")
    forms = saved(spark, counts.join(best, counts.word == best.of, "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, F.col("best.form")).alias("form"),
        F.when(chosen, -F.col("best.order")).alias("form_n")), "forms")
    # a form occurs ``dominance`` times as often as its variant, so chains are short, and each round halves them
    roots = saved(spark, forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("through"), F.col("root").alias("further"))
        longer = roots.join(onward, roots.root == onward.through, "left")
        if longer.where("further IS NOT NULL").isEmpty():
            break
        roots = saved(spark, longer.select("word", F.coalesce("further", "root").alias("root")), "roots")
    roots = roots.withColumnRenamed("word", "variant")
    return forms.join(roots, forms.word == roots.variant, "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
