"""Licence notices in texts, recognised by the licences' names and by conditional compression.

Words that mention licensing are cues. Near each cue, a short notice is known by the name and version of its licence, however
it is worded. Long notices need not name their licence: the text around the cue is compressed alone and with each published
wording as a raw zstandard dictionary, and every wording that saves enough bytes is compared with the text word by word.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.license_texts import NAMES, WORDINGS, identifier
from bourse.llm.text import id_and_text
from bourse.sources.tables import read_table

CUE = re.compile(r"(?i)li[cz]en[csz]|rights\W+reserved|permission\W+(?:is|to\W+use)|redistribution\W+and|free\W+software|public\W+domain"
                 r"|waived\W+all|gpl|gfdl|odbl|cc0|cc[ -]by|creative\W+commons|under\W+(?:the\W+)?(?:mit|bsd|apache|isc|mpl|epl)\b")
#: Every cue contains one of these, and most texts contain none.
HINTS = ("licen", "lizen", "reserved", "permission", "redistribution", "free", "domain", "waived", "gpl", "gfdl", "odbl", "cc", "creative", "under")
#: A name belongs to a notice if words like these come before it. Names that are also used for other things need them close by.
GRANT = re.compile(r"(?i)\b(?:(?:under|unter|sous|bajo|sob|licen[sc]ed|released|distributed|available|subject to|governed by|covered by|terms of)"
                   r"(?: \S+){0,8}|(?:li[cz]en[csz]\w*|identifier)(?: \S+){0,2}) $")
CLOSE_GRANT = re.compile(r"(?i)\b(?:(?:li[cz]en[csz]\w*|released|distributed|available|published)(?: under| as)?|identifier|terms of)(?: the| an?)? $")
CLEAR = re.compile(r"(?i)li[cz]en[csz]|\d|gpl|gfdl|odbl|commons")
JOINING = {"or", "and", "either", "the", "a"}
_WORDS = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
ALLOWED = 0.1
NAME_REACH, TEXT_REACH = 400, 2_500


@lru_cache(1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[tuple]]:
    """A plain compressor, and for each wording a primed one, the bytes it must save, the licence and the words."""
    options = zstandard.ZstdCompressionParameters.from_level(9, write_checksum=0, write_content_size=0)
    alone, primed = zstandard.ZstdCompressor(compression_params=options), []
    for name, text in WORDINGS:
        data = text.lower().encode()
        given = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.append((zstandard.ZstdCompressor(compression_params=options, dict_data=given), len(alone.compress(data)) // 4, name,
                       _WORDS.findall(text.lower()), any(found == name for _, _, found in names(text))))
    return alone, primed


def names(text: str) -> list[tuple[int, int, str]]:
    """Where a text places something under a licence by its name: start, end and identifier."""
    found = list(_WORDS.finditer(text))
    joined = " ".join(word[0] for word in found)
    offsets = list(accumulate((len(word[0]) + 1 for word in found), initial=0))
    named = sorted(((m.start(), -m.end(), identifier(name, m)) for name, pattern in NAMES for m in pattern.finditer(joined)))
    kept, last = [], 0
    for start, end, name in named:
        end = -end
        if kept and start < last:
            continue
        a, b = found[bisect_right(offsets, start) - 1], found[bisect_right(offsets, end - 1) - 1]
        before = joined[max(0, start - 200):start]
        follows = kept and set(joined[last:start].lower().split()) <= JOINING
        if follows and kept[-1][2] == name:
            kept[-1], last = (kept[-1][0], b.end(), name), end
            continue
        clear = CLEAR.search(joined[start:end])
        line = text[text.rfind("\n", 0, a.start()) + 1:a.start()], text[b.end():].split("\n", 1)[0]
        title = clear and set(_WORDS.findall(line[0].lower())) <= {"the"} and len(_WORDS.findall(line[1])) <= 3
        if (follows or title or name in ("proprietary", "public-domain") or (GRANT if clear else CLOSE_GRANT).search(before)
                or re.match(r"(?i) ?licen[sc]ed\b", joined[end:]) or joined[start:end].lower().endswith("licensed")):
            kept.append((a.start(), b.end(), name))
            last = end
    return kept


def differences(own: list[str], wording: list[str], cue: int) -> tuple[int, int, int] | None:
    """The words of a text that repeat a wording around the word ``cue``: first, end, and how many words differ.

    Words that the text lacks and words that stand between the others both count. None if too many differ.
    """
    slack = int(ALLOWED * len(wording))
    first = max(0, cue - len(wording) - slack)
    own = own[first:cue + len(wording) + slack]
    while (core := SequenceMatcher(None, own, wording, autojunk=False).find_longest_match()).size > 3:
        start = core.a - core.b
        low = max(0, start - slack)
        same = [m for m in SequenceMatcher(None, own[low:start + len(wording) + slack], wording, autojunk=False).get_matching_blocks() if m.size]
        a, b = low + same[0].a, low + same[-1].a + same[-1].size
        if first + a > cue:  # a later notice, which has its own cue
            own = own[:core.a + core.size - 1]
            continue
        shared = sum(m.size for m in same)
        count = len(wording) + b - a - 2 * shared
        return (first + a, first + b, count) if count <= slack and first + b > cue else None
    return None


@lru_cache(10_000)
def wordings(text: str, cue: int) -> tuple[int, int, str, int] | None:
    """The published wording that explains most words around a cue: start, end, identifier and differing words."""
    alone, primed = _compressors()
    data = text.lower().encode("utf-8", "replace")
    plain = len(alone.compress(data))
    best, found = None, None
    for compressor, least, name, wording, says_name in primed:
        if plain - len(compressor.compress(data)) < least:
            continue
        if found is None:
            found = list(_WORDS.finditer(text))
            own, at = [word[0].lower() for word in found], sum(word.end() <= cue for word in found)
        same = differences(own, wording, at)
        if same and (best is None or len(wording) - 2 * same[2] > best[0]):
            start, end = found[same[0]].start(), found[same[1] - 1].end()
            if not says_name or any(name == other for _, _, other in names(text[start:end])):
                best = len(wording) - 2 * same[2], (start, end, name, same[2])
    return best and best[1]


def near(text: str, cue: int, done: int) -> list[dict]:
    """The notices around a cue that start at ``done`` or later. Those further on have their own cues."""
    low = max(done, cue - TEXT_REACH)
    known = wordings(text[low:cue + TEXT_REACH], cue - low)
    found = [{"license": known[2], "start": low + known[0], "end": low + known[1], "differences": known[3]}] if known else []
    low = max(0, cue - NAME_REACH)
    for start, end, name in names(text[low:cue + NAME_REACH]):
        start, end = low + start, low + end
        if done <= start <= cue + NAME_REACH // 4 and not any(start < x["end"] and x["start"] < end for x in found):
            found.append({"license": name, "start": start, "end": end, "differences": 0})
    return sorted(found, key=lambda x: x["start"])


def recognise(text: str) -> tuple[str, int] | None:
    """The licence of a text's first notice and the number of differing words, or None."""
    found = notices(text)
    return (found[0]["license"], found[0]["differences"]) if found else None


def notices(text: str) -> list[dict]:
    """All licence notices of a text, by position. A notice may run over the end of its line."""
    found, done = [], 0
    lowered = text.lower()
    if not any(hint in lowered for hint in HINTS):
        return found
    for cue in CUE.finditer(text):
        if cue.start() >= done:
            new = near(text, cue.start(), done)
            found += new
            done = max([done, *(x["end"] for x in new)])
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text: (doc_id, licenses, notices), one row per input row.

    ``licenses`` lists the distinct licences in alphabetical order, ``notices`` each notice with its character positions
    and its number of words that differ from the published wording. That is 0 for notices known by the licence's name.
    Identifiers follow SPDX, without a version if the notice gives none. Both are empty for NULL, empty and unlicensed texts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("differences", pa.int64())]))
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = list(map(notices, part["text"].to_pylist()))
                names = [sorted({x["license"] for x in own}) for own in found]
                yield pa.record_batch([part["doc_id"], pa.array(names, pa.list_(pa.string())), pa.array(found, kind)], ["doc_id", "licenses", "notices"])

    return id_and_text(docs).mapInArrow(
        scan, "doc_id long, licenses array<string>, notices array<struct<license: string, start: bigint, end: bigint, differences: bigint>>")


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices of all stored documents."""
    return scan_licenses(read_table(spark, root, "documents"))
