"""SimHash groups, periodic runs and spelling variants on made-up texts, compared with brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from bourse.llm import periodic_runs, simhash, spelling

SCHEMA = "doc_id long, text string, fingerprint string, word string, n long"


def frame(spark, texts):
    """Documents with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(2 * i, text, "clash", "clash", 9) for i, text in enumerate(texts)], SCHEMA)


def smallest_reachable(items, linked) -> list[int]:
    group = list(range(len(items)))
    for i, one in enumerate(items):
        for j in range(i):
            if linked(one, items[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def plain_simhash(text) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    pick = random.Random(11)
    base = [f"W{pick.randrange(900)}é" for _ in range(400)]
    texts = [None, "", " \n", "one", "One two", "a b c d " * 9]
    for _ in range(40):
        words = list(base)
        words[pick.randrange(400)] = "changed"
        texts.append(" ".join(words))
        texts.append(" ".join(pick.sample(base, 30)))
    texts += texts[:9]
    values = [plain_simhash(text) for text in texts]
    groups = smallest_reachable(values, lambda a, b: (a ^ b).bit_count() <= 3)
    found = {row.doc_id: row for row in simhash.simhash_duplicates(spark, frame(spark, texts)).collect()}
    assert len(set(groups[6:86])) > 40  # some near copies are linked and others aren't
    for i, value in enumerate(values):
        assert (found[2 * i].fingerprint % 2**64, found[2 * i].component_id) == (value, 2 * groups[i])
    assert simhash.simhash_duplicates(spark, frame(spark, texts).limit(0)).isEmpty()


def test_links_connect_all_close_fingerprints(spark):
    pick = random.Random(3)
    values = {0, 1, 3, 7, 15, 2**64 - 1, 2**63}
    for _ in range(30):
        centre = pick.getrandbits(64)
        values |= {centre ^ sum(1 << bit for bit in pick.sample(range(64), pick.randint(0, 5))) for _ in range(12)}
    signed = [value - (value >> 63 << 64) for value in sorted(values)]
    links = {tuple(row) for row in simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    close = lambda a, b: (a ^ b) % 2**64 in range(2**64) and ((a ^ b) % 2**64).bit_count() <= 3
    assert all(close(*link) for link in links)
    assert (smallest_reachable(signed, close)
            == smallest_reachable(signed, lambda a, b: (a, b) in links or (b, a) in links))


def plain_runs(words) -> list[tuple[int, int, int]]:
    code = np.unique(words, return_inverse=True)[1] if words else np.zeros(0, int)
    runs = []
    for period in range(1, len(words) // 3 + 1):
        same = np.concatenate([[False], code[period:] == code[:-period], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).tolist()
        for start, stop in zip(edges[::2], edges[1::2]):
            root = code[start : start + period]
            smaller = any(period % p == 0 and (root[p:] == root[:-p]).all() for p in range(1, period))
            if stop - start + period >= max(24, 3 * period) and not smaller:
                runs.append((start, stop - start + period, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force(spark):
    pick = random.Random(5)
    texts = [None, "", "  ", "a " * 23, "a " * 24, "a " * 5000 + "b " + "x y z " * 3000]
    for _ in range(120):
        words = [f"w{pick.randrange(pick.choice([1, 2, 50]))}" for _ in range(pick.choice([3, 40, 300, 900]))]
        for _ in range(pick.randrange(4)):
            block = [f"w{pick.randrange(60)}" for _ in range(pick.randrange(1, 90))]
            at = pick.randrange(len(words))
            words[at:at] = [block[i % len(block)] for i in range(int(len(block) * pick.uniform(2, 7)))]
        texts.append("\n".join(words))
    found = {row.doc_id: row for row in periodic_runs.collapse_runs(spark, frame(spark, texts + texts[:5])).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 5000 else [(0, 5000, 1), (5001, 9000, 3)]
        assert [tuple(run) for run in found[2 * i].runs] == runs
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert found[2 * i].collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)
    report = {row.doc_id: row for row in periodic_runs.run_report(spark, frame(spark, texts)).collect()}
    assert report[0].start is None and report[0].n_runs == 0
    assert tuple(report[10])[1:6] == (2, 0, 5000, 1, 5_000_000)


def test_long_periods_are_stitched_from_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE", 64)
    pick = random.Random(8)
    block = [f"q{pick.randrange(10**6)}" for _ in range(700)]
    texts = ["start " + " ".join(block * 4 + block[:50]) + " end", "p q r " * 400]
    runs = {row.doc_id: [tuple(run) for run in row.runs] for row in periodic_runs.collapse_runs(spark, frame(spark, texts)).collect()}
    assert runs == {0: [(1, 2850, 700)], 2: [(0, 1200, 3)]}


def near(one: str, two: str) -> bool:
    if len(one) == len(two):
        return sum(a != b for a, b in zip(one, two)) == 1
    short, long = sorted((one, two), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("block_words", [60, 40_000])
def test_spelling_variants_match_brute_force(spark, block_words):
    pick = random.Random(7)
    counts = {}
    for _ in range(60):
        word = "".join(pick.choice("abcéÉ") for _ in range(pick.randint(5, 10)))
        for times in (200, 30, 5, 4):
            at, letter = pick.randrange(len(word)), pick.choice("abcéÉ")
            word = pick.choice([word, word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            counts[word] = counts.get(word, 0) + times
    texts = [None, "", "12 +- 3"] + [f"{word.replace('a', 'A')}, " * n for word, n in counts.items()]
    counts = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    expected = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        expected[word] = (best if best and counts[best] >= 5 * n else None, len(others))
    found = {row.word: row for row in spelling.spelling_variants(spark, frame(spark, texts), block_words=block_words).collect()}
    assert set(found) == set(expected) and any(form for form, _ in expected.values())
    for word, (form, n_near) in expected.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        assert tuple(found[word]) == (word, form, root, counts[word], n_near, counts.get(form))
    assert spelling.spelling_variants(spark, frame(spark, [None, ""])).isEmpty()
