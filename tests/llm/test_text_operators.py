"""The text-corpus operators on small made-up rows, compared with brute force, exact round trips or the libraries themselves."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bourse.llm import (exact_dedup, fingerprints, language_id, license_texts, licenses, merge_encoding, mixing, near_dedup,
                        quality, repeated_spans, token_counts)
from bourse.llm.text import span_hashes

SCHEMA = "doc_id long, text string, lang string, source string, digest string, size long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: words in random order, copies, near copies, a shared passage, and odd ones."""
    pick = random.Random(4)
    text = lambda n: " ".join(pick.choice("the of river stone green walks über slowly paper wind lamp seven".split()) + str(pick.randrange(40)) for _ in range(n))
    base, passage = text(120), text(30)
    texts = [base, base, base.replace(base.split()[60], "changed"), text(80) + " " + passage, passage + "\n" + text(50), None, "", "   ",
             "one", "One", "123 !!", "naïve <|endoftext|> ☃ end", "x" * 400, text(3000), "All rights reserved.\n" + text(20)]
    return [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 3}", "clash", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame) -> dict:
    return {row["doc_id"]: row for row in frame.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256_hex, lambda text: F.lit("same")])
def test_exact_copies_keep_the_largest_id_even_if_digests_clash(spark, docs, rows, digest):
    found = by_id(exact_dedup.exact_duplicates(spark, docs, digest=digest))
    for doc, text, *_ in rows:
        group = [other[0] for other in rows if (other[1] or "") == (text or "")]
        assert (found[doc]["keep_id"], found[doc]["group_size"], found[doc]["kept"]) == (max(group), len(group), doc == max(group))


@pytest.mark.parametrize("centre_rounds, short", [(2, 32), (0, 32), (0, 1)])
def test_near_duplicates_match_brute_force(spark, docs, rows, monkeypatch, centre_rounds, short):
    monkeypatch.setattr(near_dedup, "CENTRE_ROUNDS", centre_rounds)  # without them, all links come from the last step
    monkeypatch.setattr(near_dedup, "SHORT", short)
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()

    sets = {row[0]: shingles(row[1]) for row in rows}
    found = by_id(near_dedup.near_duplicates(spark, docs, width=2))
    for doc, own in sets.items():
        linked = [other for other, its in sets.items() if other == doc or own and 100 * len(own & its) >= 80 * len(own | its)]
        assert (found[doc]["n_shingles"], found[doc]["component_id"]) == (len(own), min(linked))


@pytest.mark.parametrize("crowd", [repeated_spans.CROWD, 1])
def test_repeated_spans_match_brute_force(spark, docs, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)  # with 1, passages are compared string by string
    phrase = "a phrase of forty-nine bytes that many texts share"[:49]
    rows = rows + [(100 + i, f"{i % 7} start {i} {phrase}{i % 5} and the end {i % 3}", None, None, None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found, seen = by_id(repeated_spans.remove_repeated_spans(spark, docs)), set()
    for doc, text, *_ in rows:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + j for i, string in enumerate(strings) if string in seen for j in range(50)}
        seen.update(strings)
        assert bytes(found[doc]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_pieces_and_round_trip_equal_the_library(docs, rows):
    model = merge_encoding.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = by_id(merge_encoding.encode_documents(docs, model))
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_eos=True)
        assert (found[doc]["ids"], found[doc]["decoded"]) == (ids, library.decode(ids))


def test_token_counts_equal_the_library(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, found = Tokenizer.from_str(definition), by_id(token_counts.count_tokens(docs, definition))
    for doc, text, *_ in rows:
        assert found[doc]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)


def test_fingerprints_follow_the_next_document(docs, rows):
    found, order = by_id(fingerprints.edit_resistance(docs, ranges=4)), sorted(rows, reverse=True, key=lambda row: row[0])
    for (doc, text, *_), (_, following, *_) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc]["near_next"] <= 1
    assert found[0]["fingerprint"] == found[3]["fingerprint"] != ""
    assert found[39]["near_edited"] > 0.4


def test_mix_reaches_its_targets(spark):
    # made-up sources of unequal size; the last has no name
    made = [(i, "w " * (5 + i % 7), "en", ("a", "b", "b", "b", "b", None)[i % 6], "", 0) for i in range(600)]
    plan = mixing.mixing_plan(spark, spark.createDataFrame(made, SCHEMA)).collect()
    targets = {row["source_size"]: row["target"] for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in plan)) or len(targets) < 3
    for size, target in targets.items():
        assert target <= 3 * size + 1e-6
        assert all(row["taken"] <= 3 * row["size"] for row in plan)
    assert all(0 <= at <= 1 for row in plan for at in row["positions"])


def test_language_and_quality_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    languages = language_id.language_report(spark, f"{data_dir}/sf0.01").where("held_out").join(docs, "doc_id")
    assert languages.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scored = quality.quality_report(spark, f"{data_dir}/sf0.01").where("held_out").join(labels, "doc_id")
    assert scored.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_can_depend_on_vocabulary_alone(spark):
    """Made-up texts: good ones say 'good' where the others say 'food', a word of the same form in the same places."""
    pick = random.Random(8)
    texts = [(i, " ".join(pick.choice(["stone", "river", "good" if i % 2 else "food"]) for _ in range(30))) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.where("doc_id < 400").selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality")
    scores = by_id(quality.score_quality(docs, quality.fit_quality(docs, labels)))
    assert all((scores[i]["score"] > 0.5) == bool(i % 2) for i in range(400, 600))


def test_the_most_frequent_words_have_their_own_vectors(spark):
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b a\td"), (3, None), (4, "")], "doc_id long, text string")
    data = np.frombuffer(b"ab", np.uint8)
    assert list(quality.common_words(docs, 2)) == sorted(span_hashes(data, np.array([0, 1]), np.array([1, 2])))


def test_texts_without_letters_have_no_language(docs):
    found = by_id(language_id.identify_languages(docs, language_id.fit_languages(docs)))
    assert {doc for doc, row in found.items() if row["lang_pred"] == "und"} == {15, 18, 21, 30}


def test_rare_languages_are_learned(spark):
    pick = random.Random(3)
    words = {"aa": "stone river green walks", "bb": "über grün straße fluß", "cc": "žluťoučký kůň příšerně úpěl"}  # made-up texts
    text = lambda lang: " ".join(pick.choice(words[lang].split()) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(4_000) for lang in ["cc" if i % 1_000 == 7 else "aa" if i % 3 else "bb"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, sample=200)
    assert model.languages == ["aa", "bb", "cc"]
    assert model.predict([text(lang) for lang in words])[0] == list(words)


def test_unlabelled_documents_with_letters_are_kept(docs):
    kept = by_id(language_id.drop_unidentified(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert set(by_id(docs)) - set(kept) == {15, 18, 21, 30}


def test_license_notices(docs):
    found = by_id(licenses.scan_licenses(docs))
    assert found[42]["licenses"] == ["proprietary"] and not any(row["licenses"] for doc, row in found.items() if doc != 42)
    assert licenses.recognise("Licensed under the Apache License, Version 2.0") == ("Apache-2.0", 0)
    assert licenses.recognise("A driving license is needed") is None


@pytest.mark.parametrize("text, license", [
    ("Licensed under the MIT License.", "MIT"), ("Released under GPLv3", "GPL-3.0"), ("SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("Licensed under the Apache License, Version 1.1", "Apache-1.1"), *((text, name) for name, text in license_texts.WORDINGS)])
def test_common_license_notices(text, license):
    assert licenses.recognise(f"A line of code.\n\n{text}\n\nMore code.") == (license, 0)


def test_every_notice_of_a_line_has_its_own_span():
    mit = next(text for name, text in license_texts.WORDINGS if name == "MIT")
    text = f"{'word ' * 500}Released under the MIT License. Licensed under the Apache License, Version 2.0. {mit}. All rights reserved."
    found = [(x["license"], text[x["start"]:x["end"]]) for x in licenses.notices(text)]
    assert found == [("MIT", "MIT License"), ("Apache-2.0", "Apache License, Version 2.0"), ("MIT", mit), ("proprietary", "All rights reserved")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(spark, none).isEmpty()
    assert exact_dedup.exact_duplicates(spark, none).isEmpty()
    assert repeated_spans.remove_repeated_spans(spark, none).isEmpty()
    assert fingerprints.edit_resistance(none, ranges=3).isEmpty()
    assert mixing.mixing_plan(spark, none).isEmpty()
    assert language_id.identify_languages(none, language_id.fit_languages(none)).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(none, quality.fit_quality(none, labels)).isEmpty()
