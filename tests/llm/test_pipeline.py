"""The corpus pipeline on made-up documents: what it keeps, and in which order."""

from __future__ import annotations

import random

import corpus_pipeline
from bourse.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_keeps_the_training_order_in_a_column(spark, workdir):
    pick = random.Random(2)
    words = "the of river stone green walks slowly paper wind lamp seven".split()
    texts = [" ".join(pick.choice(words) + str(pick.randrange(90)) for _ in range(pick.randrange(30, 90))) for _ in range(60)]
    texts += [texts[3], texts[4] + " end", None, "", "12 34"]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 3}", 1) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{workdir}/documents.parquet")
    corpus_pipeline.run(spark, workdir).write.parquet(f"{workdir}/result")
    result = spark.read.parquet(f"{workdir}/result").orderBy("training_position", "doc_id").collect()
    left = {row.doc_id for row in result}
    assert not left & {62, 63, 64} and not {3, 60} <= left and len(left) > 40
    assert all(row.decoded == texts[row.doc_id] for row in result)
    assert all(0 <= row.training_position <= 1 for row in result)


def test_mixed_documents_carry_the_planned_positions(spark):
    docs = spark.createDataFrame([(i, "word " * (1 + i % 7), "en", f"s{i % 4}", 1) for i in range(80)], SCHEMA)
    planned = sorted((position, row.doc_id) for row in mixing.mixing_plan(spark, docs).collect() for position in row.positions)
    mixed = mixing.mix_sources(spark, docs)
    assert mixed.columns == [*docs.columns, "training_position"]
    assert [(row.training_position, row.doc_id) for row in mixed.collect()] == planned
    again = mixing.mix_sources(spark, docs.withColumnRenamed("n_chars", "training_position"))
    assert sorted((row.training_position, row.doc_id) for row in again.collect()) == planned
