"""From raw documents to tokenised training data: filter, de-duplicate, mix and encode.

Each stage takes (spark, docs, root) and returns a DataFrame. Rows with a NULL, empty or letterless text go in the first stage, and
repeated rows in the second. An empty table gives an empty result. ``run`` writes every stage's result as Parquet under the
session's checkpoint folder and hands it to the next, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse.llm import exact_dedup, language_id, merge_encoding, mixing, near_dedup
from bourse.llm.text import saved
from bourse.sources.tables import read_table


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose language can't be told: those without letters, or with no likely language.

    In a corpus without any language labels, only those without letters.
    """
    return language_id.drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest doc_id."""
    return exact_dedup.drop_exact_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words."""
    return near_dedup.drop_near_duplicates(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Draw the sources towards their target weights; a document may occur up to three times.

    The column ``training_position`` holds the training order. Documents without words are left out, and a NULL source is a source
    of its own.
    """
    return mixing.mix_sources(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text they decode to; sort by ``training_position`` for the training order."""
    return merge_encoding.encode_documents(docs, merge_encoding.read_model(), keep=["training_position"])


STAGES = [("language id", keep_languages), ("exact dedup", drop_copies), ("near dedup", drop_near_copies), ("source mixing", mix),
          ("piece encoding", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(spark, stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
