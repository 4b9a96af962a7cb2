"""Exact de-duplication of whole texts that stays even when one text makes up much of the corpus.

Texts are combined in three steps: within each task (partial aggregation), within salted digest groups, so
that the copies of one text are spread over several tasks, and across the salts. Every step groups by the
digest and by the full text, so two texts that merely share a digest are never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.text import id_and_text, saved
from bourse.sources.tables import read_table

SALTS = 16


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _combined(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct text: its digest, its largest doc_id and its number of rows."""
    salted = (rows.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size")))
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, digest=sha256_hex, salts: int = SALTS) -> DataFrame:
    """Assign every document to the group of its exact copies; the largest doc_id of a group stays.

    Returns (doc_id, keep_id, group_size, kept, digest), one row per input row. A NULL text counts as empty and
    all empty texts are copies of each other. Rows that repeat a doc_id with the same text count as copies, and
    all of them are reported as kept when that doc_id stays. An empty table gives an empty result.
    """
    rows = id_and_text(docs).withColumn("digest", digest(F.col("text")))
    by_digest = saved(spark, _combined(rows, salts).groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size"), F.count("*").alias("texts")), "copies")
    groups = by_digest.where("group_size > 1").withColumnRenamed("digest", "shared")
    members = rows.select("doc_id", "digest")
    found = members.join(groups, members.digest == groups.shared, "left")
    plain = found.where("texts IS NULL OR texts = 1").select(
        "doc_id", F.when(F.col("shared").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), "digest")
    clashing = by_digest.where("texts > 1").select(F.col("digest").alias("shared"))
    if not clashing.isEmpty():
        # different texts under one digest: their rows are matched by the text itself
        own = rows.join(clashing, rows.digest == clashing.shared, "left_semi")
        texts = _combined(own, salts).select(F.col("digest").alias("shared"), F.col("text").alias("same"), "keep_id", "size")
        plain = plain.unionByName(
            own.join(texts, (own.digest == texts.shared) & (own.text == texts.same))
            .select("doc_id", "keep_id", F.col("size").alias("group_size"), "digest"))
    return plain.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    stay = exact_duplicates(spark, docs).where("kept").select(F.col("doc_id").alias("stays"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]), "left_semi")


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with the copy that stays, the size of its group and the digest of its text."""
    return exact_duplicates(spark, read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATE_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
