"""Mixing sources to target weights along a time-varying curriculum, in DataFrame operations only.

Each source gets a target number of words. Its documents are laid end to end in a fixed shuffled order,
repeated as often as needed, until the target is reached. A schedule says how strongly each source is drawn in
each phase of the training; integrating it gives the source's cumulative demand, and inverting that demand
turns a document's place in its source into its position (0 to 1) in the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.text import WORD, saved
from bourse.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Relative draw in equal phases of the training, one row for each weight: light sources early, heavy ones late.
PHASES = ((3, 2, 1), (2, 2, 2), (1, 2, 3))
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among the sources by weight, none above ``max_repeats`` times its own size.

    The excess of capped sources is reshared by weight until no target is above its cap. With the sources
    ordered by cap per unit of weight, the capped ones come first, and the words per unit of weight that
    the others get is the largest share any suffix of that order would get.
    The windows have no partition key: this table has one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    slot = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_source = (by_source.withColumn("slot", slot)
                 .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("slot") + 1).cast("double"))
                 .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    rest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    onwards = rest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = rest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("cap").over(rest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - capped) / F.sum("weight").over(onwards)
    return (by_source.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "slot", "source_size", "target"))


def training_time(share: str, slot: str, phases: Sequence[Sequence[float]] = PHASES) -> str:
    """SQL text of the time at which a source of schedule row ``slot`` has given ``share`` of its words (both 0 to 1).

    The demand of a source grows linearly within a phase, so its inverse is one linear piece for each phase.
    """
    cases = []
    for row, rates in enumerate(phases):
        total, done = float(sum(rates)), 0.0
        for phase, rate in enumerate(rates):
            done += rate
            if rate:
                cases.append(f"WHEN {slot} % {len(phases)} = {row} AND {share} <= {done / total!r}D "
                             f"THEN ({phase + 1} - ({done / total!r}D - {share}) * {total / rate!r}D) / {len(rates)}")
    return f"CASE {' '.join(cases)} ELSE 1D END"


def mixing_plan(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                phases: Sequence[Sequence[float]] = PHASES, seed: int = 7, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """How often each document is taken and when: (doc_id, size, source_size, target, copies, taken, positions).

    A document's size is its number of words. A copy is taken if its middle lies within the source's target, so a
    source misses its target by half a document at most. ``positions`` lists the training positions of the copies.
    Documents without words (or with a NULL text) are never taken. A NULL source is a source of its own, the last.
    Rows that repeat a doc_id are planned one by one. The shuffled order depends on doc_id and ``seed`` only.

    Running sums are taken within (source, hash bucket), with the totals of earlier buckets added, so a source
    that holds most of the corpus is spread over many tasks.
    """
    sizes = saved(spark, docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order_key")), "sizes")
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of")
    rows = (sizes.join(F.broadcast(targets) if targets_are_few(sizes) else targets, sizes.source.eqNullSafe(targets["of"]))
            .withColumn("bucket", F.shiftrightunsigned("order_key", 64 - bucket_bits)))
    keyed = F.coalesce("of", F.lit("")), F.col("of").isNull()
    totals = (rows.groupBy(keyed[0].alias("name"), keyed[1].alias("unnamed"), F.col("bucket").alias("part"))
              .agg(F.sum("size").alias("part_size")))
    before = Window.partitionBy("name", "unnamed").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("carried", F.coalesce(F.sum("part_size").over(before), F.lit(0))).drop("part_size")
    within = (Window.partitionBy("of", "bucket").orderBy("order_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(totals, (keyed[0] == totals.name) & (keyed[1] == totals.unnamed) & (F.col("bucket") == totals.part)))
    time = training_time("((middle + copy * source_size) / target)", "slot", phases)
    return (rows.withColumn("middle", F.expr("carried + inner + size / 2"))
            .withColumn("copies", F.expr(f"""CASE WHEN size > 0 AND target > middle
                THEN least({max_repeats}, ceil((target - middle) / source_size)) ELSE 0 END""").cast("int"))
            .withColumn("positions", F.expr(f"""CASE WHEN copies > 0
                THEN transform(sequence(0, copies - 1), copy -> {time}) ELSE array() END"""))
            .select("doc_id", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken"), "positions"))


def targets_are_few(sizes: DataFrame, most: int = 10_000) -> bool:
    """Whether the table of sources is small enough to send to every task."""
    return sizes.select("source").distinct().limit(most + 1).count() <= most


def mix_sources(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it, with their own columns.

    ``training_position`` (0 to 1) is added, or replaced if the documents have it, because files don't keep the order of rows.
    """
    plan = (mixing_plan(spark, docs, **options).where("copies > 0").dropDuplicates(["doc_id"])
            .select(F.col("doc_id").alias("planned_id"), F.explode("positions").alias("training_position")))
    names = [name for name in docs.columns if name.lower() != "training_position"]
    kept = docs.select(F.struct(*(docs[name] for name in names)).alias("row"), docs["doc_id"].alias("own_id"))
    return (kept.join(plan, kept.own_id.eqNullSafe(plan.planned_id))
            .orderBy("training_position", "own_id").select("row.*", "training_position"))


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its size, its source's target and the words the mix takes, in training order."""
    plan = mixing_plan(spark, read_table(spark, root, "documents"))
    return plan.withColumn("first_position", F.get("positions", F.lit(0))).drop(
        "positions").orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
