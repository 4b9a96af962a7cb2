"""Near-duplicate detection: MinHash signatures joined through an inverted index of their coordinates.

Every document is posted under its coordinate values (coordinate number and minimum hash). Two documents whose word sets have
a Jaccard similarity of 0.8 agree on about 51 of 64 coordinates, and a pair must agree on at least 36 to be
considered (a true pair misses that about once in 200,000). Four things keep the posting lists short:

* Prefix: a pair that agrees on 36 of 64 values shares one of the 29 rarest values of either, so only those are posted.
* Size: such a pair differs by a factor of 1.25 in set size at most, so only sets of similar size share a list.
* Skip: the remaining lists are never merged. A posting carries one bit of each of 128 coordinate values, and the collisions
  of a pair are counted on those: at most 30 may differ (a true pair differs in 13 on average).
* Documents that are linked already are not compared again. Each list is first compared with one document (its centre), which
  links most of a large group, and later rounds take only lists that still hold several groups.

Every pair that passes is confirmed on the full word sets. The pairs of one list are confirmed together (in tiles of bounded
size), so a set travels once for each list and not once for each pair. What is left of long lists is compared inside the
tasks, which return links only: texts that are alike but under the threshold make many pairs there. Equal sets are merged
before all that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.components import connected_components
from bourse.llm.text import id_and_text, mix, saved, span_hashes, text_blocks, word_spans
from bourse.sources.tables import read_table

COORDINATES, MATCHES = 64, 36
SKETCH_BITS, SKETCH_DIFFERENCES = 128, 30
PERCENT = 80
CENTRE_ROUNDS = 2
#: A list is cut into blocks of about so many nodes, and of about so many shingles, whichever gives more blocks.
BLOCK, BLOCK_SHINGLES = 4096, 1 << 20
#: Lists of more nodes are compared inside the tasks, shorter ones by a join.
SHORT = 32
#: Whether two postings may be similar: by their sizes, and by the coordinates whose bits differ.
ALIKE = (f"100 * least({{0}}n_shingles, {{1}}n_shingles) >= {PERCENT} * greatest({{0}}n_shingles, {{1}}n_shingles) AND "
         f"bit_count({{0}}bits.low ^ {{1}}bits.low) + bit_count({{0}}bits.high ^ {{1}}bits.high) <= {SKETCH_DIFFERENCES}")
_SEEDS = np.random.default_rng(64).integers(0, 2**63, SKETCH_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of all texts, one text after the other, and where each text's begin."""
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, lower=True)
    counts = np.diff(first)
    shingles = words.copy()
    for i in range(1, width):
        shingles[: len(words) - i] = mix(shingles[: len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:])
    parts = []
    for at, count in zip(first[:-1].tolist(), counts.tolist()):
        if count >= width:
            own = shingles[at : at + count - width + 1]
            own.sort()
            parts.append(own[np.append(True, own[1:] != own[:-1])])
        elif count:
            value = words[at : at + 1]
            for word in words[at + 1 : at + count]:
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + word)
            parts.append(value ^ np.uint64(count))
        else:
            parts.append(words[:0])
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over each (non-empty) set, as 32-bit values."""
    found = np.empty((len(starts), SKETCH_BITS), np.uint32)
    for i, seed in enumerate(_SEEDS):
        found[:, i] = np.minimum.reduceat(((shingles ^ (seed >> np.uint64(7))) * seed) >> np.uint64(32), starts)
    return found


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, signature, bits) of every document; the last three are NULL for empty sets."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                shingles, starts = shingle_sets(data, offsets, width)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                ids: list = [None] * len(sizes)
                signs: list = [None] * len(sizes)
                bits: list = [None] * len(sizes)
                if len(full):
                    digest = np.stack([np.add.reduceat(mix(shingles * s), starts[full]) for s in _SEEDS[:2]], axis=1)
                    found = signatures(shingles, starts[full])
                    low, high = np.packbits((found & np.uint32(1)).astype(bool), axis=1).view(np.int64).T.tolist()
                    for i, own, sign, a, b in zip(full, digest, found[:, :COORDINATES], low, high):
                        ids[i], signs[i], bits[i] = own.tobytes(), sign.tobytes(), {"low": a, "high": b}
                yield pa.record_batch([batch.slice(first, len(sizes))["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                       pa.array(signs, pa.binary()), pa.array(bits, pa.struct([("low", pa.int64()), ("high", pa.int64())]))],
                                      ["doc_id", "n_shingles", "set_id", "signature", "bits"])

    return id_and_text(docs).mapInArrow(describe, "doc_id long, n_shingles long, set_id binary, signature binary, bits struct<low: bigint, high: bigint>")


def rare_postings(nodes: DataFrame) -> DataFrame:
    """(value, node, n_shingles, bits): each node under those of its 29 rarest coordinate values that another node shares.

    Set sizes are cut into steps of 1.25 and every four steps form a class with lists of its own. Nodes in the last step of a
    class are posted in the next one too, so two nodes at most one step apart always share a class.
    """

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            signs = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
            steps = np.floor(np.log(batch["n_shingles"].to_numpy()) / np.log(100 / PERCENT)).astype(np.int64)
            rows = np.append(np.arange(len(steps)), np.flatnonzero(steps % 4 == 3))
            classes = np.append(steps // 4, steps[steps % 4 == 3] // 4 + 1)
            keys = mix((signs[rows].astype(np.uint64) | places) + classes[:, None].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            columns = batch["node"].to_numpy()[rows], classes
            yield pa.record_batch([*(pa.array(np.repeat(column, COORDINATES)) for column in columns), pa.array(keys.view(np.int64).ravel())],
                                  ["node", "class", "value"])

    posted = nodes.select("node", "n_shingles", "signature").mapInArrow(values, "node long, class long, value long")
    shared = posted.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1").withColumnRenamed("value", "held")
    most = COORDINATES - MATCHES + 1
    prefix = (posted.join(shared, posted.value == shared.held).groupBy("node", "class")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("common"))
              # values that no other node has are the rarest and use up their places without being posted
              .select(F.col("node").alias("of"), F.expr(f"slice(common, 1, greatest(0, {most - COORDINATES} + size(common)))").alias("rare")))
    return (prefix.where("size(rare) > 0").join(nodes.select("node", "n_shingles", "bits"), F.col("of") == nodes.node)
            .select("node", "n_shingles", "bits", F.explode("rare.value").alias("value")))


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of ``pairs`` (a, b, tile) whose full sets have 100 * intersection >= 80 * union.

    Each tile receives the sets of its nodes once, before its pairs, and holds no more than two blocks of a list.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held = None, {}
        for batch in batches:
            tiles, first = batch["tile"].to_numpy(), batch["a"].to_numpy()
            asked = batch["b"].is_valid().to_numpy(zero_copy_only=False)
            second = batch["b"].fill_null(0).to_numpy()
            change = np.flatnonzero((tiles[1:] != tiles[:-1]) | (first[1:] != first[:-1]) | (asked[1:] != asked[:-1])) + 1
            kept = np.zeros(len(tiles), bool)
            for start, end in zip([0, *change.tolist()], [*change.tolist(), len(tiles)]):
                if tiles[start] != tile:
                    tile, held = tiles[start], {}
                if asked[start]:
                    left = held[first[start]]
                    others = [held[node] for node in second[start:end]]
                    sizes = np.array([len(other) for other in others])
                    right = np.concatenate(others)
                    same = left[np.minimum(np.searchsorted(left, right), len(left) - 1)] == right
                    both = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes) - sizes)
                    kept[start:end] = 100 * both >= PERCENT * (len(left) + sizes - both)
                else:
                    held[first[start]] = np.frombuffer(batch["shingles"][start].as_py(), np.uint64)
            yield pa.record_batch([pa.array(first[kept]), pa.array(second[kept])], ["a", "b"])

    needed = pairs.select("tile", F.explode(F.array("a", "b")).alias("a")).distinct()
    sent = needed.join(sets, needed.a == sets.node).select("tile", "a", F.lit(None).cast("long").alias("b"), "shingles")
    return (sent.unionByName(pairs.select("tile", "a", "b", F.lit(None).cast("binary").alias("shingles"))).repartition("tile")
            .sortWithinPartitions("tile", F.col("b").isNotNull(), "a").mapInArrow(check, "a long, b long"))


def full_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """(node, shingles) of the chosen documents."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                shingles, starts = shingle_sets(data, offsets, width)
                yield pa.record_batch([batch.slice(first, len(offsets) - 1)["doc_id"],
                                       pa.array([shingles[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())], ["node", "shingles"])

    texts = id_and_text(docs)
    return (texts.join(chosen.select("node").distinct(), texts.doc_id == F.col("node"), "left_semi")
            .mapInArrow(collect, "node long, shingles binary"))


def open_lists(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """(value, node, component): the postings of lists whose nodes aren't all linked yet."""
    known = groups.select(F.col("node").alias("member"), "component")
    placed = (postings.join(known, postings.node == known.member, "left")
              .select("value", "node", "n_shingles", "bits", F.coalesce("component", "node").alias("component")))
    several = (placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where("low < high").select(F.col("value").alias("open")))
    return placed.join(several, placed.value == several.open, "left_semi")


def in_blocks(lists: DataFrame) -> DataFrame:
    """``lists`` with the length and number of blocks of each list and every node's own block."""
    sizes = lists.groupBy("value").agg(F.count("*").alias("length"), F.expr(
        f"cast(ceil(greatest(count(*) / {BLOCK}, sum(n_shingles) / {BLOCK_SHINGLES})) as int)").alias("blocks")).withColumnRenamed("value", "of")
    return lists.join(sizes, lists.value == sizes.of).drop("of").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))


def in_tiles(cut: DataFrame) -> DataFrame:
    """Every node of ``cut`` once for each tile (value, i, j) in which its block meets another, or itself."""
    return (cut.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))


def in_one_tile(met: DataFrame, one: str, two: str, tile: list[str]) -> DataFrame:
    """(a, b, tile): each pair once, in the first of the tiles where it met."""
    return (met.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b"), F.xxhash64(*tile).alias("tile"))
            .groupBy("a", "b").agg(F.min("tile").alias("tile")))


def centre_pairs(lists: DataFrame, turn: int) -> DataFrame:
    """Each list's nodes paired with one of them, another one in each turn."""
    order = F.struct((F.xxhash64("node", F.lit(turn)) if turn else F.col("node")).alias("rank"), "node", "component", "n_shingles", "bits")
    centres = lists.groupBy("value").agg(F.min(order).alias("first")).select(F.col("value").alias("centred"), "first")
    cut = in_blocks(lists)
    met = cut.join(centres, cut.value == centres.centred).where(f"component != first.component AND {ALIKE.format('', 'first.')}")
    return in_one_tile(met, "node", "first.node", ["value", "own"])


def remaining_pairs(cut: DataFrame) -> DataFrame:
    """All pairs of differently grouped nodes of each list."""
    tiles = in_tiles(cut).select("value", "own", "i", "j", F.struct("node", "component", "n_shingles", "bits").alias("x"))
    left, right = tiles.where("own = i").drop("own"), tiles.where("own = j").drop("own").withColumnRenamed("x", "y")
    met = left.join(right, ["value", "i", "j"]).where(f"x.component != y.component AND (i < j OR x.node < y.node) AND {ALIKE.format('x.', 'y.')}")
    return in_one_tile(met, "x.node", "y.node", ["value", "i", "j"])


def links_in_tile(tile: pa.Table) -> pa.Table:
    """The links (a, b) between differently grouped nodes of one tile, but for those that follow from other links of it.

    Nodes that share several lists are compared in one of them, which a hash of the two nodes picks.
    """
    tile = tile.sort_by("own")
    node, component, sizes, low, high, own = (tile[name].to_numpy() for name in ("node", "component", "n_shingles", "low", "high", "own"))
    component = component.copy()
    low, high = low.view(np.uint64), high.view(np.uint64)  # of negative numbers, numpy counts the bits of the absolute value
    here = np.int64(tile["value"][0].as_py())
    within = tile["i"][0] == tile["j"][0]
    left = len(node) if within else int(np.searchsorted(own, own[0], "right"))
    shingles = np.unique(np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    in_set = np.zeros(len(shingles), bool)
    posted = tile["posted"].to_pylist()
    lists = np.zeros((len(node), 1 + max(map(len, posted))), np.int64)  # padded with 0, at least once
    for row, values in zip(lists, posted):
        row[: len(values)] = values
    names, codes = np.unique(lists, return_inverse=True)
    codes = codes.reshape(lists.shape)
    in_list = np.zeros(len(names), bool)
    spread = mix(node.astype(np.uint64)).view(np.int64)
    found: list[tuple[int, int]] = []
    for a in range(left):
        others = np.arange(a + 1 if within else left, len(node))
        others = others[(component[others] != component[a])
                        & (100 * np.minimum(sizes[others], sizes[a]) >= PERCENT * np.maximum(sizes[others], sizes[a]))]
        others = others[np.bitwise_count(low[others] ^ low[a]).astype(int) + np.bitwise_count(high[others] ^ high[a]) <= SKETCH_DIFFERENCES]
        in_list[codes[a]] = True
        pair = spread[others] ^ spread[a]
        shared = in_list[codes[others]] & (lists[others] != 0)
        picked = np.where(shared, lists[others] ^ pair[:, None], np.iinfo(np.int64).max).min(axis=1)
        in_list[codes[a]] = False
        others = others[picked == here ^ pair]
        if len(others):
            own_shingles = shingles[starts[a] : starts[a] + sizes[a]]
            in_set[own_shingles] = True
            ends = np.cumsum(sizes[others])
            firsts = ends - sizes[others]
            both = np.add.reduceat(in_set[shingles[np.arange(ends[-1]) + np.repeat(starts[others] - firsts, sizes[others])]].astype(np.int64), firsts)
            in_set[own_shingles] = False
            for b in others[100 * both >= PERCENT * (sizes[a] + sizes[others] - both)]:
                if component[a] != component[b]:
                    found.append((node[a], node[b]))
                    component[component == component[b]] = component[a]
    return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def links_in_tiles(cut: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all nodes of ``cut`` that are similar and share a list. No pair of nodes becomes a row."""
    posted = cut.groupBy("node").agg(F.collect_list("value").alias("posted")).withColumnRenamed("node", "holder")
    held = sets.join(posted, sets.node == posted.holder).select("holder", "posted", "shingles")
    tiles = in_tiles(cut).select("value", "i", "j", "own", "node", "component", "n_shingles", "bits.low", "bits.high")
    return tiles.join(held, tiles.node == held.holder).drop("holder").groupBy("value", "i", "j").applyInArrow(links_in_tile, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5) -> DataFrame:
    """Group the documents that are linked, directly or through others, by a Jaccard similarity of 0.8 or more.

    A document's set holds its distinct runs of ``width`` words, with A-Z in lower case; a shorter text is one run. Returns
    (doc_id, n_shingles, component_id, kept), one row per input row: component_id is the smallest doc_id of the
    group, and that document is kept. Documents without words (or with a NULL text) are linked with nothing. Rows that
    repeat a doc_id are expected to repeat its text too. An empty table gives an empty result.
    """
    described = saved(spark, describe_sets(docs, width), "sets")
    nodes = saved(spark, described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.min("signature").alias("signature"), F.min("n_shingles").alias("n_shingles"), F.min("bits").alias("bits")), "nodes")
    postings = saved(spark, rare_postings(nodes), "postings")
    sets = saved(spark, full_sets(docs, postings, width), "full-sets")
    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "node long, component long")
    for turn in range(CENTRE_ROUNDS + 1):
        lists = saved(spark, open_lists(postings, groups), "lists")
        if lists.isEmpty():
            break
        if turn < CENTRE_ROUNDS:
            found = confirmed(saved(spark, centre_pairs(lists, turn), "pairs"), sets)
        else:
            cut = in_blocks(lists)
            short = saved(spark, remaining_pairs(cut.where(f"length <= {SHORT}")), "pairs")
            found = confirmed(short, sets).unionByName(links_in_tiles(cut.where(f"length > {SHORT}"), sets))
        found = saved(spark, found, "links")
        if not found.isEmpty():
            links = links.unionByName(found)
            groups = connected_components(spark, links)
    members = nodes.join(groups.withColumnRenamed("node", "member"), nodes.node == F.col("member"), "left").select(
        F.col("set_id").alias("of"), F.coalesce("component", "node").alias("component"))
    return described.join(members, described.set_id == members.of, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group, with all its columns."""
    stay = near_duplicates(spark, docs).where("kept").select(F.col("doc_id").alias("stays"))
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["stays"]), "left_semi")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its group of near-duplicates by pairs of words."""
    return near_duplicates(spark, read_table(spark, root, "documents"), width=2)
