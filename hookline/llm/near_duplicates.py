"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders a document's shingles; the smallest ``SKETCH`` hashes are its
sketch. Inverted lists of retained values bring documents together, the sketch of a pair's
union estimates its overlap, and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.llm.components import connected_components
from hookline.llm.routing import with_match_flag
from hookline.llm.words import list_array, text_slices, window_hashes, word_hashes
from hookline.session import materialize

#: Hashes kept of each document.
SKETCH = 32
#: A pair as similar as 0.8 shares at least this many values of its union's sketch but for
#: one pair in a million (binomial tail); the filter passes what shares as many.
SHARED = 14
#: Bits of the outline of a sketch, in words of 64.
OUTLINE = 256
#: Nodes of lists longer than this are compared in blocks, those of shorter ones pair by pair.
LONG_LIST = 64
#: Nodes, and shingles of all of them together, that make up a block.
BLOCK_NODES, BLOCK_SHINGLES = 256, 400_000


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a UTF-8 text's shingles of ``width`` words, A-Z lower-cased.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or b"").lower().split()
    return np.unique(window_hashes(word_hashes(words), min(width, len(words) or 1)).view(np.int64))


def _set_id(values: np.ndarray) -> int | None:
    """Hash that stands for a whole set; None for the empty one."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())))) if len(values) else None


def outline(sketch: np.ndarray) -> np.ndarray:
    """A bitmap with one bit set for each value of a sketch; values may share a bit."""
    held = np.zeros(OUTLINE, np.uint8)
    held[sketch & (OUTLINE - 1)] = 1
    return np.packbits(held).view(np.int64)


def shingle_sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, set_id (hash of the whole set; null if it is empty), sketch and outline."""

    @F.arrow_udf("n_shingles long, set_id long, sketch array<long>, outline array<long>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            sets = [shingles(t, width) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64()),
                 list_array([s[:SKETCH] for s in sets]), list_array([outline(s[:SKETCH]) for s in sets])],
                ["n_shingles", "set_id", "sketch", "outline"])

    return docs.select("doc_id", sketched(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and its whole ``shingles`` for the wanted nodes (columns node, doc_id)."""

    @F.arrow_udf("node long, shingles array<long>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            sets = [shingles(t, width) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array(map(_set_id, sets), pa.int64()), list_array(sets)], ["node", "shingles"])

    # Spark copies a deterministic function into the null filter of the join below, which hashes every text
    # of the corpus once more and keeps a second Python worker busy in each task.
    whole = whole.asNondeterministic()
    near = with_match_flag(docs.select("doc_id", "text"), F.col("doc_id"), wanted.select("doc_id"), "near")
    return (near.where("near and text is not null").select(whole(F.col("text").cast("binary")).alias("s")).select("s.*")
            .join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]))


def _lists(nodes: DataFrame, percent: int) -> DataFrame:
    """Inverted lists: rows (value, node, and what ``_may_match`` looks at) such that any two
    nodes that can be similar enough share a value.

    Similar nodes share ``SHARED`` retained values, so they also share one when each node
    leaves out ``SHARED - 1`` of its values. It leaves out those found in the most
    documents, which keeps common shingles from forming long lists. A node that shares fewer
    values with all others together is similar to none. A set of fewer shingles is kept whole,
    and the same holds with its own least overlap.
    """
    entries = nodes.select("node", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    counts = entries.groupBy("value").count().where("count > 1")
    least = F.when(F.col("held") < SKETCH, F.least(F.ceil(F.col("held") * percent / 100), F.lit(SHARED))
                   ).otherwise(SHARED)
    rare_first = (entries.join(counts, "value").groupBy("node", "held")
                  .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("common"))
                  .where(F.size("common") >= least)
                  .withColumn("room", F.size("common") - least + 1))
    return (rare_first.where("room > 0").join(nodes.select("node", "n_shingles", "outline"), "node")
            .select("node", "held", "n_shingles", "outline",
                    F.explode(F.slice("common", F.lit(1), F.col("room").cast("int"))).alias("c"))
            .select("c.value", "node", "held", "n_shingles", "outline"))


def _rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (value, node) over the rarest shingles of whole sets.

    A set of n shingles shares ``percent`` of them with any similar set, so among its n less that
    many, plus one, rarest shingles there is one of the other's rarest. What many texts take from
    a common template is not among these and brings none of them together.
    """
    entries = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    counts = entries.groupBy("value").count().where("count > 1")
    rare_first = (entries.join(counts, "value").groupBy("node", "n")
                  .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("common"))
                  .withColumn("room", F.size("common") - F.ceil(F.col("n") * percent / 100) + 1))
    return rare_first.where("room > 0").select("node", F.explode(F.slice("common", F.lit(1), F.col("room").cast("int"))).alias("c")).select(
        "c.value", "node")


def _side(lists: DataFrame, k: str, *more: str) -> DataFrame:
    """Inverted lists with the node as column ``k`` and its other columns marked with it."""
    return lists.select("value", F.col("node").alias(k), *[
        F.col(c).alias(f"{c}_{k}") for c in ("held", "n_shingles", "outline", *more)])


def _sizes_fit(percent: int) -> Column:
    """Whether the set sizes of the nodes a and b allow them to be similar enough."""
    return F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent


def _may_match(percent: int) -> Column:
    """Whether sizes and outlines allow the nodes a and b to be similar enough.

    Every bit that only one outline has stands for a value that only one sketch has, so the
    differing bits bound from above how many values are shared.
    """
    differing = sum((F.bit_count(F.col("outline_a")[i].bitwiseXOR(F.col("outline_b")[i])) for i in range(OUTLINE // 64)),
                    F.lit(0))
    least = F.least(F.lit(SHARED), F.floor(F.greatest("held_a", "held_b") * percent / 100))
    return _sizes_fit(percent) & (F.col("held_a") + F.col("held_b") - differing >= 2 * least)


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and sketches allow them to be similar enough."""
    side = lambda k: nodes.select(*[F.col(c).alias(f"{c}_{k}") for c in ("sketch", "n_shingles")], F.col("node").alias(k))
    # Both sketches hold every member of the union's sketch that both sets have.
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(_sizes_fit(percent))
            .where(common >= F.least(F.lit(SHARED), F.floor(F.size(union) * percent / 100)))
            .select("a", "b"))


def _similar(sets: DataFrame, likely: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets overlap enough."""
    side = lambda k: sets.select(F.col("node").alias(k), F.col("shingles").alias(f"shingles_{k}"))
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (likely.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", both.alias("both"), (F.size("shingles_a") + F.size("shingles_b")).alias("sum"))
            .where(F.col("both") * 100 >= (F.col("sum") - F.col("both")) * percent).select("a", "b"))


def links_of_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) between the nodes of two blocks, or within one if ``second`` is never true.

    ``rows`` has node, part, second and shingles. Nodes of one part are linked already and
    not compared; a node gets one link to each other part that it is similar to.
    """
    left = rows[~rows["second"]]
    right = rows[rows["second"]] if rows["second"].any() else left
    sizes = right["shingles"].map(len).to_numpy()
    starts = np.concatenate([[0], sizes.cumsum()[:-1]])
    known, codes = np.unique(np.concatenate(right["shingles"].to_list()), return_inverse=True)
    nodes, parts = right["node"].to_numpy(), right["part"].to_numpy()
    found = []
    for node, part, values in zip(left["node"], left["part"], left["shingles"]):
        held = np.zeros(len(known), np.int32)
        at = np.minimum(np.searchsorted(known, values), len(known) - 1)
        held[at[known[at] == values]] = 1
        both = np.add.reduceat(held[codes], starts)
        near = np.flatnonzero((both * 100 >= (len(values) + sizes - both) * percent) & (parts != part))
        found += [(node, nodes[i]) for i in near[np.unique(parts[near], return_index=True)[1]]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _links_in_long_lists(sets: DataFrame, lists: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of different parts that meet in long lists.

    ``lists`` has value, node, n_shingles, part, component (null for a node without a link) and n, the
    length of the list. Nodes are put in blocks of bounded size, by component or else by
    their longest list. Blocks that meet in a list are compared as a whole inside one task,
    so no row is made for a pair that turns out not to be similar.
    """
    homes = (lists.groupBy("node", "part", "component")
             .agg(F.max_by("value", F.struct("n", "value")).alias("home"), F.first("n_shingles").alias("n_shingles"))
             .withColumn("home", F.coalesce("component", "home")))
    blocks = homes.groupBy("home").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_NODES, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = materialize(homes.join(blocks, "home").select(
        "node", "part", "component",
        F.xxhash64("home", F.col("component").isNull(), F.pmod(F.xxhash64("node"), "blocks")).alias("block")))
    met = lists.select("value", "node").join(placed, "node").select("value", "block", "component").distinct()
    pairs = materialize(
        met.select("value", F.col("block").alias("low"), F.col("component").alias("of_low"))
        .join(met.select("value", F.col("block").alias("high"), F.col("component").alias("of_high")), "value")
        .where("low <= high and coalesce(of_low <> of_high, true)").select("low", "high").distinct())
    sets = materialize(placed.select("node", "part", "block").join(
        with_match_flag(sets, F.col("node"), placed.select("node"), "near").where("near").drop("near"), "node"))
    rows = (pairs.join(sets, F.col("low") == F.col("block")).withColumn("second", F.lit(False))
            .unionByName(pairs.where("low < high").join(sets, F.col("high") == F.col("block"))
                         .withColumn("second", F.lit(True))))
    return (rows.select("low", "high", "node", "part", "second", "shingles").groupBy("low", "high")
            .applyInPandas(lambda block: links_of_block(block, percent), "a long, b long"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct pairs of two different nodes as columns a < b."""
    first, second = pairs.columns
    return pairs.where(F.col(first) != F.col(second)).select(
        F.least(first, second).alias("a"), F.greatest(first, second).alias("b")).distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node"))


def find_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets whose Jaccard similarity is ``percent`` or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept
    (whether that is the document itself), one row per input row. Texts without words are
    linked with nothing. A null doc_id never names a group. Rows that share a doc_id are
    compared as documents of their own.

    Equal sets meet first in one pre-aggregated group. In a list, every node is compared with two
    hubs. Linked nodes then count as one component, and only nodes of different components are
    compared with each other. Those of long lists meet again in lists of the rarest shingles of
    their whole sets, and in blocks where such a list is long too. So a large group of near copies,
    or of texts from one template, costs a few comparisons per text, and no link is lost.
    """
    marked = materialize(shingle_sketches(docs, width))
    nodes = materialize(
        marked.where("set_id is not null").groupBy(F.col("set_id").alias("node"))
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
             F.first("sketch").alias("sketch"), F.first("outline").alias("outline")))
    lists = materialize(_lists(nodes, percent))

    def sets_of(*wanted: DataFrame) -> DataFrame:
        every = reduce(DataFrame.unionByName, wanted)
        return materialize(_full_sets(docs, nodes.join(every, "node", "left_semi"), width))

    entry = F.struct("node", "held", "n_shingles", "outline")
    hubs = lists.groupBy("value").agg(F.array_distinct(F.array(
        F.min_by(entry, "node"), F.min_by(entry, F.xxhash64("node", "value")))).alias("hubs")).select(
        "value", F.explode("hubs").alias("hub")).select("value", "hub.*")
    likely = materialize(_likely(_ordered(
        _side(lists, "a").join(_side(hubs, "b"), "value").where(_may_match(percent)).select("a", "b")), nodes, percent))
    edges = materialize(_similar(sets_of(_ends(likely)), likely, percent))
    parts = lists.join(connected_components(edges), "node", "left").withColumn("part", F.coalesce("component", "node"))
    mixed = parts.groupBy("value").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    left = materialize(parts.join(mixed.where("low < high").select("value", "n"), "value"))
    short, long = left.where(F.col("n") <= LONG_LIST), left.where(F.col("n") > LONG_LIST)
    pairs = (_side(short, "a", "part").join(_side(short, "b", "part"), "value")
             .where(F.col("part_a") < F.col("part_b")).where(_may_match(percent)).select("a", "b"))
    likely = materialize(_likely(_ordered(pairs), nodes, percent))
    sets = sets_of(_ends(likely), long.select("node"))
    edges = edges.unionByName(_similar(sets, likely, percent))

    met = long.groupBy("node", "part", "component", "n_shingles").agg(F.lit(0).alias("_")).drop("_")
    of_met = with_match_flag(sets, F.col("node"), met.select("node"), "near").where("near").drop("near").join(met.select("node"), "node", "left_semi")
    rare = _rare_lists(of_met, percent).join(met, "node")
    mixed = rare.groupBy("value").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
    rare = materialize(rare.join(mixed.where("low < high").select("value", "n"), "value"))
    side = lambda k: rare.where(F.col("n") <= LONG_LIST).select("value", *[F.col(c).alias(f"{c}_{k}") for c in ("part", "n_shingles")], F.col("node").alias(k))
    pairs = _ordered(side("a").join(side("b"), "value").where(F.col("part_a") < F.col("part_b")).where(_sizes_fit(percent)).select("a", "b"))
    edges = edges.unionByName(_similar(sets, materialize(_likely(pairs, nodes, percent)), percent)).unionByName(
        _links_in_long_lists(sets, rare.where(F.col("n") > LONG_LIST), percent))
    components = connected_components(edges)

    named = nodes.select("node", "doc_id").join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_set = named.join(names, "component").select(F.col("node").alias("set_id"), "component_id")
    return (marked.join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
