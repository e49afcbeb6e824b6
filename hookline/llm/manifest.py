"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are leaves, in the order of their ids within a group. Two consecutive nodes at a time
become one until one is left; the roots of the groups are joined in the same way. Builders own
aligned blocks of leaves and append each node to a log when it is complete, that is in
postorder. A node's place in such a log follows from the sizes of the subtrees before it, so
a proof finds its siblings by position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.operators.ordering import ranked
from hookline.session import materialize

#: A builder's block holds 2 ** BLOCK_HEIGHT leaves.
BLOCK_HEIGHT = 10
#: Characters of a digest.
SIZE = 64


class Manifest(NamedTuple):
    """``leaves``: id, tree (the group), place and leaf digest of every row. ``trees``: the logs
    of the groups' trees, lowest tier first. ``groups``: tree, its place among the groups and
    its root. ``top``: the logs of the tree over the groups. ``root``: the digest of all (null without rows)."""
    leaves: DataFrame
    trees: list[DataFrame]
    groups: DataFrame
    top: list[DataFrame]
    root: str | None


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null is ``-``."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined(*digests: str) -> str:
    """The digest of a node over its children's digests."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def postorder_log(leaves: list[str], height: int) -> list[str]:
    """All nodes over ``leaves`` in the order in which they are completed; the root comes last."""
    log, waiting = [], {}
    for place, node in enumerate(leaves):
        log.append(node)
        level = 0
        while place >> level & 1:
            node = joined(waiting.pop(level), node)
            log.append(node)
            level += 1
        waiting[level] = node
    edge = []
    for level in range(height if len(leaves) < 1 << height else 0):
        pair = [waiting[level]] if len(leaves) >> level & 1 else []
        if pair or edge:
            edge = [joined(*pair, *edge)]
            log += edge
    return log


def log_position(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of a level: the complete subtrees before it, then its own."""
    start = index << level
    own = min(1 << level, leaves - start)
    return 2 * start - start.bit_count() + sum(-(-own >> i) for i in range(level + 1)) - 1


def proofs_of_block(log: str, leaves: int, height: int, above: str = "") -> list[str]:
    """The proof of each leaf of a block: for each level up to the root ``<`` or ``>`` and the
    digest of the sibling on that side, or ``=`` without one. ``above`` is that of the block's root."""
    paths = [above]
    for level in reversed(range(height)):
        nodes = -(-leaves >> level)
        steps = []
        for node in range(nodes):
            sibling = node ^ 1
            at = SIZE * log_position(level, sibling, leaves) if sibling < nodes else None
            steps.append("=" if at is None else "<>"[sibling > node] + log[at:at + SIZE])
        paths = [step + paths[node >> 1] for node, step in enumerate(steps)]
    return paths


def fold(leaf: str, proof: str) -> str:
    """The root that follows from a leaf and its proof."""
    at = 0
    while at < len(proof):
        side, sibling = proof[at], proof[at + 1:at + 1 + SIZE]
        if side == "=":
            leaf, at = joined(leaf), at + 1
        else:
            leaf = joined(sibling, leaf) if side == "<" else joined(leaf, sibling)
            at += 1 + SIZE
    return leaf


@F.pandas_udf(T.StringType())
def _log(leaves: pd.Series, heights: pd.Series) -> pd.Series:
    cut = ([text[i:i + SIZE] for i in range(0, len(text), SIZE)] for text in leaves)
    return pd.Series(["".join(postorder_log(own, height)) for own, height in zip(cut, heights)], dtype=object)


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """Logs over ``nodes`` (tree, place, node), then over the roots of their blocks, until every
    tree has one block. Columns: tree, block, leaves (how many), height, log and its last node, ``root``.

    Only a tree's single block may be lower than the others."""
    low = F.when(F.col("leaves") == 1, 0).otherwise(F.length(F.bin(F.col("leaves") - 1)))
    tiers = []
    while True:
        block = F.shiftright("place", BLOCK_HEIGHT).alias("block")
        own = F.transform(F.array_sort(F.collect_list(F.struct("place", "node"))), lambda x: x["node"])
        logs = (nodes.groupBy("tree", block).agg(F.count("*").cast("int").alias("leaves"), F.array_join(own, "").alias("own"))
                .withColumn("height", F.when(F.col("block") > 0, BLOCK_HEIGHT).otherwise(low))
                .select("tree", "block", "leaves", "height", _log("own", "height").alias("log")))
        tiers.append(materialize(logs.withColumn("root", F.expr(f"right(log, {SIZE})"))))
        if tiers[-1].where("block > 0").isEmpty():
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("node"))


def build_manifest(rows: DataFrame, columns: list[str], id_column: str, group: str) -> Manifest:
    """Build the trees over ``rows``; ``columns`` enter the digests.

    Groups come in the order of their UTF-8 bytes, null first. Rows that share an id, and those
    without one, come in the order of their digests. Only ids, groups and digests are shuffled.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = ranked(rows.select(F.col(f"`{id_column}`").alias("id"), tree.alias("tree"), row_digest(columns).alias("node")),
                    [F.col("tree"), F.col("id").asc_nulls_first(), F.col("node")])
    first = leaves.groupBy("tree").agg(F.min("_rank").alias("first"))
    leaves = materialize(leaves.join(first, "tree").select("id", "tree", (F.col("_rank") - F.col("first")).alias("place"), "node"))
    trees = _tiers(leaves)
    groups = materialize(ranked(trees[-1].select("tree", "root"), [F.col("tree")]).select(
        "tree", (F.col("_rank") - 1).alias("place"), F.col("root")))
    top = _tiers(groups.select(F.lit("").alias("tree"), "place", F.col("root").alias("node")))
    last = top[-1].select("root").first()
    return Manifest(leaves, trees, groups, top, last and last["root"])


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the leaves below ``tiers`` (tree, place, proof) from those of the blocks above."""
    @F.pandas_udf("array<string>")
    def proofs(log: pd.Series, leaves: pd.Series, height: pd.Series, proof: pd.Series) -> pd.Series:
        return pd.Series(list(map(proofs_of_block, log, leaves, height, proof)), dtype=object)

    for tier in reversed(tiers):
        above = materialize(tier.join(above.withColumnRenamed("place", "block"), ["tree", "block"]).select(
            "tree", F.posexplode(proofs("log", "leaves", "height", "proof")).alias("at", "proof"), "block").select(
            "tree", (F.shiftleft("block", BLOCK_HEIGHT) + F.col("at")).alias("place"), "proof"))
    return above


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            proofs = proofs_of_block(row["log"], row["leaves"], row["height"], row["proof"])
            rows = [own | {"subroot": row["subroot"], "root": row["root"], "proof": proof,
                           "folded_root": own["now"] and fold(own["now"], proof)}
                    for own, proof in zip(row["own"], proofs)]
            yield pa.RecordBatch.from_pylist(rows, _CHECKED)


_CHECKED = pa.schema([("id", pa.int64()), *[(c, pa.string()) for c in (
    "leaf", "subroot", "root", "proof", "folded_root")]])


def verify_rows(manifest: Manifest, rows: DataFrame, columns: list[str], id_column: str) -> DataFrame:
    """Hold the present ``rows`` of a dataset against its manifest.

    Returns for each row of the manifest: id (whole numbers), leaf, subroot (of its group), root,
    proof, folded_root (from the present row and the proof) and ``verified``, whether that is the
    root. The present row is one with the same id: an unchanged one if there is any, else that of
    the lowest digest; a missing one gives null and false.
    """
    present = rows.select(F.col(f"`{id_column}`").alias("same_id"), row_digest(columns).alias("now"))
    whole = present.distinct().select("same_id", F.col("now").alias("same"))
    changed = present.groupBy("same_id").agg(F.min("now").alias("now"))
    leaves = manifest.leaves
    held = leaves.join(whole, leaves["id"].eqNullSafe(whole["same_id"]) & (leaves["node"] == whole["same"]), "left").drop("same_id")
    held = held.join(changed, held["id"].eqNullSafe(changed["same_id"]), "left").select(
        "tree", F.shiftright("place", BLOCK_HEIGHT).alias("block"),
        F.struct("place", "id", F.col("node").alias("leaf"), F.coalesce("same", "now").alias("now")).alias("own"))
    held = held.groupBy("tree", "block").agg(F.array_sort(F.collect_list("own")).alias("own"))

    spark = rows.sparkSession
    top = _descend(manifest.top, spark.createDataFrame([("", 0, "")], "tree string, place long, proof string"))
    groups = manifest.groups.withColumnRenamed("root", "subroot").join(top.select("place", "proof"), "place")
    above = _descend(manifest.trees[1:], groups.select("tree", F.lit(0).cast("long").alias("place"), "proof"))
    blocks = (manifest.trees[0].drop("root").join(above.withColumnRenamed("place", "block"), ["tree", "block"])
              .join(groups.select("tree", "subroot"), "tree").join(held, ["tree", "block"])
              .withColumn("root", F.lit(manifest.root)))
    found = blocks.mapInArrow(_checked, "id long, leaf string, subroot string, root string, proof string, folded_root string")
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's siblings, from the leaf up."""
    return F.sha2(F.translate(proof, "<>=", ""), 256)
