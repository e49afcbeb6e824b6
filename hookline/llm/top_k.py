"""Exact search for the vectors with the highest inner products.

Branch and bound over columns: candidates lie in blocks that store one dimension after the
other. Products are summed a few dimensions at a time. What the dimensions left can add at most,
the product of the norms left, rules candidates out; the others are packed together before the
next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries and of candidates, queries searched at once, dimensions summed at once.
QUERY_BLOCK, CANDIDATE_BLOCK, SEARCHED, SUMMED = 8192, 4096, 512, 16
#: Survivors are packed once less than this share is left.
PACKED = 0.25

_BLOCK = pa.schema([("ids", pa.binary()), ("keys", pa.binary()), ("vectors", pa.binary())])
_FOUND = pa.schema([("query_id", pa.int64()), ("query_key", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _by_dimension(vectors: pa.Array) -> np.ndarray:
    """Vectors as an array with a row for each dimension; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    held = np.zeros((len(lengths), max(lengths, default=0)))
    held[np.arange(held.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(held.T)


def _packed(ids: pa.Array, keys: pa.Array, vectors: pa.Array) -> dict:
    values = _by_dimension(vectors)
    if np.abs(values).max(initial=0) < 1 << 24:
        values = values.astype(np.float32)  # whole numbers below 2 ** 24 stay as they are
    return {"ids": ids.to_numpy(zero_copy_only=False).tobytes(), "keys": keys.to_numpy(zero_copy_only=False).tobytes(),
            "vectors": values.dtype.char.encode() + values.tobytes()}


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors[1:], vectors[:1].decode()).reshape(-1, len(ids))


def _candidate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), CANDIDATE_BLOCK):
            part = batch.slice(start, CANDIDATE_BLOCK)
            yield pa.RecordBatch.from_pylist([_packed(part["id"], part["key"], part["vector"])], _BLOCK)


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _BLOCK.insert(0, pa.field("block", pa.int64()))
    for batch in batches:
        for block, own in zip(batch["block"].to_pylist(), batch["own"]):
            rows = own.values
            yield pa.RecordBatch.from_pylist([{"block": block} | _packed(*[rows.field(c) for c in ("id", "key", "vector")])], schema)


def _norms_left(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector over its dimensions from a place on; a row for each place."""
    squares = np.vstack([vectors.astype(float) ** 2, np.zeros(vectors.shape[1])])
    return np.sqrt(squares[::-1].cumsum(axis=0)[::-1])


def best_of_block(queries: np.ndarray, own_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                  least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs that may be among the ``k`` best of a query: its place, the candidate's place, the score.

    ``queries`` and ``candidates`` have a row for each dimension; ``least`` is the score that a
    query's pairs must reach. Candidates with the query's own id are left out.
    """
    dims = min(len(queries), len(candidates))
    order = np.argsort(-(queries[:dims].astype(float) ** 2).sum(axis=1), kind="stable")
    queries, candidates = queries[order], candidates[order]
    query_left, left = _norms_left(queries), _norms_left(candidates)
    exact = query_left[0].max(initial=0) * left[0].max(initial=0) < 1 << 24
    kind = np.float32 if exact else np.float64
    queries, candidates = queries.astype(kind, copy=False), candidates.astype(kind, copy=False)

    scores, pairs = np.zeros((queries.shape[1], len(ids)), kind), None
    for start in range(0, dims, SUMMED):
        end = min(start + SUMMED, dims)
        if pairs is None:
            scores += queries[start:end].T @ candidates[start:end]
            most = scores + query_left[end][:, None].astype(kind) * (left[end] * 1.00001 + 1e-6).astype(kind)
            alive = most >= least[:, None]
            if np.count_nonzero(alive) < PACKED * alive.size:
                pairs = np.nonzero(alive)
                scores = scores[pairs]
        else:
            one, other = pairs
            for row in range(start, end):
                scores += queries[row][one] * candidates[row][other]
            alive = scores + query_left[end][one] * (left[end][other] * 1.00001 + 1e-6) >= least[one]
            pairs, scores = (one[alive], other[alive]), scores[alive]
    if pairs is None:
        scores[own_ids[:, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        pairs = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        scores = scores[pairs]
    one, other = pairs
    own = own_ids[one] == ids[other]
    return one[~own], other[~own], scores[~own].astype(float)


class Best:
    """The ``k`` best candidates so far of every query in a block, ties going to the smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, keys: np.ndarray, k: int):
        self.queries, self.ids, self.keys, self.k = queries, ids, keys, k
        self.least = np.full(len(ids), -np.inf)
        self.place = self.found = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def search(self, candidates: np.ndarray, ids: np.ndarray) -> None:
        parts = []
        for start in range(0, len(self.ids), SEARCHED):
            own = slice(start, start + SEARCHED)
            one, other, scores = best_of_block(self.queries[:, own], self.ids[own], candidates, ids, self.least[own], self.k)
            parts.append((one + start, ids[other], scores))
        place, found, scores = (np.concatenate(x) for x in zip((self.place, self.found, self.scores), *parts))
        order = np.lexsort((found, -scores, place))
        place, found, scores = place[order], found[order], scores[order]
        first = np.searchsorted(place, np.arange(len(self.ids)))
        rank = np.arange(len(place)) - first[place]
        self.least[place[rank == self.k - 1]] = scores[rank == self.k - 1]
        keep = rank < self.k
        self.place, self.found, self.scores = place[keep], found[keep], scores[keep]

    def batch(self) -> pa.RecordBatch:
        limit = float(1 << 62)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            self.ids[self.place], self.keys[self.place], self.found,
            np.clip(self.scores, -limit, limit).astype(np.int64))], schema=_FOUND)


def find_top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product with each query, best first.

    Both tables have ``id`` (whole numbers) and ``vector`` (whole numbers, as doubles); other
    columns are ignored. Rows with a null id, vector or component or one that isn't finite take
    no part; a shorter vector counts as ending in zeros. Candidates with the query's id are left
    out, ties go to the smaller id, and a repeated query row is answered once. Returns query_id,
    rank (from 1), vec_id and score, which is exact below 2 ** 53. Every block of queries meets
    every block of candidates, in separate tasks; no table is broadcast.
    """
    spark = candidates.sparkSession
    fit = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    candidates, queries = (t.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
                           .where(fit).withColumn("key", F.xxhash64("vector")) for t in (candidates, queries))
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    n_slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // n_blocks)

    packed = "ids binary, keys binary, vectors binary"
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = (queries.distinct().groupBy(F.pmod(F.xxhash64("id", "key"), F.lit(n_blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "key", "vector")).alias("own")).mapInArrow(_query_blocks, f"block long, {packed}")
             .select(F.col("block").cast("int").alias("block"), F.struct("ids", "keys", "vectors").alias("asked"), every(n_slices).alias("slice")))
    given = (candidates.mapInArrow(_candidate_blocks, packed)
             .select(F.struct("ids", "vectors").alias("given"), F.pmod(F.xxhash64("ids"), F.lit(n_slices)).cast("int").alias("slice"),
                     every(n_blocks).alias("block")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if best:
                        yield best.batch()
                    ids, vectors = _unpacked(row["asked"]["ids"], row["asked"]["vectors"])
                    best, block = Best(vectors, ids, np.frombuffer(row["asked"]["keys"], np.int64), k), row["block"]
                ids, vectors = _unpacked(row["given"]["ids"], row["given"]["vectors"])
                best.search(vectors, ids)
        if best:
            yield best.batch()

    found = asked.join(given, ["block", "slice"]).mapInArrow(search, "query_id long, query_key long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
