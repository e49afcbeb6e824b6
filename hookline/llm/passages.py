"""Word passages that occur more than once anywhere in a corpus.

A count-min sketch of the whole corpus overestimates how often windows of words occur. Only
windows estimated to repeat are then grouped exactly, so none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.routing import with_match_flag
from hookline.llm.words import SLICE, list_array, text_slices, window_hashes, word_hashes
from hookline.session import materialize

#: Words of the short runs that represent windows in the sketch.
RUN = 12
#: Rows of the sketch and the base-2 logarithm of its cells per row. The sketch sent to the
#: executors has one bit per cell (8 MB), whatever the size of the corpus; with more data
#: more windows are estimated to repeat and go on to the exact step.
ROWS, CELL_BITS = 2, 25


def _sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    while reach * 2 <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:n], values[width - reach:width - reach + n])


def representatives(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The run that stands for each window, and all runs of the text.

    A window of ``width`` words is represented by the smallest hash among its runs of ``RUN``
    words. Equal windows have equal representatives, and if they start at different places so
    do these. About one run in twelve represents a window.
    """
    runs = window_hashes(hashes, min(RUN, width))
    span = width - min(RUN, width) + 1
    if len(runs) < span:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return _sliding(np.minimum, runs, span), runs


def representing_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Every run that stands for a window, once for each place where it starts."""
    smallest, runs = representatives(hashes, width)
    edge = np.zeros(len(runs) - len(smallest), np.uint64)
    if not len(runs):
        return runs
    return runs[_sliding(np.maximum, np.concatenate([edge, smallest, edge]), len(edge) + 1) == runs]


def _hashes(text: bytes | None) -> np.ndarray:
    return word_hashes((text or b"").split())


def _cells(values: np.ndarray, row: int) -> np.ndarray:
    return (values >> np.uint64(row * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)


def repeat_sketch(docs: DataFrame, width: int) -> Broadcast:
    """Which cells of the corpus's count-min sketch hold a count of two or more.

    Every partition counts its own cells; Spark adds the counts up. The result is an array of
    ``ROWS`` bitmaps, broadcast to the executors.
    """

    @F.arrow_udf("array<long>")
    def chosen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            yield list_array([representing_runs(_hashes(t), width).view(np.int64) for t in texts])

    value = F.explode(chosen(F.col("text").cast("binary"))).alias("value")
    cells = F.explode(F.array(*[
        F.expr(f"cast(shiftrightunsigned(value, {r * CELL_BITS}) & {(1 << CELL_BITS) - 1} as int) + {r << CELL_BITS}")
        for r in range(ROWS)])).alias("cell")
    repeated = (docs.select(value).select(cells).groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
                .groupBy(F.expr("cell div 64").cast("int").alias("slot"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cell % 64)")).alias("bits"))).toArrow()
    bitmap = np.zeros(ROWS << (CELL_BITS - 6), np.uint64)
    bitmap[repeated["slot"].to_numpy()] = repeated["bits"].to_numpy().view(np.uint64)
    return docs.sparkSession.sparkContext.broadcast(bitmap.reshape(ROWS, -1))


def may_repeat(values: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
    """Whether the sketch estimates two or more occurrences of each value.

    Neighbouring windows mostly share a value, which is looked up once."""
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    found = np.ones(len(first), bool)
    for row, bitmap in enumerate(bitmaps):
        cell = _cells(values[first], row)
        found &= (bitmap[cell >> np.uint64(6)] >> (cell & np.uint64(63))) & np.uint64(1) == 1
    return np.repeat(found, np.diff(first, append=len(values)))


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """First words of the windows that occur more than once: columns row_id and ``starts``.

    ``row_id`` is a hash of doc_id and text; rows equal in both share their windows.
    """
    sketch = repeat_sketch(docs, width)

    @F.arrow_udf("windows array<long>, starts array<int>")
    def likely(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_slices(batches):
            windows, starts = [], []
            for text in texts:
                hashes = _hashes(text)
                at = np.flatnonzero(may_repeat(representatives(hashes, width)[0], sketch.value))
                starts.append(at.astype(np.int32))
                windows.append(window_hashes(hashes, width)[at].view(np.int64) if len(at) else at)
            yield pa.StructArray.from_arrays([list_array(windows), list_array(starts)], ["windows", "starts"])

    rows = materialize(docs.select(F.xxhash64("doc_id", "text").alias("row_id"), likely(F.col("text").cast("binary")).alias("w"))
                       .where(F.size("w.starts") > 0))
    each = rows.select("row_id", F.explode(F.arrays_zip("w.windows", "w.starts")).alias("w")).select(
        "row_id", F.col("w.windows").alias("window"), F.col("w.starts").alias("start"))
    repeated = each.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return each.join(repeated, "window").groupBy("row_id").agg(F.collect_list("start").alias("starts"))


def uncovered(words: list[bytes], starts: np.ndarray | None, width: int) -> list[bytes]:
    """The words that lie in none of the windows."""
    if starts is None or not len(starts):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return [words[i] for i in np.flatnonzero(edges[:-1].cumsum() == 0)]


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove every word inside a run of ``width`` words that also starts anywhere else.

    Words are runs without ASCII white space. All copies of a passage go, and passages are
    judged on the input, not on what is left. Returns doc_id, ``text`` (remaining words joined
    by one space), n_words and n_removed, one row per input row; a null text has no words.
    Only documents that may hold a repeated passage are shuffled.
    """
    found = materialize(repeated_windows(docs, width))
    rows = with_match_flag(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id")),
                           F.col("row_id"), found.select("row_id"), "near")

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remaining(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, starts in batches:
            for first in range(0, len(texts), SLICE):
                kept, n_words, n_removed = [], [], []
                for text, at in zip(texts.slice(first, SLICE), starts.slice(first, SLICE)):
                    words = (text.as_py() or b"").split()
                    left = uncovered(words, at.values.to_numpy() if at.is_valid else None, width)
                    kept.append(b" ".join(left).decode())
                    n_words.append(len(words))
                    n_removed.append(len(words) - len(left))
                yield pa.StructArray.from_arrays(
                    [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                    ["text", "n_words", "n_removed"])

    touched = rows.where("near").join(found, "row_id", "left").select("doc_id", "text", "starts")
    whole = rows.where("not near").select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts"))
    return (touched.unionByName(whole).select("doc_id", remaining(F.col("text").cast("binary"), "starts").alias("r"))
            .select("doc_id", "r.*"))
