"""Find passages of test questions and answers in a corpus.

One Aho-Corasick automaton holds every run of ``width`` words of the test items, in
normalised form. Each text is normalised the same way and scanned once; matches are
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                else 32 for b in range(256))
#: A word in an original text.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_NORMAL).split()


@lru_cache(maxsize=1)
def automaton(items: tuple[tuple[str, str], ...], width: int) -> ahocorasick.Automaton:
    """Automaton over the windows of (item id, text) pairs.

    A window is ``width`` consecutive words; an item of fewer words is one window. Each
    has a space at both ends, so that it matches whole words only.
    """
    owners: dict[str, tuple[int, set[str]]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(len(words) - width, 0) + 1 if words else 0):
            part = words[i:i + width]
            owners.setdefault(f" {b' '.join(part).decode()} ", (len(part), set()))[1].add(item_id)
    found = ahocorasick.Automaton()
    for window, (n, ids) in owners.items():
        found.add_word(window, (len(window), n, tuple(ids)))
    if owners:
        found.make_automaton()
    return found


def scan(words: list[bytes], items: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Which words lie inside a match, and the ids of the items that match."""
    text = f" {b' '.join(words).decode()} "
    hit, ids, ends = None, set(), None
    for end, (length, n, owners) in items.iter(text) if len(items) else ():
        if hit is None:
            hit = np.zeros(len(words), bool)
            ends = np.flatnonzero(np.array(list(text)) == " ")
        first = np.searchsorted(ends, end - length + 1)
        hit[first:first + n] = True
        ids.update(owners)
    return (np.zeros(len(words), bool) if hit is None else hit), ids


def spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Character offsets, in the original text, of each run of hit words."""
    found, last = [], -2
    for i, word in enumerate(WORD.finditer(text)):
        if hit[i]:
            if i == last + 1:
                found[-1] = found[-1][0], word.end()
            else:
                found.append(word.span())
            last = i
    return found


def with_contamination(docs: DataFrame, items: DataFrame, name: str, width: int = 10,
                       largest_set: int = 64 << 20) -> DataFrame:
    """Scan every whole text for windows of the test items; add the result as struct ``name``.

    ``items`` has item_id and text. The struct has n_words, n_hit (words inside a match),
    n_items, items_sha256 (of the matching ids, sorted as strings and comma-joined),
    contaminated, item_ids and ``spans`` (start and end of each matching passage in the
    original text). A null text has no words; a null item_id is
    named by an empty string; repeated items count once.

    The item set is stated beforehand and does not grow with the corpus; its characters are
    counted first, and a set above ``largest_set`` is refused with ``ValueError`` (scan it
    in parts). Texts never shuffle.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > largest_set:
        raise ValueError(f"the test items hold {size} characters, above {largest_set}")
    held = items.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct().collect()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, held))))
    kind = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
            "item_ids array<string>, spans array<struct<start: int, end: int>>")

    @F.pandas_udf(kind)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = automaton(shared.value, width)
        for texts in batches:
            rows = []
            for text in texts:
                words = normal_words(text)
                hit, ids = scan(words, known)
                n, ids = int(hit.sum()), sorted(ids)
                rows.append((len(words), n, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                             n > 0, ids, [{"start": a, "end": b} for a, b in spans(text, hit)] if n else []))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "n_items", "items_sha256",
                                              "contaminated", "item_ids", "spans"])

    return docs.withColumn(name, scanned("text"))


def find_contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id and the fields of ``with_contamination``, one row per input row."""
    return with_contamination(docs.select("doc_id", "text"), items, "found", width).select("doc_id", "found.*")
