"""Byte-pair encoding of documents and the way back.

Merges are found with a priority queue of merge ranks over a doubly linked list of
symbols; entries whose symbols have changed since are skipped. Decoding joins the
vocabulary's strings. The vocabulary is the JSON file of a published byte-level tokenizer.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a byte-level tokenizer cuts text into pieces; no merge crosses them.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


#: Stands where a symbol has merged into the one before it; no token has this id.
GONE = (1 << 31) - 1


def _pair(left: int, right: int) -> int:
    return left << 32 | right


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from
    U+0100 on, in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class _Kept(dict):
    """Results of ``compute`` by key, emptied when it holds ``limit`` of them."""

    def __init__(self, compute, limit: int):
        self.compute, self.limit = compute, limit

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class _Adjoining(Exception):
    """White space stands beside a space, so the text can't be cut at every space."""


class BytePairCodec:
    """Encoder and decoder of one vocabulary. Packed ids are little-endian unsigned
    32-bit integers."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cut_added = regex.compile(f"({'|'.join(map(regex.escape, self.added)) or '(?!)'})")
        self.of_byte = [i for _, i in sorted((b, vocab[c]) for c, b in symbols.items())]
        self.ranks, self.merged_ids = {}, []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[left] << 32 | vocab[right]] = rank
            self.merged_ids.append(vocab[left + right])
        strings = {i: bytes(symbols[c] for c in s) for s, i in vocab.items() if s not in self.added}
        strings |= {i: s.encode() for s, i in self.added.items()}
        strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.lengths = np.array([len(s) for s in strings])
        self.starts = self.lengths.cumsum() - self.lengths
        self.pieces = _Kept(self.merged, 200_000)
        self.spaced = _Kept(self.after_space, 300_000)

    def merged(self, piece: str) -> bytes:
        """Packed ids of one piece: the adjacent pair of lowest rank merges first."""
        ids = [self.of_byte[b] for b in piece.encode()]
        n, rank_of, merged_ids = len(ids), self.ranks.get, self.merged_ids
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is rank * n + place of the left symbol, so that ties go left to right.
        queue = [rank * n + i for i, rank in enumerate(
            map(rank_of, map(_pair, ids, ids[1:]))) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left = entry % n
            right = after[left]
            if right == n or rank_of(ids[left] << 32 | ids[right]) != entry // n:
                continue  # stale: a symbol of this pair has merged since
            ids[left] = token = merged_ids[entry // n]
            ids[right] = GONE
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                rank = rank_of(token << 32 | ids[right])
                if rank is not None:
                    heappush(queue, rank * n + left)
            if left:
                left = before[left]
                rank = rank_of(ids[left] << 32 | token)
                if rank is not None:
                    heappush(queue, rank * n + left)
        return array("I", [i for i in ids if i != GONE]).tobytes()

    def plain(self, text: str) -> bytes:
        """Packed ids of a text of any form, piece by piece."""
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def after_space(self, chunk: str) -> bytes:
        """Packed ids of a space and the characters after it up to the next space."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Adjoining
        return self.plain(" " + chunk)

    def encode(self, text: str) -> bytes:
        """Packed ids of a text.

        A space between two other characters always starts a piece, so the text is cut
        there and what follows each space is looked up as a whole.
        """
        found = []
        holds_added = any(name in text for name in self.added)
        for part in self.cut_added.split(text) if holds_added else [text]:
            if part in self.added:
                found.append(np.array([self.added[part]], "<u4").tobytes())
                continue
            first, *rest = part.split(" ")
            try:
                if first[-1:].isspace() or not first and rest:
                    raise _Adjoining
                found.append(self.plain(first) + b"".join(map(self.spaced.__getitem__, rest)))
            except _Adjoining:
                found.append(self.plain(part))
        return b"".join(found)

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: the vocabulary's strings one after the other. Bytes that
        are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        ends = lengths.cumsum()
        total = int(ends[-1]) if len(ids) else 0
        places = np.arange(total) + np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.bytes[places].tobytes().decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode the whole text of every document: doc_id and ``tokens``, the packed ids.

    ``tokenizer_json`` is the content of the tokenizer's file. A null text counts as empty
    and has no tokens; the name of an added token within a text becomes that token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = BytePairCodec(shared.value)  # its caches end with the task
        for texts in batches:
            yield pd.Series([own.encode(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", encode("text").alias("tokens"))


def decode_tokens(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode packed token ids (column ``tokens``): doc_id and ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = BytePairCodec(shared.value)  # its caches end with the task
        for tokens in batches:
            yield pd.Series([own.decode(t or b"") for t in tokens], dtype=object)

    return encoded.select("doc_id", decode("tokens").alias("text"))


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every whole text and return what identifies both results.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8), one row per input row.
    Texts pass through Python once and never shuffle; a null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = BytePairCodec(shared.value)  # its caches end with the task
        for texts in batches:
            rows = []
            for text in texts:
                ids = own.encode(text or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                             hashlib.sha256(own.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("r")).select("doc_id", "r.*")


def encode_checked(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, n_tokens, ``tokens`` (packed ids)
    and ``exact`` (whether decoding gives the text back), one row per input row."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("n_tokens long, tokens binary, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = BytePairCodec(shared.value)  # its caches end with the task
        for texts in batches:
            packed = [own.encode(t or "") for t in texts]
            yield pd.DataFrame({"n_tokens": [len(p) // 4 for p in packed], "tokens": packed,
                                "exact": [own.decode(p) == (t or "") for p, t in zip(packed, texts)]})

    return docs.select("doc_id", encoded("text").alias("r")).select("doc_id", "r.*")
