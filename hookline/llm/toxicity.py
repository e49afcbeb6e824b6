"""Toxicity of a text by its nearest labelled examples.

Texts are vectors of all character runs that the examples hold, weighted by TF-IDF and by how
unevenly a run is spread over toxic and other examples; a run of few examples counts too.
What rare terms add to each cosine is summed from inverted lists. Frequent terms are a matrix
product of many texts with all examples, in single precision; every example that its rounding
leaves in question is then compared exactly, so the nearest ones are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.near_duplicates import shingles
from hookline.llm.samples import labelled_sample
from hookline.llm.words import window_hashes
from hookline.session import materialize

RUN = 5
BLOCK = 64
#: A term is frequent if at least one in so many examples holds it.
FREQUENT = 16
#: Characters of texts that are searched for terms and compared with the examples at once; a longer text
#: is taken by itself.
BATCH_CHARS = 1_000_000


def character_runs(word: str) -> set[str]:
    """The runs of ``RUN`` characters of a lower-cased word with a mark at both ends."""
    text = f"^{word}$"
    return {text[i:i + RUN] for i in range(max(1, len(text) - RUN + 1))}


def bare_word(word: str) -> str:
    """A word without punctuation at its ends."""
    return word.strip(".,;:!?\"'()")


def text_batches(texts: pd.Series) -> Iterator[list[str]]:
    """The texts, null ones empty, in batches of about ``BATCH_CHARS`` characters."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        if batch and size + len(text) > BATCH_CHARS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def run_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``RUN`` characters in each text, and the text's place in the list.
    A shorter text is one run, filled up with spaces, which no word holds."""
    texts = [t.ljust(RUN) for t in texts]
    characters = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64) - RUN + 1)
    return window_hashes(characters, RUN)[np.arange(len(owner)) + owner * (RUN - 1)], owner


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive numbers from each ``starts[i]``, in one row."""
    return np.repeat(starts - sizes.cumsum() + sizes, sizes) + np.arange(sizes.sum())


class TermFinder:
    """Finds the known terms in texts by 64-bit hashes."""

    def __init__(self, terms: dict[str, int]):
        hashes = run_hashes(list(terms))[0]
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.fromiter(terms.values(), np.int64)[order]

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place of the text, number of the term and how many words hold it, in this order."""
        places: dict[str, int] = defaultdict()
        places.default_factory = places.__len__  # a new word gets the next place
        words, sizes = [], []
        for text in texts:
            own = text.lower().split()
            words += map(places.__getitem__, own)
            sizes.append(len(own))
        hashes, owner = run_hashes([f"^{bare_word(w)}$" for w in places])
        at, n = np.searchsorted(self.hashes, hashes), max(1, len(self.hashes))
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        pairs = np.sort(owner[known] * n + self.numbers[at[known]])
        owner, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], n)  # a word holds a term once
        held = np.bincount(owner, minlength=len(places))
        words = np.array(words, np.int64)
        each = held[words]
        text = np.repeat(np.repeat(np.arange(len(texts)), sizes), each)
        found, times = np.unique(text * n + term[stretches((held.cumsum() - held)[words], each)], return_counts=True)
        return *np.divmod(found, n), times

    def counts_of_each(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The known terms of every text, in order, and how many of its words hold each."""
        text, terms, times = self.find(texts)
        ends = np.searchsorted(text, np.arange(1, len(texts)))
        return list(zip(np.split(terms, ends), np.split(times, ends)))

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The same for one text."""
        return self.counts_of_each([text or ""])[0]


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors.

    ``lists`` (block, term, example in block) holds the first, frequent terms. Of the others,
    term ``t`` places after them has the weights ``parts[starts[t]:starts[t + 1]]`` in the
    examples ``owners`` names there.
    """

    terms: dict[str, int]
    term_weight: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    lists: np.ndarray
    prior: float
    starts: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    owners: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    parts: np.ndarray = field(default_factory=lambda: np.empty(0, np.float32))

    @cached_property
    def frequent(self) -> np.ndarray:
        """Weights of the frequent terms, one row for each example."""
        return np.ascontiguousarray(self.lists.swapaxes(1, 2)).reshape(len(self.lists) * BLOCK, -1)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of a text's terms in its unit vector."""
        values = (1 + np.log(counts)) * self.term_weight[terms]
        return values / np.sqrt((values ** 2).sum())

    def rare_sums(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """What terms after the frequent ones add to each example's cosine."""
        size = self.starts[terms + 1] - self.starts[terms]
        at = stretches(self.starts[terms], size)
        return np.bincount(self.owners[at], np.repeat(values, size) * self.parts[at], len(self.lists) * BLOCK)

    def frequent_sums(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent terms of each (terms, values) add to the cosines (text, example), rounded."""
        texts = np.zeros((len(vectors), self.lists.shape[1]), np.float32)
        for text, (terms, values) in zip(texts, vectors):
            often = terms < len(text)
            text[terms[often]] = values[often]
        return texts @ self.frequent.T

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int, rounded: np.ndarray | None = None
                ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest cosine above 0 (ties: the first) and their cosines.

        ``rounded`` is the text's row of ``frequent_sums``, if it is known."""
        if rounded is None:
            rounded = self.frequent_sums([(terms, values)])[0]
        often = terms < self.lists.shape[1]
        rare = self.rare_sums(terms[~often] - self.lists.shape[1], values[~often])
        terms, values = terms[often], values[often]
        about = rounded + rare
        least = np.partition(about, -k)[-k] if len(about) > k else 0
        # no weight is negative, so rounding moves a sum by less than this share of it
        share = 2 * (len(terms) + 2) * np.finfo(np.float32).eps
        places = np.flatnonzero((about > 0) & (about >= least * (1 - share)))
        cosines = (self.frequent[places[:, None], terms] * values).sum(1) + rare[places]
        best = np.lexsort((places, -cosines))[:k]
        return places[best], cosines[best]

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[float, list[int], list[float]]]:
        """Calibrated chance of toxicity of texts given as (terms, counts), and the examples and
        cosines it rests on.

        Examples vote with their squared cosine times the rows they stand for; one more vote
        goes to the rate among all labelled rows, the only vote for a text without a known term.
        """
        vectors = [(terms, self.vector(terms, counts)) for terms, counts in texts]
        scores = []
        for (terms, values), rounded in zip(vectors, self.frequent_sums(vectors)):
            if not len(terms):
                scores.append((self.prior, [], []))
                continue
            places, cosines = self.nearest(terms, values, k, rounded)
            votes = cosines ** 2 * self.weight[places]
            unit = self.weight.mean()
            chance = ((votes * self.toxic[places]).sum() + unit * self.prior) / (votes.sum() + unit)
            scores.append((float(chance), self.ids[places].tolist(), cosines.tolist()))
        return scores


def document_counts(docs: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """In how many documents each term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder, n = TermFinder(shared.value), np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for texts in text_batches(batch["text"]):
                n += np.bincount(finder.find(texts)[1], minlength=len(n))
        yield pd.DataFrame({"term": np.flatnonzero(n), "n": n[n > 0]})

    found = docs.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(len(terms), np.int64)
    n[found["term"].to_numpy(np.int64)] = found["n"]
    return n


def build_example_index(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ExampleIndex:
    """Index about ``per_label`` toxic and as many other examples.

    Examples with one label and the same set of word pairs, as copies have, become one with the
    sum of their weights. The terms are all character runs of the examples. A term's weight is
    its IDF over all of ``docs`` times the root of its chi-square between the labels, without
    which the many words any two texts share would outweigh a single insult.
    """

    @F.pandas_udf("runs array<string>, mark long")
    def described(texts: pd.Series) -> pd.DataFrame:
        runs, marks = [], []
        for text in texts:
            words = set(map(bare_word, (text or "").lower().split()))
            runs.append(sorted(set().union(*map(character_runs, words))))
            marks.append(xxhash.xxh3_64_intdigest(shingles(text, 2).tobytes()) - (1 << 63))
        return pd.DataFrame({"runs": runs, "mark": marks})

    sample = labelled_sample(docs, labels, "toxic", per_label).select(
        "doc_id", "text", "toxic", "weight", described("text").alias("d")).select("doc_id", "text", "toxic", "weight", "d.*")
    sample = materialize(sample.dropDuplicates(["doc_id"]).groupBy("mark", "toxic").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("text", "doc_id").alias("text"),
        F.min_by("runs", "doc_id").alias("runs"), F.sum("weight").alias("weight")))
    size = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    yes, no = size.get(1, 0), size.get(0, 0)
    runs = (sample.select("toxic", F.explode("runs").alias("run")).groupBy("run")
            .agg(F.count("*").cast("double").alias("n"), F.sum("toxic").cast("double").alias("yes"))
            .toPandas().sort_values(["n", "run"], ascending=[False, True]))
    terms = {run: i for i, run in enumerate(runs["run"])}
    n, a = runs["n"].to_numpy(float), runs["yes"].to_numpy(float)
    b = n - a
    chi = (a * (no - b) - b * (yes - a)) ** 2 * (yes + no) / ((yes * no or 1) * n * (yes + no - n + 1e-9))
    idf = np.log((docs.count() + 1) / np.maximum(document_counts(docs, terms), 1))
    term_weight = idf * np.sqrt(chi + 0.01)  # a term spread evenly still counts a little
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("terms array<int>, times array<long>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        finder = TermFinder(shared.value)
        return pd.DataFrame([c for batch in text_batches(texts) for c in finder.counts_of_each(batch)], columns=["terms", "times"])

    rows = sample.select("doc_id", "toxic", "weight", counted("text").alias("c")).select(
        "doc_id", "toxic", "weight", "c.*").toPandas()
    rows["lead"] = [tuple(t[:50]) for t in rows["terms"]]  # of examples equally near, the first counts
    rows = rows.sort_values(["lead", "doc_id"], kind="stable")
    weight, toxic = rows["weight"].to_numpy(float), rows["toxic"].to_numpy(float)
    prior = float((toxic * weight).sum() / weight.sum()) if len(rows) else 0.5
    frequent = int((n * FREQUENT >= len(rows)).sum())
    lists = np.zeros((-(-len(rows) // BLOCK), frequent, BLOCK), np.float32)
    index = ExampleIndex(terms, term_weight, rows["doc_id"].to_numpy(), toxic, weight, lists, prior)
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) for t in rows["terms"]])
    term = np.concatenate([np.empty(0, np.int64), *rows["terms"]]).astype(np.int64)
    value = np.concatenate([np.empty(0, np.float32), *(
        index.vector(t, c).astype(np.float32) for t, c in zip(rows["terms"], rows["times"]))])
    often = term < frequent
    lists[owner[often] // BLOCK, term[often], owner[often] % BLOCK] = value[often]
    order = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
    starts = np.searchsorted(term[order], np.arange(frequent, len(terms) + 1))
    return ExampleIndex(terms, term_weight, index.ids, toxic, weight, lists, prior, starts, owner[order], value[order])


def score_toxicity(docs: DataFrame, index: ExampleIndex, k: int = 15) -> DataFrame:
    """Score every whole text: doc_id, ``score`` (0 to 1), and the evidence: ``examples``
    (doc_ids of the nearest examples) and their ``cosines``, one row per input row.

    A text with none of the index's terms, as an empty or null one, gets the rate of toxic labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("score double, examples array<long>, cosines array<double>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        finder = TermFinder(known.terms)
        for texts in batches:
            rows = []
            for batch in text_batches(texts):
                rows += known.score(finder.counts_of_each(batch), k)
            yield pd.DataFrame(rows, columns=["score", "examples", "cosines"])

    return docs.select("doc_id", scored("text").alias("r")).select("doc_id", "r.*")
