"""Document quality by attention-based multiple-instance learning.

A text is a bag of passages. Every passage is encoded, gated attention weights learned from
document labels alone say how much each counts, and the weighted sum is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.samples import labelled_sample
from hookline.llm.words import WordTable

PASSAGE_WORDS = 50
#: Documents whose passages are encoded together.
BATCH_DOCS = 500


def describe_words(words: list[bytes]) -> np.ndarray:
    """Length (as a logarithm) and shares of capitals, symbols and digits of each word, and
    whether it is a lone symbol or all capitals."""
    rows = np.zeros((len(words), 6))
    for i, word in enumerate(words):
        text = word.decode("utf-8", "replace")
        n = len(text)
        capitals = sum(map(str.isupper, text))
        symbols = n - sum(map(str.isalnum, text)) - (text[-1:] in ".,;:?!")
        rows[i] = (np.log1p(n), capitals / n, symbols / n, sum(map(str.isdigit, text)) / n,
                   symbols == n, capitals > 1 and capitals >= n - 2)
    return rows


def encode_passages(texts: list[str | None], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE_WORDS`` words, and the first passage of each text.

    They are the means of the word features, the share of distinct words and of words equal
    to the one before, and the passage's length. A text without words is one passage of zeros.
    """
    words = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    counts = np.maximum(-(-sizes // PASSAGE_WORDS), 1)
    firsts = counts.cumsum() - counts
    features = np.zeros((int(counts.sum()), 9))
    codes = table.codes([w for own in words for w in own])
    if len(codes):
        within = np.arange(len(codes)) - np.repeat(sizes.cumsum() - sizes, sizes)
        passage = np.repeat(firsts, sizes) + within // PASSAGE_WORDS
        held, starts, lengths = np.unique(passage, return_index=True, return_counts=True)
        features[held, :6] = np.add.reduceat(table.rows[codes], starts) / lengths[:, None]
        distinct = np.unique(passage * (1 << 32) + codes) >> 32
        again = np.append(False, (codes[1:] == codes[:-1]) & (passage[1:] == passage[:-1]))
        features[held, 6] = np.bincount(distinct, minlength=len(features))[held] / lengths
        features[held, 7] = np.add.reduceat(again.astype(float), starts) / lengths
        features[held, 8] = lengths / PASSAGE_WORDS
    return features, firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and the score of the weighted passage vector."""

    def __init__(self, features: int, size: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = np.zeros(features), np.ones(features)
        self.parts = [rng.normal(0, 0.4, shape) for shape in
                      ((features, size), (size,), (size, size), (size, size), (size,), (size,), (1,))]

    def forward(self, passages: np.ndarray, firsts: np.ndarray) -> tuple:
        """Probability of label 1 of each text, the attention on each passage and inner values."""
        encode, shift, what, gate, weigh, judge, bias = self.parts
        x = np.clip((passages - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ encode + shift)
        t, g = np.tanh(h @ what), _sigmoid(h @ gate)
        counts = np.diff(np.append(firsts, len(h)))
        raised = np.exp(np.clip(t * g @ weigh, -30, 30))
        attention = raised / np.repeat(np.add.reduceat(raised, firsts), counts)
        bag = np.add.reduceat(attention[:, None] * h, firsts)
        return _sigmoid(bag @ judge + bias[0]), attention, (x, h, t, g, counts, bag)

    def fit(self, passages: np.ndarray, firsts: np.ndarray, labels: np.ndarray, weights: np.ndarray,
            steps: int = 400) -> None:
        """Minimise the weighted log loss of the document labels by Adam."""
        self.mean, self.spread = passages.mean(0), passages.std(0) + 1e-3
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.parts]
        weights = weights / weights.sum()
        for step in range(1, steps + 1):
            encode, shift, what, gate, weigh, judge, bias = self.parts
            chance, a, (x, h, t, g, counts, bag) = self.forward(passages, firsts)
            off = (chance - labels) * weights
            to_bag = np.repeat(off[:, None] * judge, counts, axis=0)
            gain = (to_bag * h).sum(1)
            to_raw = a * (gain - np.repeat(np.add.reduceat(a * gain, firsts), counts))
            to_gated = to_raw[:, None] * weigh
            to_t, to_g = to_gated * g * (1 - t * t), to_gated * t * g * (1 - g)
            to_h = (a[:, None] * to_bag + to_t @ what.T + to_g @ gate.T) * (1 - h * h)
            slopes = [x.T @ to_h, to_h.sum(0), h.T @ to_t, h.T @ to_g, (t * g).T @ to_raw, bag.T @ off,
                      off.sum(keepdims=True)]
            for part, slope, (m, v) in zip(self.parts, slopes, moments):
                slope = slope + 1e-5 * part
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                part -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> AttentionModel | None:
    """Fit the model to about ``per_label`` documents of either quality; None without both labels.

    Passages are encoded by the executors; only their features reach the driver.
    """

    @F.pandas_udf("array<double>")
    def encoded(texts: pd.Series) -> pd.Series:
        table = WordTable(describe_words)
        return pd.Series([encode_passages([t], table)[0].ravel() for t in texts])

    rows = labelled_sample(docs, labels, "quality", per_label).select(
        "doc_id", "quality", encoded("text").alias("p")).toPandas().sort_values("doc_id", kind="stable")
    if rows["quality"].nunique() < 2:
        return None
    bags = [np.asarray(p).reshape(-1, 9) for p in rows["p"]]
    counts = np.array([len(b) for b in bags])
    model = AttentionModel(9)
    model.fit(np.concatenate(bags), counts.cumsum() - counts, rows["quality"].to_numpy(float), np.ones(len(rows)))
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Score every whole text: doc_id, ``score`` (0 to 1, higher: better) and ``attention`` on
    each of its passages, one row per input row.

    A null or empty text is scored as one empty passage. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, attention array<float>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(describe_words)
        for texts in batches:
            scores, attention = [], []
            for at in range(0, len(texts), BATCH_DOCS):
                own = texts.iloc[at:at + BATCH_DOCS].tolist()
                if shared.value is None:
                    scores += [0.5] * len(own)
                    attention += [[]] * len(own)
                    continue
                passages, firsts = encode_passages(own, table)
                chance, weights, _ = shared.value.forward(passages, firsts)
                scores += chance.tolist()
                attention += np.split(weights.astype(np.float32), firsts[1:])
            yield pd.DataFrame({"score": scores, "attention": attention})

    return docs.select("doc_id", scored("text").alias("r")).select("doc_id", "r.*")
