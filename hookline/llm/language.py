"""Language of every word of a text by a linear-chain conditional random field.

Affixes, character n-grams and membership in learned lexicons describe a word; transitions
between the languages of neighbouring words are learned too. The forward-backward algorithm
gives each word's probabilities, so texts that switch languages are labelled word by word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.samples import balanced_sample
from hookline.llm.words import WordTable, text_slices

#: Characters that count as word characters but are numbers, such as fractions and circled digits; above
#: U+20000 there are letters only.
NUMBERS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha())
LETTERS = re.compile(rf"[^\W\d_{NUMBERS}]+")
#: The same, but with such numbers; much faster.
NEARLY_LETTERS = re.compile(r"[^\W\d_]+")
FEATURES = 1 << 16
#: Words labelled together; longer texts are labelled whole, in a batch of their own.
BATCH_WORDS = 50_000


def words_of(text: str) -> list[str]:
    """The runs of letters in a text."""
    words = NEARLY_LETTERS.findall(text)
    return words if all(map(str.isalpha, words)) else LETTERS.findall(text)


def word_features(word: str, lexicons: dict[str, list[int]]) -> list[int]:
    """Numbers of a lower-cased word's features."""
    text = f"^{word}$".encode()
    parts = [text, text[:2], text[:3], text[:4], text[-2:], text[-3:], text[-4:]]
    parts += [b"." + text[i:i + 3] for i in range(len(text) - 2)]
    return [crc32(p) % FEATURES for p in parts] + lexicons.get(word, [])


def forward_backward(emission: np.ndarray, transition: np.ndarray, first: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``emission`` (words x labels) and ``transition`` (labels x labels) are logarithms;
    ``first`` marks the first word of each text. The words lie in one row, which is cut into
    equal lanes that are walked side by side. Each lane's effect on any state before or after it is
    a small matrix, so lanes join exactly; only vectors are kept for the words.
    """
    n, k = emission.shape
    steps = max(1, int(n ** 0.5))
    lanes = -(-n // steps)
    score = np.ones((lanes * steps, k))
    score[:n] = np.exp(emission - emission.max(1, keepdims=True))
    begins = np.ones(lanes * steps, bool)  # the rows that fill up the last lane stand alone
    begins[:n] = first
    score, begins = score.reshape(lanes, steps, k), begins.reshape(lanes, steps)
    move = np.exp(transition)

    def scaled(m: np.ndarray) -> np.ndarray:
        return m / m.max((1, 2), keepdims=True)

    whole = np.broadcast_to(np.eye(k), (lanes, k, k))
    for s in range(steps):
        moved = whole @ move
        new = begins[:, s]
        moved[new] = whole[new].sum(2, keepdims=True) / k
        whole = scaled(moved * score[:, s, None, :])
    before, after = np.ones((lanes, k)) / k, np.ones((lanes, k))
    for i in range(1, lanes):
        v = before[i - 1] @ whole[i - 1]
        before[i] = v / v.sum()
        v = whole[-i] @ after[-i]
        after[-i - 1] = v / v.max()
    alpha, beta = np.empty((lanes, steps, k)), np.empty((lanes, steps, k))
    for s in range(steps):
        moved = before @ move
        new = begins[:, s]
        moved[new] = before[new].sum(1, keepdims=True) / k
        before = moved * score[:, s]
        before /= before.sum(1, keepdims=True)
        alpha[:, s] = before
    for s in range(steps - 1, -1, -1):
        beta[:, s] = after
        onward = score[:, s] * after
        new = begins[:, s]
        after = onward @ move.T
        after[new] = onward[new].sum(1, keepdims=True) / k
        after /= after.max(1, keepdims=True)
    alpha, beta = alpha.reshape(-1, k)[:n], beta.reshape(-1, k)[:n]
    both = alpha * beta
    inner = ~first[1:]
    left, right = alpha[:-1][inner], (score.reshape(-1, k)[:n] * beta)[1:][inner]
    total = ((left @ move) * right).sum(1, keepdims=True)
    return both / both.sum(1, keepdims=True), move * ((left / total).T @ right)


@dataclass
class LanguageModel:
    """Learned weights; ``lexicons`` gives the lexicon features of words it knows."""

    languages: list[str]
    weights: np.ndarray
    transition: np.ndarray
    lexicons: dict[str, list[int]]

    def describe(self, words: list[str]) -> np.ndarray:
        """Emission scores of words, one row each."""
        features = [word_features(w, self.lexicons) for w in words]
        if not features:
            return np.zeros((0, len(self.languages)))
        sizes = np.fromiter(map(len, features), np.int64, len(features))
        return np.add.reduceat(self.weights[np.concatenate(features)], sizes.cumsum() - sizes)


def fit_language_model(passages: list[tuple[str, str]], steps: int = 40, seed: int = 7) -> LanguageModel:
    """Fit the field to (language, passage) pairs.

    Three passages in random order form one training text, so the transitions see switches.
    """
    order = np.random.default_rng(seed).permutation(len(passages))
    languages = sorted({p[0] for p in passages})
    k = len(languages)
    words, gold, first = [], [], []
    for nth, i in enumerate(order):
        own = words_of(passages[i][1].lower())
        words += own
        gold += [languages.index(passages[i][0])] * len(own)
        first += [nth % 3 == 0 and j == 0 for j in range(len(own))]
    lexicons: dict[str, list[int]] = {}
    for i, language in enumerate(languages):
        common = Counter(w for w, g in zip(words, gold) if g == i).most_common(1000)
        for word, _ in common:
            lexicons.setdefault(word, []).append(crc32(f"lexicon {i}".encode()) % FEATURES)
    model = LanguageModel(languages, np.zeros((FEATURES, k)), np.zeros((k, k)), lexicons)
    if not words or k < 2:
        return model
    kinds, codes = np.unique(np.array(words, dtype=object).astype(str), return_inverse=True)
    features = [word_features(w, lexicons) for w in kinds]
    owner = np.repeat(np.arange(len(kinds)), [len(f) for f in features])
    flat, starts = np.concatenate(features), np.unique(owner, return_index=True)[1]
    gold, first = np.array(gold), np.array(first)
    first[0] = True
    truth = np.eye(k)[gold]
    seen = np.zeros((k, k))
    np.add.at(seen, (gold[:-1][~first[1:]], gold[1:][~first[1:]]), 1)
    moments = [np.zeros_like(x) for x in (model.weights, model.transition) for _ in (1, 2)]
    for step in range(1, steps + 1):
        emission = np.add.reduceat(model.weights[flat], starts)[codes]
        given, moves = forward_backward(emission, model.transition, first)
        wrong = np.stack([np.bincount(codes, truth[:, i] - given[:, i], len(kinds)) for i in range(k)], 1)
        up = np.stack([np.bincount(flat, wrong[owner, i], FEATURES) for i in range(k)], 1)
        for j, (value, gradient) in enumerate(((model.weights, up - 0.1 * model.weights),
                                               (model.transition, seen - moves - 0.1 * model.transition))):
            mean, square = moments[2 * j], moments[2 * j + 1]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def training_passages(docs: DataFrame, per_language: int, n_words: int) -> list[tuple[str, str]]:
    """(lang, passage) of about ``per_language`` documents a language; the passage is a run of
    ``n_words`` words from a place that a hash of the document chooses."""
    words = F.array_remove(F.split("text", r"\s+"), "")
    chosen = balanced_sample(docs.where("text is not null").select("doc_id", "lang", "text"), "lang", per_language)
    placed = chosen.select("lang", "doc_id", words.alias("words")).withColumn(
        "at", F.pmod(F.xxhash64("doc_id"), F.greatest(F.size("words") - n_words, F.lit(0)) + 1).cast("int"))
    rows = placed.select("lang", "doc_id", F.array_join(F.slice("words", F.col("at") + 1, n_words), " ")).collect()
    return [(r[0], r[2]) for r in sorted(rows, key=lambda r: (r[0], r[1], r[2]))]


def with_languages(docs: DataFrame, labelled: DataFrame, name: str, per_language: int = 500,
                   n_words: int = 40) -> DataFrame:
    """Predict the language of every whole text and add it as a struct column ``name``.

    ``labelled`` has doc_id, text and lang; the model learns from one passage of ``n_words``
    words of about ``per_language`` documents per language, and from nothing else. The struct
    has ``lang_pred`` (the language with the largest share of words; ``und`` for a text
    that is null or has no letter, or if nothing was learned), ``score`` (that share) and
    ``shares`` (of each language). Nothing shuffles.
    """
    model = fit_language_model(training_passages(labelled, per_language, n_words))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled_batches(texts: list[str | None]) -> Iterator[list[list[str]]]:
        batch, size = [], 0
        for text in texts:
            words = words_of((text or "").lower())
            if batch and size + len(words) > BATCH_WORDS:
                yield batch
                batch, size = [], 0
            batch.append(words)
            size += len(words)
        yield batch

    kind = pa.struct({"lang_pred": pa.string(), "score": pa.float64(), "shares": pa.map_(pa.string(), pa.float64())})

    @F.arrow_udf("lang_pred string, score double, shares map<string, double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        table = WordTable(known.describe)
        for texts in text_slices(batches):
            rows = []
            for batch in labelled_batches(texts):
                sizes = np.array([len(b) for b in batch], np.int64)
                full = np.flatnonzero(sizes)
                mean = np.zeros((len(batch), len(known.languages)))
                if len(full) and known.languages:
                    codes = table.codes([w for words in batch for w in words])
                    starts = (sizes.cumsum() - sizes)[full]
                    first = np.zeros(len(codes), bool)
                    first[starts] = True
                    given, _ = forward_backward(table.rows[codes], known.transition, first)
                    mean[full] = np.add.reduceat(given, starts) / sizes[full, None]
                for size, share in zip(sizes, mean):
                    if size and known.languages:
                        best = int(share.argmax())
                        rows.append({"lang_pred": known.languages[best], "score": min(1.0, float(share[best])),
                                     "shares": list(zip(known.languages, share.tolist()))})
                    else:
                        rows.append({"lang_pred": "und", "score": 0.0, "shares": []})
            yield pa.array(rows, kind)

    return docs.withColumn(name, identified("text"))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and the fields of ``with_languages``, one row per input row."""
    return with_languages(docs.select("doc_id", "text"), labelled, "found").select("doc_id", "found.*")


def language_runs(docs: DataFrame, labelled: DataFrame, per_language: int = 500, n_words: int = 40) -> DataFrame:
    """Where a text switches languages: doc_id and ``runs``, one row per input row.

    A run is (lang, start, end): consecutive words whose likeliest language is the same, with the
    characters from the first word's start to the last one's end. A text that is null or has no
    letter has no runs. The model learns from ``labelled`` as in ``with_languages``.
    """
    model = fit_language_model(training_passages(labelled, per_language, n_words))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def runs_of(text: str, known: LanguageModel, table: WordTable) -> list[dict]:
        words = list(LETTERS.finditer(text))
        if not words or not known.languages:
            return []
        codes = table.codes([w[0].lower() for w in words])
        given, _ = forward_backward(table.rows[codes], known.transition, np.arange(len(words)) == 0)
        best = given.argmax(axis=1)
        starts = np.flatnonzero(np.diff(best, prepend=-1))
        ends = np.append(starts[1:], len(words)) - 1
        return [{"lang": known.languages[best[i]], "start": words[i].start(), "end": words[j].end()} for i, j in zip(starts, ends)]

    @F.pandas_udf("array<struct<lang: string, start: int, end: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = WordTable(shared.value.describe)
        for texts in batches:
            yield pd.Series([runs_of(t or "", shared.value, table) for t in texts], dtype=object)

    return docs.select("doc_id", found("text").alias("runs"))
