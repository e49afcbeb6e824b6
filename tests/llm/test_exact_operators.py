"""Operators with one right result, compared with plain Python over small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from hookline.llm import bpe, decontaminate, line_dedup, near_duplicates, passages, quality_rules
from hookline.llm.jobs import tokenizer_json

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
KIND = "doc_id long, text string, Text2 string, n_words long, kept string, source string"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared lines and passages, nulls, empty and odd ones."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "Ké", "lo", "ZU", "m") for b in ("na", "ßt", "ri", "-x,", "o1")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage, line = prose(120), prose(40), "  All Rights reserved, évery One. "
    texts = [None, "", " \n\t", "one", "ONE", "one two", base, base, base + "\n" + line, prose(30) + "\n" + line]
    for i in range(24):
        copy = base.split(" ")
        for _ in range(i // 3):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [f"{prose(12)}\n{line.upper() if i % 2 else line}\n\n{prose(5)} {passage} {prose(i)}" for i in range(8)]
    texts += ["same word " * 60, prose(3000), "a\x1cb<|endoftext|>  c 　d\x00"]
    out = [(i * 7 % 101, t) for i, t in enumerate(texts)] + [(3, "row\nrow\nrow"), (3, "row\nrow\nrow"), (None, base), (None, None)]
    return [(i, t, "other", 9, "x", None if n % 5 == 0 else f"host{n % 2}") for n, (i, t) in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, KIND).repartition(3).cache()


def same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_encoding_equals_the_tokenizers_library(docs, rows):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text, *_ in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    same(bpe.round_trip(docs, tokenizer_json()), expected)
    back = bpe.decode_tokens(bpe.encode_texts(docs, tokenizer_json()), tokenizer_json())
    same(back, [(i, t or "") for i, t, *_ in rows])


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, rows, width):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(lower(text))
        n = min(width, len(words))
        sets.append({tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[root(a)] = root(b)
    ids = defaultdict(list)
    for i, row in enumerate(rows):
        ids[root(i)] += [row[0]] if row[0] is not None else []
    names = [min(ids[root(i)], default=None) for i in range(len(rows))]
    same(near_duplicates.find_near_duplicates(docs, width, 80),
         [(row[0], len(s), name, row[0] == name) for row, s, name in zip(rows, sets, names)])


def test_repeated_lines_stay_in_the_largest_document(docs, rows):
    held = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    rank = lambda i: -1 if i is None else i
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(rank(i))
    expected = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(held[key(x)]) < 3 or max(held[key(x)]) == rank(i)]
        expected.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "line_dedup"]
    same(got.select("doc_id", "text", "line_dedup.n_lines", "line_dedup.n_dropped"), expected)
    assert sum(e[3] for e in expected) > 5


def test_words_in_repeated_windows_go(docs, rows):
    seen, width = Counter(), 20
    split = [WORD.findall(r[1] or "") for r in rows]
    for words in split:
        seen.update(tuple(words[k:k + width]) for k in range(len(words) - width + 1))
    expected = []
    for row, words in zip(rows, split):
        gone = {k + j for k in range(len(words) - width + 1) if seen[tuple(words[k:k + width])] > 1 for j in range(width)}
        expected.append((row[0], " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    same(passages.remove_repeated_passages(docs, width), expected)


def test_benchmark_passages_and_their_offsets(spark, docs, rows):
    texts = [r[1] for r in rows if r[1]]
    items = [(1, " ".join(texts[6].split()[5:30]).upper()), (20, "ONE, two!"), (3, None), (4, "..."), (None, "m1 m1 m1"),
             (1, " ".join(texts[6].split()[5:30]).upper())]
    pattern, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for i, text in items:
        words = pattern.findall(lower(text))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k:k + 10])].add("" if i is None else str(i))
    expected = []
    for i, text, *_ in rows:
        words, hit, ids = pattern.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        expected.append((i, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)))
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    same(found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"), expected)
    span = decontaminate.spans("Say: ONE, two! no", np.array([False, True, True, False]))
    assert span == [(5, 13)]


def test_quality_counts_and_common_host_lines(spark, docs, rows):
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        words, places = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k:k + 5])].append(k)
        again = {p + j for at in places.values() if len(at) > 1 for p in at for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(again), len(words) < 10 or 100 * len(again) > 20 * len(words)))
    got = quality_rules.apply_quality_rules(docs)
    same(got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"), expected)
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    menu = "home about contact help terms privacy news jobs press blog shop login"
    pages = spark.createDataFrame([(i, f"{menu}\n{prose(i)}" if i % 4 else f"{menu}\n{menu.upper()} \nend", "h") for i in range(40)],
                                  "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(pages, min_left=0.3).collect()}
    assert kept == {i: i % 4 != 0 for i in range(40)}


def test_common_lines_of_a_large_host_count_as_those_of_a_small_one(spark):
    menu = "home about contact help terms privacy news jobs press blog shop login"
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    texts = [f"{menu}\n{prose(i)}" if i < 10 else f"{prose(i)}\nshared by nine" if i < 19 else prose(i) for i in range(800)]
    pages = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    left = {r.doc_id: r.left_share for r in quality_rules.apply_quality_rules(pages).collect()}
    assert all((left[i] < 1) == (i < 10) for i in range(800))


def test_texts_lose_the_lines_their_host_repeats(spark):
    texts = [f"Menu one\n own {i} \n\n menu ONE\nend {i}" for i in range(12)] + ["Menu one"] * 2 + [None, "", "a\n"]
    pages = spark.createDataFrame([(i, t, "g" if i == 13 else "h") for i, t in enumerate(texts)],
                                  "doc_id long, text string, source string")
    same(quality_rules.apply_quality_rules(pages).select("doc_id", "text"),
         [(i, f" own {i} \n\nend {i}") for i in range(12)] + [(12, ""), (13, "Menu one"), (14, None), (15, ""), (16, "a\n")])


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (bpe.round_trip(none, tokenizer_json()), near_duplicates.find_near_duplicates(none),
                   line_dedup.drop_repeated_lines(none), passages.remove_repeated_passages(none),
                   decontaminate.find_contamination(none, items), quality_rules.apply_quality_rules(none)):
        assert result.count() == 0


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    # made-up texts: near copies of one text, and others that share much of it but too little
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words, f"copy{i}"]) for i in range(30)]
    texts += [" ".join([*words[:78], *(f"own{i}x{j}" for j in range(22))]) for i in range(25)]
    monkeypatch.setattr(near_duplicates, "LONG_LIST", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs, 2, 80).collect()}
    assert found == {i: 0 if i < 30 else i for i in range(55)}


def test_blocks_link_only_parts_that_are_similar():
    sets = [np.arange(0, 100), np.arange(5, 105), np.arange(60, 160), np.arange(62, 162)]
    rows = pd.DataFrame({"node": [1, 2, 3, 4], "part": [1, 2, 3, 4], "second": False, "shingles": sets})
    both = {tuple(sorted(x)) for x in near_duplicates.links_of_block(rows, 80).itertuples(index=False)}
    assert both == {(1, 2), (3, 4)}
    rows["second"] = [False, True, False, True]
    assert len(near_duplicates.links_of_block(rows.assign(part=[1, 1, 3, 3]), 80)) == 0
    assert len(near_duplicates.links_of_block(rows, 80)) == 2


def test_texts_of_one_template_meet_only_where_they_are_alike(spark):
    """Made-up texts that share 110 of 150 words: none linked, but for pairs that share more."""
    rng = random.Random(12)
    frame = [f"form{i}" for i in range(110)]
    own = [[f"x{rng.randrange(10 ** 9)}" for _ in range(40)] for _ in range(400)]
    texts = [" ".join(frame + words) for words in own]
    texts += [" ".join(frame + words[:34] + ["other"] * 6) for words in own[:25]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(docs, width=2, percent=80).collect()}
    assert got == {i: i - 400 if i >= 400 else i for i in range(425)}


def test_whole_sets_are_made_once(spark, docs, capsys):
    wanted = near_duplicates.shingle_sketches(docs, 2).where("set_id is not null").selectExpr("set_id as node", "doc_id").checkpoint()
    near_duplicates._full_sets(docs, wanted, 2).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
