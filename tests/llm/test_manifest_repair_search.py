"""Manifest, conversation repair and vector search, compared with plain Python over small made-up rows."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hookline.llm import conversations, manifest, top_k

COLUMNS = ["doc_id", "lang", "text"]


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """The root, and for each leaf the functions that lead up to it with its siblings."""
    paths, nodes, below = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            pair = nodes[i:i + 2]
            for side in range(len(pair)):
                for k in below[i + side]:
                    paths[k].append((side, pair[1 - side] if len(pair) > 1 else None))
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        below = [sum(below[i:i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def climb(leaf, path):
    for side, sibling in path:
        leaf = sha(leaf) if sibling is None else sha(sibling, leaf) if side else sha(leaf, sibling)
    return leaf


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 37])
def test_log_positions_and_proofs(size):
    leaves = [sha(str(i)) for i in range(size)]
    log = manifest.postorder_log(leaves, (size - 1).bit_length())
    root, paths = plain_tree(leaves)
    assert log[-1] == root and [log[manifest.log_position(0, i, size)] for i in range(size)] == leaves
    proofs = manifest.proofs_of_block("".join(log), size, (size - 1).bit_length())
    assert [p.translate(str.maketrans("", "", "<>=")) for p in proofs] == ["".join(s or "" for _, s in p) for p in paths]
    assert all(manifest.fold(leaf, p) == root for leaf, p in zip(leaves, proofs))


def test_manifest_finds_changed_and_missing_rows(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", 2)  # several tiers from few rows
    rows = [(i, [None, "", "en", "é"][i * i % 7 % 4], f"text {i % 5}" * (i % 3)) for i in range(45)]
    rows += [(7, "en", "same id"), (8, None, None), (8, None, None), (None, "en", "no id"), (99, "xx", "long " * 40000)]
    kind = "doc_id long, lang string, text string, tree string, place int, id string"
    docs = spark.createDataFrame([(*r, "t", 1, "x") for r in rows], kind).repartition(3)
    now = docs.where("doc_id is null or doc_id <> 11").withColumn("text", F.expr("if(doc_id = 12, 'changed', text)"))
    built = manifest.build_manifest(docs, COLUMNS, "doc_id", "lang")
    got = manifest.verify_rows(built, now, COLUMNS, "doc_id").collect()

    trees = {}
    for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0, leaf_of(r))):
        trees.setdefault(r[1], []).append(r)
    subroots = {lang: plain_tree([leaf_of(r) for r in own]) for lang, own in trees.items()}
    root, tops = plain_tree([subroot for subroot, _ in subroots.values()])
    expected = []
    for (lang, own), top in zip(trees.items(), tops):
        for r, path in zip(own, subroots[lang][1]):
            here = None if r[0] == 11 else leaf_of((12, lang, "changed") if r[0] == 12 else r)
            folded = here and climb(here, path + top)
            expected.append((r[0], leaf_of(r), subroots[lang][0], root, "".join(s or "" for _, s in path + top), folded, folded == root))
    key = lambda r: (str(r[0]), r[1])
    found = [(r.id, r.leaf, r.subroot, r.root, r.proof.translate(str.maketrans("", "", "<>=")), r.folded_root, r.verified) for r in got]
    assert sorted(found, key=key) == sorted(expected, key=key)
    assert sum(not r.verified for r in got) == 2


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    built = manifest.build_manifest(none, COLUMNS, "doc_id", "lang")
    assert built.root is None and manifest.verify_rows(built, none, COLUMNS, "doc_id").count() == 0


# ------------------------------------------------------------ conversations

def cheapest_repair(turns):
    """All edits of a few turns tried out: (cost, audit, texts of the repaired conversation)."""
    best = None
    options = [("K", 0), ("R", 1), ("D", 2)]
    for kinds in itertools.product(options, repeat=len(turns)):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            if sum(inserts) > 2:
                continue
            cost = 5 * sum(inserts)
            audit, items = "I" * inserts[0], [None] * inserts[0]
            for (letter, price), (role, text, fault), more in zip(kinds, turns, inserts[1:]):
                cost += price + (5 if letter != "D" and fault == "truncated" else 0)
                if letter != "D" and fault in ("blank", "duplicate"):
                    cost += 10 ** 6
                audit += letter + "I" * more
                items += ([] if letter == "D" else [(role if letter == "K" else None, text)]) + [None] * more
            if best and (cost, audit) >= best[:2]:
                continue
            lead = 1 if items and items[0] and (items[0][0] or "")[:1] == "s" else 0
            body = items[lead:]
            wanted = ["user", "assistant"] * (len(body) // 2)
            if len(body) % 2 or (lead and not body) or any(i and i[0] is not None and i[0][:1] != w[0] for i, w in zip(body, wanted)):
                continue
            texts = [":".join(i) for i in items[:lead]] + [
                f"{(i and i[0]) or w}:{i[1] if i else ''}" for i, w in zip(body, wanted)]
            best = (cost, audit, texts)
    return best


def plain_repair(turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, judged = set(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = {t for t, *_ in turns if t is not None}
    cost, audit, texts = cheapest_repair(judged)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[sum(f == kind for *_, f in judged) for kind in ("blank", "duplicate", "truncated")],
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost, audit, sha("\n".join(texts)))


@pytest.mark.parametrize("piece", [1, 3, 2000])
def test_repairs_equal_trying_all_edits(spark, piece):
    """Made-up chats of up to four turns with every kind of fault."""
    rng = random.Random(piece)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "And then", " \n", None, "é? ", "Fine. \t"]
    chats = {i: [(rng.choice([None, 0, 1, 2, 5]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
             for i in [None, *range(60)]}
    rows = [(i, *t, "near", 1) for i, own in chats.items() for t in own]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string, id int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in conversations.repair_conversations(turns, piece).collect()}
    assert got == {i: plain_repair(own) for i, own in chats.items()}


def test_one_long_conversation_in_many_pieces(spark):
    """A made-up chat over all partitions keeps its order, and its tied edits wait until they are settled."""
    rows = [(1, i, "user" if i % 2 == 0 or 200 < i < 230 else "assistant", f"Turn {i}.") for i in range(600)]
    rows += [(2, 0, "user", "word " * 300000 + "?"), (2, 1, "assistant", "Long.")]
    got = {r.conv_id: r for r in conversations.repair_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 7).collect()}
    assert got[2].audit == "KK" and got[2].cost == 0
    assert len(got[1].audit) == 600 and got[1].cost == got[1].audit.count("R") == 15 and got[1].illegal == 30
    kept = [(["user", "assistant"][i % 2], f"Turn {i}.") for i in range(600)]
    assert got[1].repaired_sha256 == sha("\n".join(":".join(t) for t in kept))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_conversations(none).count() == 0


# ------------------------------------------------------------ vectors

def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.floor(rng.normal(size=9) * (20, 9, 5, 3, 2, 1, 1, 1, 1))]) for i in range(400)]
    rows += [(400 + i, rows[40][1]) for i in range(60)] + [rows[8], (461, [3.0, 4.0]), (462, []), (463, [2.0 ** 30] * 9)]
    odd = [(464, None), (None, [1.0]), (465, [1.0, None]), (466, [float("nan")]), (480, [float("inf")] * 9)]
    vectors = spark.createDataFrame([(*r, "k", 0) for r in rows + odd], "id long, vector array<double>, key string, score int").repartition(4)
    got = {}
    for r in top_k.find_top_k(vectors, vectors.where("id % 8 = 0"), 5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    expected = {}
    for i, v in rows:
        if i % 8 == 0:
            scores = [(-int(sum(a * b for a, b in zip(v, w))), j) for j, w in rows if j != i]
            expected[i] = [(n + 1, j, -s) for n, (s, j) in enumerate(sorted(scores)[:5])]
    assert {i: sorted(r) for i, r in got.items()} == expected


def test_blocks_searched_one_after_the_other(monkeypatch):
    """Bounds drop candidates after three of 24 dimensions, and none that belongs to the best."""
    monkeypatch.setattr(top_k, "SUMMED", 3)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(24, 3000)) * np.geomspace(40, 1, 24)[:, None]).astype(np.float32)
    vectors[:, 2000:2100] = vectors[:, :1]
    ids = np.arange(3000) * 2
    best = top_k.Best(vectors[:, :40], ids[:40], ids[:40], 9)
    for start in range(0, 3000, 500):
        best.search(vectors[:, start:start + 500], ids[start:start + 500])
    got = best.batch().to_pylist()
    scores = vectors[:, :40].astype(int).T @ vectors.astype(int)
    for i in range(40):
        expected = sorted((-s, j) for s, j in zip(scores[i].tolist(), ids.tolist()) if j != ids[i])[:9]
        assert sorted((-r["score"], r["vec_id"]) for r in got if r["query_id"] == ids[i]) == expected


def test_search_among_few_or_none(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 0.0])], "id long, vector array<double>")
    assert sorted(map(tuple, top_k.find_top_k(few, few, 20).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert top_k.find_top_k(few.limit(0), few.limit(0), 20).count() == 0
