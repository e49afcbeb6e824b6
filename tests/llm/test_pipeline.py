"""The corpus pipeline on made-up documents: what goes, what stays, odd rows and column names."""

import random

import pytest

import corpus_pipeline

KIND = "doc_id long, text string, lang string, source string, n_chars long, _near string, _slot int, line_dedup string, found int, Language_ int"


def text_of(seed, words=60):
    """Made-up prose without repeated lines."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["kral", "trok", "smel", "pran"]) + rng.choice(["ik", "ov", "ul"])
                    + rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    notice = "All rights to this invented notice are reserved."
    item = text_of("item", 20)
    texts = {i: text_of(i) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3].replace(".", " more."), 42: f"{text_of(42)} {item} {text_of(-42)}", 43: None, 44: "", 45: "12 ½ 7"}
    texts |= {i: f"{text_of(i)}\n{notice}" for i in range(46, 50)}
    texts[50] = text_of(50, 1_000_000)
    rows = [(i, t, "xx", f"s{i % 3}", len(t or ""), "n", 1, "l", 2, 3) for i, t in texts.items()] + [(7, texts[7], "xx", "s1", 1, "n", 1, "l", 2, 3)]
    spark.createDataFrame(rows, KIND).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == set(range(51)) - {40, 41, 42, 43, 44, 45}
    assert [i for i in range(46, 50) if "notice" in left[i]["text"]] == [49]
    assert all((r["_near"], r["_slot"], r["line_dedup"], r["found"], r["Language_"]) == ("n", 1, "l", 2, 3) for r in left.values())
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())


def test_the_whole_run_encodes_what_is_left(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in tokens.select("doc_id").collect()} == set(range(51)) - {40, 41, 42, 43, 44, 45}
    assert tokens.where("not exact or n_tokens = 0").count() == 0


def test_no_documents(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
