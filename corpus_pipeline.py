"""A corpus cleaned for training, stage by stage.

Each stage reads what its predecessor kept and returns the same columns; the last returns
the token ids. ``run`` writes every stage as Parquet below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm import bpe, decontaminate, language, line_dedup, near_duplicates
from hookline.llm.jobs import documents, tokenizer_json
from hookline.llm.routing import with_match_flag
from hookline.session import materialize, scratch_path
from hookline.sources.tables import table_path


def new_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have, whatever the case of its letters."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"{name}_"
    return name


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language of the corpus: those without a letter, or with no language
    for over a third of their words, go."""
    name = new_name(docs, "language")
    found = language.with_languages(docs, docs, name)
    return found.where(f"{name}.lang_pred <> 'und' and {name}.score > 0.34").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line found in three or more documents in one of them; n_chars follows the text."""
    return line_dedup.drop_repeated_lines(docs, name=new_name(docs, "line_dedup")).select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles.

    Only documents that may belong to the dropped ones are shuffled; those without a doc_id stay."""
    groups = near_duplicates.find_near_duplicates(docs, width=5, percent=80)
    dropped = materialize(groups.where("not kept and doc_id is not null").select("doc_id"))
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    rows = with_match_flag(whole, F.col("row.doc_id"), dropped, "near")
    left = rows.where("near").join(dropped, F.col("row.doc_id") == dropped["doc_id"], "left_anti").select("row.*")
    return left.unionByName(rows.where("not near").select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    name = new_name(docs, "found")
    found = decontaminate.with_contamination(docs, items, name)
    return found.where(f"not {name}.contaminated").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text that decode to the text again."""
    return bpe.encode_checked(docs, tokenizer_json())


STAGES = [
    ("language", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
