"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the corpus a document belongs to: CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds))


def balanced_sample(rows: DataFrame, label: str, per_value: int) -> DataFrame:
    """About ``per_value`` rows of each value of ``label``, all of a value with fewer.

    Adds ``weight``: how many rows of its value each sampled row stands for. A hash of doc_id
    decides, so the sample does not depend on the partitioning. Rows with a null label or
    doc_id are left out.
    """
    known = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = {r[0]: min(1.0, per_value / r[1]) for r in known.groupBy(label).count().collect()}
    if not share:
        return known.withColumn("weight", F.lit(1.0))
    part = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])[F.col(label)]
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < part * (1 << 20)
    return known.where(drawn).withColumn("weight", 1 / part)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_value: int) -> DataFrame:
    """Columns doc_id, text, ``label`` and weight for a balanced sample of ``labels``.

    The sampled labels are few whatever the size of the corpus, so they are broadcast.
    """
    chosen = balanced_sample(labels.select("doc_id", label), label, per_value).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
