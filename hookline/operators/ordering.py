"""Ranks and running sums over a global order without a single-task window.

``Window.partitionBy(label).orderBy(...)`` puts a whole class on one task. Instead
rows are range-partitioned on the order, each range's size and sums are counted in
a small table (one row per class and range), running offsets are taken on that
table, and rows are numbered within their own range. Every step is distributed and
the broadcast table is bounded by the number of classes times the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hookline.session import materialize


def seeded_key(seed: int, purpose: str, key: Column) -> Column:
    """Seeded random order key of a row: md5 of ``seed:purpose:key`` (hex text).

    ``purpose`` keeps different random draws (sampling, shuffling, splitting)
    independent of each other; the key makes the order a function of row content.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string")))


def ranked(df: DataFrame, order: list[Column], by: list[str] | None = None,
           sums: list[str] | None = None, rank_col: str = "_rank",
           partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` in ``order`` within each group of ``by``, and for each
    column in ``sums`` an inclusive running sum named ``cum_<col>``.

    ``order`` must be a total order (end it with a unique key).
    """
    by = by or []
    sums = sums or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: counts and rows must see the same ranges, whose bounds are sampled anew
    # each time the exchange runs.
    r = materialize(df.repartitionByRange(n, *[F.col(b) for b in by], *order).withColumn(
        "_pid", F.spark_partition_id()))
    stats = r.groupBy(*by, "_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       *[F.sum(s).alias(f"_s_{s}") for s in sums])
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *by, "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_s_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums])
    j = r.join(F.broadcast(offsets), [*by, "_pid"])
    w = Window.partitionBy(*by, "_pid").orderBy(*order)
    out = j.withColumn(rank_col, F.col("_off") + F.row_number().over(w))
    for s in sums:
        out = out.withColumn(
            f"cum_{s}",
            F.col(f"_off_{s}") + F.sum(s).over(w.rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)))
    return out.drop("_pid", "_off", *[f"_off_{s}" for s in sums])
