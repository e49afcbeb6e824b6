"""Exact stratified sampling, seeded shuffling, stratified splits and folds.

Random choices use a seeded hash of the record key (see ``ordering.seeded_key``), so
results depend only on the seed and the rows, never on partitioning or input order,
and every row of a class is equally likely to be drawn over seeds. Class sizes are
computed exactly; ranks within a class come from the distributed two-level ranking.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hookline.operators.ordering import ranked, seeded_key


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (a tiny aggregate, one row per label)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def class_quotas(df: DataFrame, n: int = 10000, label: str = "label") -> DataFrame:
    """Per-class sample sizes keeping the class proportions of ``df``.

    Class 1 gets ``floor(mean(label) * n)`` in double arithmetic and class 0 the rest;
    when ``n`` is at least the row count, every class is taken whole.
    Columns: ``label, quota, available``.
    """
    agg = df.agg(F.count(F.lit(1)).alias("N"), F.avg(F.col(label).cast("double")).alias("p"),
                 F.sum((F.col(label) == 1).cast("bigint")).alias("n1"),
                 F.sum((F.col(label) == 0).cast("bigint")).alias("n0"))
    q1 = F.when(F.lit(n) >= F.col("N"), F.col("n1")).otherwise(
        F.floor(F.col("p") * F.lit(float(n))).cast("bigint"))
    q0 = F.when(F.lit(n) >= F.col("N"), F.col("n0")).otherwise(F.lit(n) - q1)
    rows = agg.select(F.explode(F.array(
        F.struct(F.lit(0).alias("label"), q0.alias("quota"), F.col("n0").alias("available")),
        F.struct(F.lit(1).alias("label"), q1.alias("quota"), F.col("n1").alias("available")),
    )).alias("r")).select("r.*")
    return rows.withColumnRenamed("label", label) if label != "label" else rows


def stratified_sample(df: DataFrame, n: int = 10000, seed: int = 42, key: str = "record_id",
                      label: str = "label", bucket_digits: int = 4) -> DataFrame:
    """Exactly the class quotas of ``df`` without replacement.

    Rows are ordered within each class by a seeded hash of ``key`` and the first
    ``quota`` rows are kept. The full table only meets a map-side-combined count of
    rows per class and leading hash digits; the boundary bucket of each class is
    found on that small table, and only rows at or below it are ranked.
    Raises ``ValueError`` when a quota exceeds its class.
    """
    quotas = {r[label]: (r["quota"], r["available"]) for r in class_quotas(df, n, label).collect()}
    if any(q > a for q, a in quotas.values()):
        raise ValueError("a class quota exceeds the class size")
    h = (df.withColumn("_h", seeded_key(seed, "sample", F.col(key)))
           .withColumn("_b", F.substring("_h", 1, bucket_digits)))
    counts = h.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn("_cum", F.sum("_n").over(
        Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)))
    bounds = {}
    for c, (q, _) in quotas.items():
        if q <= 0:
            continue
        row = (running.where((F.col(label) == c) & (F.col("_cum") >= q))
                      .agg(F.min("_b").alias("b")).first())
        bounds[c] = row["b"]
    if not bounds:
        return df.limit(0)
    keep = None
    for c, b in bounds.items():
        cond = (F.col(label) == c) & (F.col("_b") <= b)
        keep = cond if keep is None else keep | cond
    cand = h.where(keep)
    r = ranked(cand, [F.col("_h"), F.col(key)], by=[label])
    limit = None
    for c, (q, _) in quotas.items():
        cond = (F.col(label) == c) & (F.col("_rank") <= q)
        limit = cond if limit is None else limit | cond
    return r.where(limit).drop("_h", "_b", "_rank")


def seeded_shuffle(df: DataFrame, seed: int = 42, key: str = "record_id",
                   position: str = "position") -> DataFrame:
    """Give the rows one seeded random order: ``position`` is a permutation of 1..m.

    Repeated rows stay as separate rows and get distinct positions."""
    h = df.withColumn("_h", seeded_key(seed, "shuffle", F.col(key)))
    return ranked(h, [F.col("_h"), F.col(key)], rank_col=position).drop("_h")


def _allocate(counts: dict[int, int], total_draw: int) -> dict[int, int]:
    """Per-class share of ``total_draw`` rows: floors, then one each by largest remainder."""
    n = sum(counts.values())
    cont = {c: total_draw * v / n for c, v in counts.items()}
    out = {c: math.floor(x) for c, x in cont.items()}
    left = total_draw - sum(out.values())
    for c in sorted(cont, key=lambda c: (-(cont[c] - out[c]), c))[:left]:
        out[c] += 1
    return out


def stratified_split(df: DataFrame, holdout: float = 0.2, validation: float = 0.25,
                     seed: int = 42, key: str = "record_id", label: str = "label",
                     split: str = "split") -> DataFrame:
    """Add ``split`` in {train, validation, holdout} with exact stratified sizes.

    The hold-out takes ``ceil(holdout * N)`` rows shared among classes by largest
    remainder; validation takes ``ceil(validation * rest)`` of the remaining rows the
    same way; the rest is train. Within a class, rows are taken in seeded hash order; rows
    that share a key follow a hash of their content.
    """
    counts = class_counts(df, label)
    n = sum(counts.values())
    t = math.ceil(holdout * n)
    hold = _allocate(counts, t) if n else {}
    rest = {c: counts[c] - hold.get(c, 0) for c in counts}
    v = math.ceil(validation * (n - t))
    val = _allocate(rest, v) if n - t else {}
    bounds = df.sparkSession.createDataFrame(
        [(int(c), int(hold.get(c, 0)), int(hold.get(c, 0) + val.get(c, 0))) for c in counts],
        f"{label} int, _h1 long, _h2 long")
    h = df.withColumn("_h", seeded_key(seed, "split", F.col(key)))
    r = ranked(h, [F.col("_h"), F.col(key), F.xxhash64(*df.columns)], by=[label]).join(F.broadcast(bounds), label)
    s = (F.when(F.col("_rank") <= F.col("_h1"), F.lit("holdout"))
          .when(F.col("_rank") <= F.col("_h2"), F.lit("validation"))
          .otherwise(F.lit("train")))
    return r.withColumn(split, s).drop("_h", "_rank", "_h1", "_h2")


def stratified_folds(df: DataFrame, k: int = 5, key: str = "record_id", label: str = "label",
                     fold: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1: unshuffled stratified folds, contiguous blocks per class.

    Labels sorted ascending are dealt round-robin to the folds to fix each fold's
    per-class size; then each class, in ``key`` order, fills fold 0, then 1, and so on.
    """
    counts = class_counts(df, label)
    rows = []
    start = 0
    for c in sorted(counts):
        nc = counts[c]
        upto = 0
        for i in range(k):
            # positions start..start+nc-1 of the sorted labels dealt to fold i
            first = (i - start) % k
            size = 0 if first >= nc else (nc - 1 - first) // k + 1
            rows.append((int(c), i, upto, upto + size))
            upto += size
        start += nc
    r = ranked(df, [F.col(key)], by=[label])
    expr = None
    for c, i, lo, hi in rows:
        cond = (F.col(label) == c) & (F.col("_rank") > lo) & (F.col("_rank") <= hi)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return r.withColumn(fold, expr.cast("int")).drop("_rank")


def disjoint_folds(df: DataFrame, group: str, k: int = 5, fold: str = "fold") -> DataFrame:
    """Add ``fold`` in 0..k-1 so that no value of ``group`` is in two folds; null is a value too.

    Groups are laid end to end in a fixed random order, and each goes to the fold in whose share
    of the rows it begins. So no fold exceeds its share by more than its last group, whatever
    the number and sizes of groups. Only one row a group is sorted."""
    sizes = df.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_rows"))
    order = [seeded_key(0, "group", F.col("_group")), F.col("_group")]
    placed = ranked(sizes, order, sums=["_rows"], rank_col="_nth")
    total = df.count()
    begins = F.col("cum__rows") - F.col("_rows")
    folds = placed.select("_group", F.floor(begins * k / F.lit(max(total, 1))).cast("int").alias(fold))
    return df.join(folds, df[group].eqNullSafe(folds["_group"])).drop("_group")
