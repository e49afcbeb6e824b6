"""Lines repeated across documents, found by their hashes.

Hashes are range-partitioned and sorted by document and position; reading them in that
order shows the one document that keeps a repeated line. What returns to the documents is
a bitmap of kept lines, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hookline.llm.lines import line_key, lines_of, two_hashes
from hookline.llm.routing import with_match_flag

#: A key's documents are first combined in so many groups, so that a line found in most of
#: the corpus reaches no task as more than this many rows.
SPREAD = 32


def kept_line_bitmaps(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Which lines of each document stay, for documents that lose any.

    A line's key is the line stripped of ASCII white space with A-Z lower-cased. Keys of at
    least ``min_length`` characters found in at least ``min_docs`` documents keep their lines
    in the largest doc_id only. Returns doc_id, text_hash and ``kept``, a map from line
    number div 64 to 64 bits, bit n set if line n mod 64 stays; parts in which all lines stay
    are left out. A null doc_id counts as one document, smaller than all others.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
             .select("doc_id", "text_hash", "line_no", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_length)
             .select("doc_id", "text_hash", "line_no", *two_hashes(F.col("key"))))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("part")
    holders = (lines.groupBy("h1", "h2", "doc_id").agg(F.min("line_no").alias("line_no"))
               .groupBy("h1", "h2", part)
               .agg(F.count("*").alias("docs"), F.max(F.struct("doc_id", "line_no")).alias("last")))
    same = Window.partitionBy("h1", "h2")
    order = same.orderBy(F.desc_nulls_last("last.doc_id"), "last.line_no")
    keepers = (holders.repartitionByRange("h1", "h2")
               .select("h1", "h2", F.row_number().over(order).alias("nth"), F.sum("docs").over(same).alias("docs"),
                       F.col("last.doc_id").alias("keeper"))
               .where((F.col("nth") == 1) & (F.col("docs") >= min_docs)))
    lost = lines.join(keepers, ["h1", "h2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return (lost.groupBy("doc_id", "text_hash", F.expr("line_no div 64").cast("int").alias("slot"))
            .agg(F.expr("~bit_or(shiftleft(1L, line_no % 64))").alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias("kept")))


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3, name: str = "line_dedup") -> DataFrame:
    """Documents without the lines that ``kept_line_bitmaps`` drops.

    Returns all columns of ``docs`` with the new ``text`` (kept lines joined by newlines, a
    null text as empty), and a struct ``name`` with n_lines and n_dropped. Only
    documents that may lose a line are shuffled.
    """
    bitmaps = kept_line_bitmaps(docs, min_length, min_docs).select(
        F.struct(F.xxhash64("doc_id", "text_hash").alias("id"), "doc_id", "text_hash", "kept").alias("_lost"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    row_id = F.xxhash64("_row.doc_id", F.xxhash64("_row.text"))
    flagged = with_match_flag(rows, row_id, bitmaps.select("_lost.id"), "_near")
    lines = lines_of(F.col("_row.text"))
    stays = lambda line, i: F.coalesce(F.getbit(F.try_element_at(
        F.col("_lost.kept"), F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    touched = (flagged.where("_near").join(
        bitmaps, (row_id == F.col("_lost.id")) & F.col("_row.doc_id").eqNullSafe(F.col("_lost.doc_id")), "left")
        .select("_row", F.filter(lines, stays).alias("_lines")))
    whole = flagged.where("not _near").select("_row", lines.alias("_lines"))
    n_lines = F.size(lines).cast("long")
    return touched.unionByName(whole).select(
        *[(F.array_join("_lines", "\n") if c == "text" else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns],
        F.struct(n_lines.alias("n_lines"), (n_lines - F.size("_lines")).alias("n_dropped")).alias(name))
