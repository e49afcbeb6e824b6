"""Quality rules: counts within a document and lines that a host repeats across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.llm.lines import WHITE, line_key, lines_of, two_hashes


def _repeated_window_words(hashes: str, width: int = 5) -> Column:
    """Number of words in windows of ``width`` words that occur more than once.

    ``hashes`` names an array column of word hashes. Windows are hashed and, only if any
    repeats, sorted with their places; those equal to a neighbour cover up to ``width`` new
    words each. All steps are linear or a sort, whatever the text repeats.
    """
    h = F.col(hashes)
    starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - (width - 1), F.lit(0)))
    windows = F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        again = F.transform(F.array(ordered), lambda s: F.filter(s, lambda x, k: (
            (x["w"] == F.get(s, k - 1)["w"]) | (x["w"] == F.get(s, k + 1)["w"]))))[0]
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        start = F.struct(F.lit(-width).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(F.lit(width), p - a["last"])).alias("n")), lambda a: a["n"])

    return F.transform(F.array(windows), lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))[0].cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, text, text_hash, n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs without ASCII white space. Symbols are ``#*$%&|<>``. A repeated line has a
    word and equals an earlier line. A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    worded = F.filter(lines_of(F.col("text")), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    split = docs.select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(F.array(worded), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
        .cast("long").alias("n_dup_lines"))
    hashed = split.select(
        "doc_id", "text", "text_hash", "n_symbols", "n_dup_lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    return hashed.select("doc_id", "text", "text_hash", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         _repeated_window_words("hashes").alias("n_repeat_words"))


def host_line_losses(docs: DataFrame, host: str, min_docs: int) -> DataFrame:
    """Characters each document has in lines, and in lines its host repeats too often.

    A line, stripped and lower-cased, is repeated too often if at least ``min_docs`` documents
    of the host hold it, however many documents the host has. Returns doc_id, text_hash, chars,
    lost and ``common_lines``, the numbers of those lines from 0. Every count is combined before it is shuffled, so a host with a third of the
    corpus, or a line in all its documents, fills no single task.
    """
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col(host).alias("host"),
                         F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
             .select("doc_id", "text_hash", "host", "line_no", line_key(F.col("line")).alias("key")).where("key <> ''")
             .select("doc_id", "text_hash", "line_no", F.xxhash64("host").alias("host"), F.length("key").alias("chars"),
                     *two_hashes(F.col("key"))))
    common = (lines.groupBy("host", "h1", "h2").agg(F.count_distinct("doc_id").alias("docs"))
              .where(F.col("docs") >= min_docs).select("host", "h1", "h2", F.lit(1).alias("common")))
    return (lines.join(common, ["host", "h1", "h2"], "left").groupBy("doc_id", "text_hash")
            .agg(F.sum("chars").alias("chars"), F.sum(F.when(F.col("common") == 1, F.col("chars")).otherwise(0)).alias("lost"),
                 F.collect_list(F.when(F.col("common") == 1, F.col("line_no"))).alias("common_lines")))


def _without_lines(text: str, numbers: str) -> Column:
    """The text without the lines of these numbers; unchanged if there are none."""
    left = F.transform(F.array(lines_of(F.col(text))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(numbers)), lambda i: F.get(lines, i)), "\n"))[0]
    return F.when(F.size(numbers) > 0, left).otherwise(F.col(text))


def apply_quality_rules(docs: DataFrame, host: str = "source", min_docs: int = 10, min_left: float = 0.5) -> DataFrame:
    """Judge every document by its own counts and by what is left without its host's common lines.

    Returns doc_id, the counts of ``text_counts``, base_failed (under 10 words, or over a fifth
    of them in repeated five-word windows), ``text`` without the common lines, left_share (its
    share of the characters, white space at the ends of lines aside) and kept (not base_failed
    and at least ``min_left`` left), one row per input row. Documents with a null host form a
    host of their own. The texts are shuffled only if ``text`` is used.
    """
    losses = host_line_losses(docs, host, min_docs)
    counts = text_counts(docs)
    left = F.when(F.col("chars") > 0, 1 - F.col("lost") / F.col("chars")).otherwise(1.0)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counts.join(losses.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"}), F.expr(
        "doc_id <=> _doc_id and text_hash = _text_hash"), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base.alias("base_failed"), _without_lines("text", "common_lines").alias("text"),
                    left.alias("left_share"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("left_share") >= min_left)))
