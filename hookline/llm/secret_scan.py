"""Secrets in texts: candidate strings, and a random forest that sorts out false findings.

Length, character transitions, dictionary coverage, the document's path and neighbouring
words describe a candidate. The forest learns from findings that were labelled before.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before a value assigned to a name like password, api_token or "secret-key".
_NAMED = r"(?i:passw(?:or)?d|passphrase|pwd|token|secret|key)[\w-]{0,16}[\"']?\s{0,4}[=:]{1,2}>?\s{0,4}"
#: Keys of published formats.
_FORMATS = (r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])|AIza[\w-]{35}|gh[opsur]_[A-Za-z0-9]{36,}+"
            r"|glpat-[\w-]{20,}+|xox[abeoprs]-[\w-]{10,}+|[rs]k_(?:live|test)_[A-Za-z0-9]{16,}+")
#: A value assigned to such a name, whatever its length and characters (to the closing quote, or
#: else to white space); keys of known formats; and twelve or more letters, digits and signs of
#: keys and tokens in a row, a digit among them.
CANDIDATE = (
    rf"(?<=\")(?<={_NAMED}\")[^\"\n]++|(?<=')(?<={_NAMED}')[^'\n]++"
    rf"|(?<=[=:>\s])(?<={_NAMED})(?![=:>\s\"'])\S*[^\s,;)}}\]]"
    rf"|(?<![A-Za-z0-9])(?:{_FORMATS})"
    r"|(?<![\w+/.-])(?=[A-Za-z_+/.-]*+[0-9])[\w+/.-]{12,}+={0,2}")
#: Characters of context looked at on either side.
AROUND = 48

SHAPE = ["chars", "digit_share", "upper_share", "sign_share", "turn_share", "distinct_share", "known_share",
         "assigned", "quoted", "named", "known_format"]


def _share(text: str, pattern: str) -> Column:
    return F.regexp_count(F.col(text), F.lit(pattern)) / F.length(text)


def find_candidates(docs: DataFrame, path: str) -> DataFrame:
    """One row for each place of a document that holds a candidate string.

    Returns doc_id, path, finding_id (SHA-256 of the candidate), ``found`` (the candidate),
    ``at`` (characters before it), ``before`` and ``after`` (the text around it). Texts without
    a candidate, as null and empty ones, give no row.
    """
    # the pieces between the candidates tell where each of them starts
    pairs = F.arrays_zip(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                         F.split("text", CANDIDATE, -1).alias("gap"))
    start = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<found: string, at: int>>)").alias("all"))
    placed = F.aggregate(pairs, start, lambda a, p: F.struct(
        (a["end"] + F.length(p["gap"]) + F.coalesce(F.length(p["found"]), F.lit(0))).alias("end"),
        F.concat(a["all"], F.array(F.struct(p["found"].alias("found"), (a["end"] + F.length(p["gap"])).alias("at")))).alias("all")),
        lambda a: F.filter(a["all"], lambda x: x["found"].isNotNull()))
    return (docs.where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", F.col(path).alias("path"), "text", F.explode(placed).alias("place"))
            .select("doc_id", "path", "text", "place.*")
            .select("doc_id", "path", F.sha2("found", 256).alias("finding_id"), "found", "at",
                    F.expr(f"substring(text, greatest(at + 1 - {AROUND}, 1), least(at, {AROUND}))").alias("before"),
                    F.expr(f"substring(text, at + 1 + length(found), {AROUND})").alias("after")))


def common_words(docs: DataFrame, min_count: int = 20) -> DataFrame:
    """Lower-cased words of three or more letters found at least ``min_count`` times in the corpus."""
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<![\w+/=.-])\p{L}{3,}+(?![\w+/=-])"), F.lit(0)))
    return docs.select(word.alias("word")).groupBy("word").count().where(F.col("count") >= min_count).select("word")


def describe_candidates(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add what the forest looks at to rows of ``find_candidates``.

    ``known_share`` is the share of a candidate's characters in words of ``dictionary``
    (column word). ``context`` holds the path and the neighbouring words. ``named`` marks values
    assigned to a name such as password or api_key, ``known_format`` keys of published formats, so
    that the forest can take what it learned of one name or format to others.
    """
    parts = found.select("finding_id", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("found"), F.lit(r"\p{L}{3,}+"), F.lit(0)))).alias("word")).distinct()
    known = parts.join(dictionary, "word").groupBy("finding_id").agg(F.sum(F.length("word")).alias("known"))
    near = F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit(r"\p{L}{2,}+"), F.lit(0))
    turns = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=\w)(?=[+/.-])"
    return found.join(known, "finding_id", "left").select(
        *found.columns,
        F.length("found").cast("double").alias("chars"), _share("found", "[0-9]").alias("digit_share"),
        _share("found", "[A-Z]").alias("upper_share"), _share("found", "[^A-Za-z0-9]").alias("sign_share"),
        _share("found", turns).alias("turn_share"),
        (F.size(F.array_distinct(F.split("found", ""))) / F.length("found")).alias("distinct_share"),
        F.least(F.coalesce(F.col("known"), F.lit(0)) / F.length("found"), F.lit(1.0)).alias("known_share"),
        F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike(r"[\"'`]$").cast("double").alias("quoted"),
        F.col("before").rlike(rf"{_NAMED}[\"']?$").cast("double").alias("named"),
        F.col("found").rlike(rf"^(?:{_FORMATS})$").cast("double").alias("known_format"),
        F.concat(F.array(F.concat(F.lit("path "), F.coalesce("path", F.lit("")))), near).alias("context"))


def fit_finding_filter(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """Fit the forest to described candidates with ``label`` 1 (a secret) or 0.

    Returns None unless both labels occur.
    """
    labelled = labelled.where("label is not null")
    if labelled.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="context", outputCol="near", numFeatures=64, binary=True),
        VectorAssembler(inputCols=[*SHAPE, "near"], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth,
                               featureSubsetStrategy="onethird", seed=11)]).fit(labelled)


def filter_findings(described: DataFrame, forest: PipelineModel | None) -> DataFrame:
    """Score candidates: doc_id, finding_id, at, chars, ``score`` (chance of a real secret) and
    is_secret (score of 0.5 or more). The secret itself is left out. Without a forest nothing is
    ruled out: every score is 1."""
    scored = described.withColumn("score", F.lit(1.0)) if forest is None else forest.transform(
        described).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "finding_id", "at", F.col("chars").cast("int").alias("chars"), "score",
                         (F.col("score") >= 0.5).alias("is_secret"))
