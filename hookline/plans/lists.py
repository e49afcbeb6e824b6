"""Jobs over the labelled URL list alone: loading, URL features, census and audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hookline.functions.urls import url_domain, url_feature_columns, with_url_parts
from hookline.operators import prepare as PR
from hookline.operators.metrics import column_aucs
from hookline.schema import ATTRIBUTE_NAMES, NUMERIC_ATTRIBUTES, SUSPECT_ATTRIBUTES, TEXT_ATTRIBUTES
from hookline.session import scratch_path
from hookline.sources.tables import read_url_records


def load_url_records(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled list with its fixed 56-column schema, validated on read."""
    return read_url_records(spark, folder)


def select_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """URL and the 53 attributes in their fixed order (no label)."""
    return PR.select_attributes(read_url_records(spark, folder))


def url_domain_table(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of every listed URL."""
    return read_url_records(spark, folder).select("record_id",
                                                  url_domain(F.col("URL")).alias("domain"))


def url_features(spark: SparkSession, folder: str) -> DataFrame:
    """The eight URL-only features of every listed URL."""
    df = with_url_parts(read_url_records(spark, folder).select("record_id", "URL"), "URL")
    return df.select("record_id", *url_feature_columns("URL"))


def ip_host_census(spark: SparkSession, folder: str) -> DataFrame:
    """Per class: listed URLs whose host is an IP address in any accepted spelling.

    A class whose URLs are all missing has a row too, with a null share."""
    feats = with_url_parts(read_url_records(spark, folder).select("label", "URL"), "URL")
    is_ip = url_feature_columns("URL")[1]  # the is_ip_address column
    agg = feats.select("label", "URL", is_ip).groupBy("label").agg(
        F.count(F.when(F.col("URL").isNotNull() & (F.col("is_ip_address") == 1), 1)).alias("ip_urls"),
        F.count("is_ip_address").alias("all_urls"))
    return agg.select("label", "ip_urls", "all_urls",
                      F.try_divide(F.col("ip_urls").cast("double"),
                                   F.when(F.col("all_urls") > 0, F.col("all_urls"))).alias("share"))


def top_domains(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` domains with most listed URLs, with their class-1 counts."""
    d = read_url_records(spark, folder).where(F.col("URL").isNotNull()).select(
        url_domain(F.col("URL")).alias("domain"), "label")
    agg = d.groupBy("domain").agg(F.count(F.lit(1)).alias("records"),
                                  F.sum((F.col("label") == 1).cast("bigint")).alias("class1"))
    top = agg.orderBy(F.desc("records"), F.asc("domain")).limit(k)
    # numbering the k kept rows; the window sees at most k rows
    order = Window.orderBy(F.desc("records"), F.asc("domain"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "domain", "records", "class1")


def label_balance_by_tld(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance per stored TLD attribute."""
    agg = read_url_records(spark, folder).groupBy("TLD").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("label") == 1).cast("bigint")).alias("class1"))
    return agg.withColumn("share1", F.col("class1") / F.col("records"))


def duplicate_url_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """URLs listed more than once and whether their copies disagree.

    Attribute disagreement is ``min(row) <> max(row)`` over the 53 attributes as one
    struct, a single map-side-combinable aggregate (nulls compare equal to nulls)."""
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTE_NAMES])
    agg = read_url_records(spark, folder).groupBy("URL").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("label").alias("labels"),
        F.min(attrs).alias("_lo"), F.max(attrs).alias("_hi"))
    return agg.where(F.col("records") >= 2).select(
        "URL", "records", "labels", (F.col("labels") > 1).alias("label_conflict"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("attribute_conflict"))


def url_key(url: Column) -> Column:
    """A URL without outer spaces and control characters or inner tabs and line ends; scheme and
    host in lower case if it has a host. User, port, path and all that follows stay as they are."""
    bare = F.regexp_replace(F.regexp_replace(url, r"^[\x00-\x20]+|[\x00-\x20]+$", ""), r"[\t\r\n]", "")
    parts = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*@)?([^/?#@]*)(.*)$"
    part = lambda i: F.regexp_extract(bare, parts, i)
    return F.when(bare.rlike(r"^([A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]"), F.concat(
        F.lower(part(1)), F.lit("//"), part(2), F.lower(part(3)), part(4))).otherwise(bare)


def clean_url_list(spark: SparkSession, folder: str, set_aside: str | None = None) -> DataFrame:
    """The labelled list with one record per URL, so that copies can't leak between splits.

    Spellings of a URL count as copies; the one with the lowest record_id stays, none if their
    labels differ. All other records go to the Parquet table ``set_aside`` (default: below the
    checkpoint folder) with the ``reason``: no URL, labels differ, or copy."""
    rows = read_url_records(spark, folder).withColumn("url_key", F.nullif(url_key(F.col("URL")), F.lit("")))
    groups = rows.where("url_key is not null").groupBy(F.col("url_key").alias("_key")).agg(
        F.count("*").alias("records"), (F.min("label") != F.max("label")).alias("_differ"), F.min("record_id").alias("_first"))
    reason = (F.when(F.col("url_key").isNull(), "no URL").when(F.col("_differ"), "labels differ")
              .when(F.col("record_id") != F.col("_first"), "copy"))
    judged = rows.join(groups, rows["url_key"] == groups["_key"], "left").withColumn("reason", reason).drop("_key", "_differ", "_first")
    judged.where("reason is not null").write.parquet(set_aside or scratch_path(spark, "set-aside"))
    kept = [c for c in rows.columns if c != "url_key"]
    return judged.where("reason is null").select("url_key", "records", *kept)


def lookalike_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of listed domains one typing slip apart (a character added, lost, changed or swapped with
    its neighbour), with the class balance of both: imitations of known sites.

    Such domains become equal when each loses at most one character, so pairs are found by an
    equi-join on what is left; place and kind of the lost characters tell slips from other pairs."""
    listed = url_features(spark, folder).join(read_url_records(spark, folder).select(
        "record_id", "label", url_domain(F.col("URL")).alias("domain")), "record_id")
    counts = listed.where("is_ip_address = 0 and domain <> ''").groupBy("domain").agg(
        F.count("*").alias("records"), F.sum((F.col("label") == 1).cast("long")).alias("class1"))
    size = F.length("domain")
    less = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        F.concat(F.left("domain", i - 1), F.substring("domain", i + 1, size)).alias("rest"), i.alias("at"),
        F.substring("domain", i, F.lit(1)).alias("lost")))
    whole = F.struct(F.col("domain").alias("rest"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("lost"))
    forms = counts.select("*", F.inline(F.concat(F.array(whole), less)))
    side = lambda k: forms.select("rest", *[F.col(c).alias(f"{c}_{k}") for c in forms.columns if c != "rest"])
    slip = F.expr("(at_a is null) <> (at_b is null) or at_a = at_b or abs(at_a - at_b) = 1 and lost_a = lost_b")
    pairs = side("a").join(side("b"), "rest").where((F.col("domain_a") < F.col("domain_b")) & slip)
    return pairs.select("domain_a", "domain_b", "records_a", "class1_a", "records_b", "class1_b").distinct()


def distinct_domains_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct domains per class (HyperLogLog++, about 1 % error)."""
    d = read_url_records(spark, folder).where(F.col("URL").isNotNull()).select(
        url_domain(F.col("URL")).alias("domain"), "label")
    return d.groupBy("label").agg(F.approx_count_distinct("domain", 0.01).alias("domains"),
                                  F.count(F.lit(1)).alias("records"))


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled list with every missing field replaced by zero (text '0')."""
    return PR.zero_fill(read_url_records(spark, folder))


def fill_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Text attributes with missing values set to 'Unknown'."""
    df = read_url_records(spark, folder).select("record_id", *TEXT_ATTRIBUTES)
    return PR.fill_categorical(df, TEXT_ATTRIBUTES)


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric attributes as double with missing values set to the column mean."""
    df = read_url_records(spark, folder).select("record_id", *NUMERIC_ATTRIBUTES)
    return PR.impute_mean(df, NUMERIC_ATTRIBUTES)


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Text attributes encoded as ranks of their sorted distinct values."""
    df = PR.fill_categorical(read_url_records(spark, folder).select("record_id", *TEXT_ATTRIBUTES),
                             TEXT_ATTRIBUTES)
    return PR.label_encode(df, TEXT_ATTRIBUTES)


def drop_leaky_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled list without the 23 suspected leakage attributes."""
    return PR.drop_leaky(read_url_records(spark, folder))


def feature_leakage_screen(spark: SparkSession, folder: str) -> DataFrame:
    """How well each numeric attribute alone separates the classes, beside whether it is on
    the list of suspected leaks: a check of that list."""
    aucs = column_aucs(read_url_records(spark, folder), NUMERIC_ATTRIBUTES)
    names = spark.createDataFrame(
        [(i, c, c in SUSPECT_ATTRIBUTES) for i, c in enumerate(NUMERIC_ATTRIBUTES, 1)],
        "position int, feature string, suspect boolean")
    return names.join(aucs, "feature", "left").select(
        "position", "feature", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "auc",
        F.greatest("auc", 1 - F.col("auc")).alias("separation"), "suspect")


LOOKALIKE_DOMAINS_SQL = """
WITH d AS (SELECT domain, count(*) AS records, CAST(count(*) FILTER (label = 1) AS BIGINT) AS class1
           FROM listed WHERE is_ip_address = 0 AND domain <> '' GROUP BY domain)
SELECT a.domain AS domain_a, b.domain AS domain_b, a.records AS records_a, a.class1 AS class1_a,
       b.records AS records_b, b.class1 AS class1_b
FROM d a JOIN d b ON a.domain < b.domain AND damerau_levenshtein(a.domain, b.domain) = 1
"""

# Reference SQL (DuckDB dialect) stating what some of these jobs return; the tests
# compare the jobs with it on small tables.

_DOMAIN_SQL = (
    "lower(regexp_extract(regexp_replace(regexp_replace(URL, '^[\\x00-\\x20]+', ''), "
    "'[\\t\\r\\n]', '', 'g'), '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#:]*)', 1))"
)

URL_DOMAIN_SQL = f"SELECT record_id, {_DOMAIN_SQL} AS domain FROM url_records"

TOP_DOMAINS_SQL = f"""
WITH d AS (SELECT {_DOMAIN_SQL} AS domain, label FROM url_records WHERE URL IS NOT NULL),
a AS (SELECT domain, count(*) AS records,
             CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS class1
      FROM d GROUP BY domain)
SELECT CAST(row_number() OVER (ORDER BY records DESC, domain ASC) AS INTEGER) AS rank,
       domain, records, class1
FROM a ORDER BY records DESC, domain ASC LIMIT 20
"""

LABEL_BALANCE_BY_TLD_SQL = """
SELECT TLD, count(*) AS records,
       CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS class1,
       sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) / count(*)::DOUBLE AS share1
FROM url_records GROUP BY TLD
"""

FILL_CATEGORICAL_SQL = """
SELECT record_id, coalesce(Domain, 'Unknown') AS Domain, coalesce(TLD, 'Unknown') AS TLD,
       coalesce(Title, 'Unknown') AS Title
FROM url_records
"""

LABEL_ENCODE_SQL = """
SELECT record_id,
  CAST(dense_rank() OVER (ORDER BY coalesce(Domain, 'Unknown')) - 1 AS BIGINT) AS Domain,
  CAST(dense_rank() OVER (ORDER BY coalesce(TLD, 'Unknown')) - 1 AS BIGINT) AS TLD,
  CAST(dense_rank() OVER (ORDER BY coalesce(Title, 'Unknown')) - 1 AS BIGINT) AS Title
FROM url_records
"""

DUPLICATE_URL_CONFLICTS_SQL = (
    "SELECT URL, count(*) AS records, count(DISTINCT label) AS labels, "
    "count(DISTINCT label) > 1 AS label_conflict, "
    "count(DISTINCT struct_pack("
    + ", ".join(f"{c} := {c}" for c in ATTRIBUTE_NAMES)
    + ")) > 1 AS attribute_conflict FROM url_records GROUP BY URL HAVING count(*) >= 2"
)
