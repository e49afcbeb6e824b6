"""Page-level operators: stored fetches to page text, elements and the 42 features.

Everything here is a projection or a keyed aggregation. The element array stays on
the page row, so featurising a page needs no shuffle and a host holding many pages
cannot skew it; the only shuffles are the per-URL choice of the page to judge and
the per-host certificate lookup, which runs on feature rows after page text is gone.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.html import EMAIL_PATTERN, OBFUSCATION_PATTERN, decode_body, page_elements
from hookline.functions.urls import (
    netloc_is_malformed,
    url_domain,
    url_feature_columns,
    url_netloc,
    url_scheme,
)
from hookline.schema import FEATURE_NAMES, SCRIPT_FLAGS, TRUSTED_ISSUERS
from hookline.session import shuffled_for_stream
from hookline.sources.tables import latest_certs


def page_text(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with a body: ``fetch_id, html, n_chars``."""
    return (pages.where(F.col("body").isNotNull())
                 .select("fetch_id", "body")
                 .dropDuplicates(["fetch_id"])
                 .select("fetch_id", decode_body(F.col("body")).alias("html"))
                 .withColumn("n_chars", F.length("html").cast("bigint")))


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Fetches a page can be judged by: status 200 with a body (an empty body counts)."""
    return pages.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """Per URL, its latest successful fetch (ties: highest fetch_id), decoded to text.

    Columns: ``url, fetch_id, fetched_at, html``. A single aggregation keyed by URL;
    re-delivered copies of a fetch collapse in it. URLs without a successful fetch
    have no row.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A fixed partition count on the URL key: the aggregation reuses this exchange, and
    # the CPU-heavy parsing that follows keeps one task per partition even when the
    # text is small enough that adaptive execution would merge everything into one.
    best = (successful_fetches(pages)
            .repartition(n, "url")
            .groupBy("url")
            .agg(F.max_by(F.struct("fetch_id", "fetched_at", "body"),
                          F.struct("fetched_at", "fetch_id")).alias("b")))
    return best.select("url", F.col("b.fetch_id").alias("fetch_id"),
                       F.col("b.fetched_at").alias("fetched_at"),
                       decode_body(F.col("b.body")).alias("html"))


def _count(els: Column, pred) -> Column:
    return F.size(F.filter(els, pred)).cast("bigint")


def _any(els: Column, pred) -> Column:
    # a null test (absent attribute) counts as false, not as unknown
    return F.exists(els, lambda e: F.coalesce(pred(e), F.lit(False))).cast("int")


def _resource(e: Column) -> Column:
    return F.coalesce(F.nullif(e["src"], F.lit("")), e["href"])


def _is_resource_tag(e: Column) -> Column:
    return e["tag"].isin("img", "script", "link")


def _bad(u: Column) -> Column:
    # only a URL holding a bracket can have a malformed netloc; the full check runs
    # for those alone
    return F.when(u.contains("[") | u.contains("]"),
                  F.transform(F.array(url_netloc(u)), netloc_is_malformed)[0]).otherwise(
        F.lit(False))


def outside_domains() -> Column:
    """The (use, target) of each element that loads a file from another domain or sends a form
    there; a column to pass to ``raw_page_features``."""
    def targets(use: str, test, link) -> Column:
        found = F.filter("_els", lambda e: F.coalesce(test(e), F.lit(False)))
        return F.transform(found, lambda e: F.struct(F.lit(use).alias("use"), url_domain(link(e)).alias("target")))

    files = targets("resource", lambda e: _is_resource_tag(e) & _resource(e).startswith("http"), _resource)
    forms = targets("form", lambda e: (e["tag"] == "form") & ~e["action"].startswith("/"), lambda e: e["action"])
    return F.filter(F.concat(files, forms), lambda x: (x["target"] != "") & (x["target"] != F.col("_d")))


def inline_scripts() -> Column:
    """The inline scripts of a page that hold more than white space; a column to pass to
    ``raw_page_features``."""
    scripts = F.transform(F.filter("_els", lambda e: e["tag"] == "script"), lambda e: e["text"])
    return F.filter(scripts, lambda s: F.coalesce(s.rlike(r"(?U)\S"), F.lit(False)))


def raw_page_features(pages: DataFrame, url_col: str = "url", html_col: str = "html",
                      also: list[Column] | None = None) -> DataFrame:
    """Unmasked page features plus ``void`` for frames holding a URL and page text.

    Adds the 42 feature columns except the certificate pair, computed regardless of
    whether extraction fails; ``void`` marks pages whose URL, link, form action or
    absolute resource has a malformed network location. Columns of the input are kept.
    ``also`` adds columns made from the page's elements ``_els`` and its domain ``_d``.
    """
    ex = _feature_expressions(url_col, html_col, id(pages.sparkSession._jvm))
    base = (pages.withColumn("_netloc", ex["netloc"]).withColumn("_d", ex["domain"])
                 .withColumn("_bad", ex["bad"]).withColumn("_els", ex["elements"])
                 .withColumn("_js", ex["js"]))
    out = base.select(*pages.columns, "_d", F.col("_js").alias("js"), ex["n_scripts"],
                      ex["void"], ex["scheme"], *ex["features"], *(also or []))
    return out.withColumn("has_meta_redirect", F.col("has_meta_refresh"))


@lru_cache(maxsize=16)
def _feature_expressions(url_col: str, html_col: str, jvm_id: int) -> dict:
    """The page-feature expressions, built once per process: they name their input
    columns, so the same expression trees serve every frame and query."""
    els = F.col("_els")
    dom = F.col("_d")
    js = F.array_join(F.transform(F.filter(els, lambda e: e["tag"] == "script"),
                                  lambda e: F.coalesce(e["text"], F.lit(""))), " ")

    def external(u: Column) -> Column:
        return u.startswith("http") & (url_domain(u) != dom)

    # the one URL of an element that the features parse, if any
    def checked(e: Column) -> Column:
        return (F.when((e["tag"] == "a") & e["href"].isNotNull(), e["href"])
                 .when((e["tag"] == "form") & e["action"].isNotNull()
                       & ~e["action"].startswith("/"), e["action"])
                 .when(_is_resource_tag(e) & _resource(e).startswith("http"), _resource(e)))

    void = F.col("_bad") | F.exists(
        els, lambda e: F.coalesce(_bad(checked(e)), F.lit(False)))
    jsc = F.col("_js")
    flags = []
    for name, needle in SCRIPT_FLAGS:
        test = jsc.rlike(OBFUSCATION_PATTERN) if needle is None else jsc.contains(needle)
        flags.append(test.cast("int").alias(name))
    cols = [
        *url_feature_columns(url_col),
        _count(els, lambda e: e["tag"] == "iframe").alias("num_iframe_tags"),
        _count(els, lambda e: e["tag"] == "embed").alias("num_embed_tags"),
        _count(els, lambda e: e["tag"] == "object").alias("num_object_tags"),
        _count(els, lambda e: e["tag"] == "form").alias("num_form_tags"),
        _count(els, lambda e: e["tag"] == "a").alias("num_anchor_tags"),
        _count(els, lambda e: _is_resource_tag(e) & external(_resource(e))).alias(
            "num_external_resources"),
        _count(els, lambda e: (e["tag"] == "form") & e["action"].isNotNull()
               & ~e["action"].startswith("/") & (url_domain(e["action"]) != dom)).alias(
            "external_forms"),
        *flags,
        _count(els, lambda e: e["tag"] == "meta").alias("num_meta_tags"),
        _any(els, lambda e: (e["tag"] == "meta") & (F.lower(e["http_equiv"]) == "refresh")).alias(
            "has_meta_refresh"),
        _any(els, lambda e: (e["tag"] == "meta") & (F.lower(e["name"]) == "keywords")).alias(
            "has_meta_keywords"),
        _count(els, lambda e: (e["tag"] == "img") & e["src"].isNotNull()).alias("num_images"),
        _count(els, lambda e: (e["tag"] == "img") & external(e["src"])).alias(
            "num_external_images"),
        _count(els, lambda e: (e["tag"] == "img") & e["src"].startswith("data:")).alias(
            "num_data_images"),
        F.length(F.col(html_col)).cast("bigint").alias("content_length"),
        _count(els, lambda e: (e["tag"] == "a") & e["href"].isNotNull()).alias("num_links"),
        _count(els, lambda e: (e["tag"] == "a") & e["href"].isNotNull()
               & (url_domain(e["href"]) == dom)).alias("num_internal_links"),
        _any(els, lambda e: (e["tag"] == "input") & (e["type"] == "password")).alias(
            "has_login_form"),
        F.regexp_count(F.col(html_col), F.lit(EMAIL_PATTERN)).cast("bigint").alias(
            "num_emails_in_page"),
        F.coalesce(F.length(F.try_element_at(F.filter(els, lambda e: e["tag"] == "title"),
                                             F.lit(1))["text"]), F.lit(0)).cast("bigint").alias(
            "page_title_length"),
    ]
    netloc = url_netloc(F.col(url_col))
    return {
        "netloc": netloc,
        "domain": F.lower(F.regexp_extract(F.col("_netloc"), r"^([^:]*)", 1)),
        "bad": netloc_is_malformed(F.col("_netloc")),
        "elements": page_elements(F.col(html_col)),
        "js": js,
        "n_scripts": F.size(F.filter(els, lambda e: e["tag"] == "script")).cast("bigint").alias(
            "n_scripts"),
        "void": void.alias("void"),
        "scheme": url_scheme(F.col(url_col)).alias("_scheme"),
        "features": cols,
    }


def attach_cert_issuer(df: DataFrame, certs: DataFrame) -> DataFrame:
    """Add ``ssl_certificate_issuer`` and ``is_cert_verified`` from stored handshakes.

    Non-https URLs give 'Not HTTPS'; a host with no observation or a failed handshake
    gives 'Error'; otherwise the last issuer entry named organizationName, or
    'Unknown'. Expects ``_d`` (domain) and ``_scheme`` columns. The join is keyed by
    host on feature rows (page text already dropped); adaptive execution broadcasts
    the certificate side at run time when its measured size is small, but not for a stream.
    """
    c = latest_certs(certs).select(
        F.col("domain").alias("_cd"), F.col("handshake_ok").alias("_ok"),
        F.try_element_at(F.filter("issuer", lambda x: x["name"] == "organizationName"),
                         F.lit(-1))["value"].alias("_org"))
    c = shuffled_for_stream(c, df)
    j = df.join(c, (F.col("_scheme") == "https") & (F.col("_d") == F.col("_cd")), "left")
    issuer = (F.when(F.col("_scheme") != "https", F.lit("Not HTTPS"))
               .when(F.col("_cd").isNull() | ~F.col("_ok"), F.lit("Error"))
               .otherwise(F.coalesce(F.col("_org"), F.lit("Unknown"))))
    return (j.withColumn("ssl_certificate_issuer", issuer)
             .withColumn("is_cert_verified",
                         F.col("ssl_certificate_issuer").isin(*TRUSTED_ISSUERS).cast("int"))
             .drop("_cd", "_ok", "_org"))


def mask_void(df: DataFrame, names: list[str]) -> list[Column]:
    """Columns ``names`` set to null on void pages."""
    return [F.when(~F.col("void"), F.col(n)).alias(n) for n in names]


def dealt_out(df: DataFrame) -> DataFrame:
    """Rows spread over all cores if their files have fewer splits than that; parsing a page takes
    far longer than moving it. Larger inputs stay where they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def latest_page_columns(pages: DataFrame, names: list[str], also: list[Column] | None = None) -> DataFrame:
    """Columns ``names`` of ``raw_page_features`` for the page each URL is judged by.

    Every successful fetch is parsed where it is stored; only the columns asked for are shuffled
    to choose the latest fetch of a URL (ties: highest fetch_id), and no page text. Adds
    fetch_id and fetched_at."""
    fetches = dealt_out(successful_fetches(pages).select("url", "fetch_id", "fetched_at", "body"))
    raw = raw_page_features(fetches.select("url", "fetch_id", "fetched_at", decode_body(F.col("body")).alias("html")), also=also)
    cols = ["fetch_id", "fetched_at", *names]
    best = raw.groupBy("url").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("_best"))
    return best.select("url", *[F.col(f"_best.{c}").alias(c) for c in cols])


def latest_page_features(pages: DataFrame, certs: DataFrame) -> DataFrame:
    """url, fetch_id, fetched_at and the 42 features of the page each URL is judged by."""
    own = [c for c in FEATURE_NAMES if c not in ("ssl_certificate_issuer", "is_cert_verified")]
    found = attach_cert_issuer(latest_page_columns(pages, [*own, "void", "_d", "_scheme"]), certs)
    return found.select("url", "fetch_id", "fetched_at", *mask_void(found, FEATURE_NAMES))


def page_features(latest: DataFrame, certs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 42 features per page row in output order, all null on a void page.

    ``latest`` holds ``url`` and ``html`` (and any columns named in ``keep``).
    """
    keep = keep or []
    raw = raw_page_features(latest.select("url", "html", *keep)).drop("html")
    withc = attach_cert_issuer(raw, certs)
    return withc.select("url", *keep, *mask_void(withc, FEATURE_NAMES))


def element_table(latest: DataFrame) -> DataFrame:
    """Every page exploded into its ordered elements: ``url, pos`` and the element fields."""
    return (latest.select("url", F.posexplode(page_elements(F.col("html"))).alias("pos", "e"))
                  .select("url", "pos", "e.*"))
