"""Crawl outcome of listed URLs: robots policy, stored page, extraction.

Replaces the per-URL network round trips of a live crawler with joins against
tables a crawl already produced. Every listed row keeps its place; its ``status``
says why features are present or absent:

* ``disallowed`` when the origin's robots.txt blocks the crawler;
* ``fetch_failed`` when the URL has no successful stored fetch;
* ``extract_failed`` when the page's URL or one of its links cannot be parsed;
* ``ok`` otherwise, and only then are the 42 features filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hookline.functions.urls import url_domain
from hookline.operators.pages import (
    attach_cert_issuer,
    latest_page_columns,
    successful_fetches,
)
from hookline.operators.robots import robots_allowed
from hookline.schema import FEATURE_NAMES
from hookline.session import broadcast_if_small


def judge_urls(urls: DataFrame, robots: DataFrame, pages: DataFrame, certs: DataFrame | None,
               url_col: str = "URL", keys_bounded: bool = False, also: dict[str, Column] | None = None) -> DataFrame:
    """Add ``origin``, ``allowed``, ``status`` and (with ``certs``) the 42 features.

    The robots decision comes first and gates the page join: pages are attached only
    to allowed URLs. When ``urls`` is known to be small (a sample of bounded size),
    pass ``keys_bounded=True`` and stored fetches are first reduced to the sampled
    URLs, by a broadcast if those are few enough, so only their pages are decoded and parsed. ``also``
    names more columns made from the page's elements, as in ``raw_page_features``.
    """
    judged = robots_allowed(urls, robots, url_col)
    fetches = successful_fetches(pages)
    if keys_bounded:
        keys = judged.where("allowed").select(F.col(url_col).alias("_k")).distinct()
        fetches = fetches.join(broadcast_if_small(keys), fetches["url"] == keys["_k"], "left_semi")
    extra = [] if certs is None else list(FEATURE_NAMES)
    added = list((also or {}).keys())
    own = [c for c in extra if c not in ("ssl_certificate_issuer", "is_cert_verified")]
    feats = latest_page_columns(fetches, [*own, *added, "void", *(["_d", "_scheme"] if extra else [])],
                                [c.alias(name) for name, c in (also or {}).items()])
    if extra:
        feats = attach_cert_issuer(feats, certs)
    extra = extra + added
    feats = feats.select(F.col("url").alias("_purl"), F.col("void").alias("_void"), *extra)
    j = judged.join(feats, (F.col(url_col) == F.col("_purl")) & F.col("allowed"), "left")
    status = (F.when(~F.col("allowed"), F.lit("disallowed"))
               .when(F.col("_purl").isNull(), F.lit("fetch_failed"))
               .when(F.col("_void"), F.lit("extract_failed"))
               .otherwise(F.lit("ok")))
    j = j.withColumn("status", status)
    for n in extra:
        j = j.withColumn(n, F.when(F.col("status") == "ok", F.col(n)))
    return j.drop("_purl", "_void")


def shared_between_domains(judged: DataFrame, items: str, url_col: str = "URL") -> DataFrame:
    """How records crawled ok share what their pages hold, one row per value in the array ``items``.

    Columns: item, uses (repeats in a page included), and the distinct pages and domains with it,
    the records with those URLs and those of class 1. Figures are added up by item and domain
    first, so that an item found almost everywhere reaches no task as more than a row per domain.
    """
    pages = judged.where("status = 'ok'").groupBy(url_col).agg(
        F.count("*").alias("_records"), F.sum((F.col("label") == 1).cast("long")).alias("_class1"), F.first(items).alias("_items"))
    each = pages.select(url_domain(F.col(url_col)).alias("_domain"), "_records", "_class1", "_items", F.posexplode("_items").alias("_at", "item"))
    first = F.array_position("_items", F.col("item")) == F.col("_at") + 1
    figures = {"uses": F.lit(1), "pages": first.cast("long"), "records": F.when(first, F.col("_records")), "class1": F.when(first, F.col("_class1"))}
    by_domain = each.groupBy("item", "_domain").agg(*[F.sum(c).alias(name) for name, c in figures.items()])
    return by_domain.groupBy("item").agg(*[F.sum(name).alias(name) for name in figures], F.count("*").alias("domains"))
