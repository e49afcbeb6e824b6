"""robots.txt decisions against the standard library parser."""

import os
import re
import urllib.robotparser
from urllib.parse import urlparse

from pyspark.sql import functions as F

from hookline.operators.robots import applied_rules, robots_allowed
from hookline.sources.tables import read_robots_files, read_url_records

AGENT = "MyPhishingDetectorBot/1.0"


def _expected(url, files):
    try:
        p = urlparse(url)
    except ValueError:
        return None
    origin = f"{p.scheme}://{p.netloc}"
    row = files.get(origin)
    if row is None or row[0] != 200:
        return True
    rp = urllib.robotparser.RobotFileParser()
    rp.parse(re.split(r"\r\n|\r|\n", row[1] or ""))
    return rp.can_fetch(AGENT, url)


def _check(spark, folder):
    robots = read_robots_files(spark, folder)
    latest = {}
    for r in robots.collect():
        k = r["origin"]
        if k not in latest or r["fetched_at"] > latest[k][0]:
            latest[k] = (r["fetched_at"], r["status"], r["body"])
    files = {k: (v[1], v[2]) for k, v in latest.items()}
    urls = read_url_records(spark, folder).select("record_id", "URL").where(F.col("URL").isNotNull())
    got = robots_allowed(urls, robots).collect()
    checked = 0
    for r in got:
        exp = _expected(r["URL"], files)
        if exp is None:
            continue
        assert r["allowed"] == exp, (r["URL"], r["origin"], r["allowed"], exp)
        checked += 1
    return checked


def test_matches_standard_parser(spark, small, data_root):
    assert _check(spark, small) > 0
    assert _check(spark, os.path.join(data_root, "sf0.01")) > 0


def test_hand_rules(spark):
    # made-up robots files for single rules
    robots = spark.createDataFrame(
        [("http://a.example", "2026-03-02 00:00:00", 200,
          "User-agent: *\nDisallow: /a\nAllow: /a/b\n"),
         ("http://b.example", "2026-03-02 00:00:00", 403, "User-agent: *\nDisallow: /\n"),
         ("http://c.example", "2026-03-02 00:00:00", 200,
          "User-agent: other\nDisallow: /\n\nUser-agent: myphishing\nDisallow: /x\n"),
         ("http://d.example", "2026-03-02 00:00:00", 200, "Disallow: /\nUser-agent: *\nDisallow:\n")],
        "origin string, fetched_at string, status int, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    urls = spark.createDataFrame(
        [("http://a.example/a/b",), ("http://b.example/z",), ("http://c.example/x1",),
         ("http://c.example/y",), ("http://d.example/q",)], "URL string")
    got = {r["URL"]: r["allowed"] for r in robots_allowed(urls, robots).collect()}
    assert got == {"http://a.example/a/b": False, "http://b.example/z": True,
                   "http://c.example/x1": False, "http://c.example/y": True,
                   "http://d.example/q": True}


def test_the_first_of_thousands_of_rules_counts(spark):
    """A made-up file of 3,000 rules with repeated and nested paths decides as the standard parser does."""
    rules = [f"{'Allow' if i % 3 == 0 else 'Disallow'}: /{i * 7 % 400}/{'x' * (i % 5)}{i % 11}" for i in range(3000)]
    body = "User-agent: *\n" + "\n".join(rules) + "\nDisallow: /1\nAllow: /2\nDisallow: *\n"
    robots = spark.createDataFrame([("http://many.example", "2026-03-02", 200, body)],
                                   "origin string, fetched_at string, status int, body string")
    urls = [f"http://many.example/{i % 410}/{'x' * (i % 6)}{i % 13}/page" for i in range(800)] + ["http://many.example"]
    parser = urllib.robotparser.RobotFileParser()
    parser.parse(body.split("\n"))
    got = {r["URL"]: r["allowed"] for r in robots_allowed(spark.createDataFrame([(u,) for u in urls], "URL string"), robots).collect()}
    assert got == {u: parser.can_fetch(AGENT, u) for u in urls} and len(set(got.values())) == 2


def test_last_valid_delay_counts(spark):
    """Made-up files with repeated and unreadable delays."""
    files = {"http://a.example": "User-agent: *\nCRAWL-DELAY: 5\nCrawl-delay: 10\nCrawl-delay: soon\nRequest-rate: 7\n",
             "http://b.example": "Crawl-delay: 3\nUser-agent: *\nDisallow:\n", "http://c.example": "User-agent: *\nCrawl-delay: 1.5\n"}
    robots = spark.createDataFrame([(o, "2026", 200, b) for o, b in files.items()], "origin string, fetched_at string, status int, body string")
    got = {r["origin"]: r["delay"] for r in applied_rules(robots).select("origin", "delay").distinct().collect()}
    assert got == {"http://a.example": 10, "http://b.example": None, "http://c.example": None}
