"""URL features against hand-derived cases and the standard library parser."""

import socket
from urllib.parse import urlparse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hookline.functions.urls import url_domain, url_feature_columns, url_is_malformed, with_url_parts

CASES = [
    ("https://WWW.Example.com:8443/a1", "www.example.com", 2, 0, 0, 0, 5, 0, 0, 0),
    ("http://192.0.2.1//x", "192.0.2.1", 3, 1, 0, 0, 6, 1, 0, 0),
    ("http://0x7f.1/", "0x7f.1", 1, 1, 0, 0, 3, 0, 0, 0),
    ("http://256.0.2.1/", "256.0.2.1", 3, 0, 0, 0, 6, 0, 0, 0),
    ("http://bank@bad.example/", "bank@bad.example", 1, 0, 1, 0, 0, 0, 0, 0),
    ("http://u:p@https.example/", "u", 0, 0, 1, 0, 0, 0, 1, 0),
    ("http://https-pay.example/", "https-pay.example", 1, 0, 0, 1, 0, 0, 1, 0),
    ("https://planet.com/", "planet.com", 1, 0, 0, 0, 0, 0, 0, 1),
    ("example.com/a", "", 0, 0, 0, 0, 0, 0, 0, 0),
]


def _features(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "URL string")
    out = with_url_parts(df, "URL").select("URL", F.col("_d").alias("d"), *url_feature_columns("URL"))
    return {r["URL"]: r for r in out.collect()}


def test_hand_cases(spark):
    got = _features(spark, [c[0] for c in CASES])
    for url, d, *feats in CASES:
        r = got[url]
        assert r["d"] == d, url
        assert [r[i] for i in range(2, 10)] == feats, url


def test_null_and_bad_bracket_void(spark):
    got = _features(spark, [None, "http://[bad/x", "http://[::1]/x", "http://[1.2.3.4]/"])
    assert all(v is None for v in list(got[None])[2:])
    assert got["http://[bad/x"]["num_subdomains"] is None
    assert got["http://[::1]/x"]["num_subdomains"] == 0
    assert got["http://[1.2.3.4]/"]["is_ip_address"] is None


def _py_domain(url):
    return urlparse(url).netloc.split(":")[0].lower()


def _py_ip(d):
    try:
        socket.inet_aton(d)
        return 1
    except (OSError, ValueError, UnicodeError):
        return 0


_host_parts = st.sampled_from(["0x7f", "0", "010", "255", "256", "1", "0xg", "08", "00", "4294967295",
                               "example", "a-b", "ABC", "", "0x", "16777215", "65536"])
_hosts = st.lists(_host_parts, min_size=1, max_size=5).map(".".join)
_urls = st.builds(lambda s, u, h, p, rest: f"{s}{u}{h}{p}{rest}",
                  st.sampled_from(["http://", "https://", "HTTP://", "", "//", " \thttp://", "ftp:"]),
                  st.sampled_from(["", "user@", "u:p@"]), _hosts,
                  st.sampled_from(["", ":80", ":x"]),
                  st.sampled_from(["", "/", "/a//b", "?q=1", "#f", "/x1y22"]))


@settings(max_examples=60, deadline=None)
@given(st.lists(_urls, min_size=1, max_size=20, unique=True))
def test_domain_and_ip_match_standard_library(spark, urls):
    got = _features(spark, urls)
    for u in urls:
        d = _py_domain(u)
        assert got[u]["d"] == d, u
        assert got[u]["is_ip_address"] == _py_ip(d), u


def test_malformed_matches_parser(spark):
    urls = ["http://[::1]/", "http://[::1/", "http://::1]/", "http://[v1.x]/", "http://[zz]/",
            "http://[1:2:3:4:5:6:7:8]/", "http://[1:2:3:4:5:6:7:8:9]/", "http://a/[x]",
            "http://[::ffff:1.2.3.4]/", "http://[fe80::1%eth0]/"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r["u"]: r["bad"] for r in df.select("u", url_is_malformed(F.col("u")).alias("bad")).collect()}
    for u in urls:
        try:
            urlparse(u)
            expect = False
        except ValueError:
            expect = True
        assert got[u] == expect, u


def test_domain_function_on_table(spark, small):
    from hookline.sources.tables import read_url_records
    df = read_url_records(spark, small).select("URL", url_domain(F.col("URL")).alias("d"))
    for r in df.collect():
        if r["URL"] is None:
            assert r["d"] is None
            continue
        try:
            assert r["d"] == _py_domain(r["URL"])
        except ValueError:
            pass
