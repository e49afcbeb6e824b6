"""Page features against hand-derived cases, the standard library HTML parser and
the byte decoder."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hookline.functions.html import decode_body
from hookline.operators.pages import latest_page_per_url, raw_page_features
from hookline.sources.tables import read_crawled_pages

from brute_force_html import read_page

PAGE_URL = "https://a.example/"


def _raw(spark, htmls):
    df = spark.createDataFrame([(f"{PAGE_URL}#{i}", h) for i, h in enumerate(htmls)],
                               "url string, html string")
    rows = raw_page_features(df).collect()
    return {int(r["url"].split("#")[1]): r for r in rows}


def test_hand_cases(spark):
    cases = [
        ("<!-- <iframe> --><script>\"<iframe>\"</script><IFRAME></IFRAME>", {"num_iframe_tags": 1}),
        ('<a>x</a><a href="/p">y</a><a href="//A.example/q">z</a>',
         {"num_anchor_tags": 3, "num_links": 2, "num_internal_links": 1}),
        ('<form></form><form action=""></form><form action="login.php"></form>'
         '<form action="//b.example"></form>', {"num_form_tags": 4, "external_forms": 2}),
        ('<img><img src="data:x"><img src="//b.example/i"><img src=http://b.example/i>',
         {"num_external_resources": 1, "num_images": 3, "num_external_images": 1,
          "num_data_images": 1}),
        ('<script>unescape(x123)</script><p onclick="alert(1)">',
         {"has_escape": 1, "has_obfuscation": 1, "has_unescape": 1, "uses_alert": 0}),
        ("<script>ev</script><script>al(1)</script>", {"has_eval": 0}),
        ('<meta HTTP-EQUIV="Refresh"><input type="PASSWORD">',
         {"num_meta_tags": 1, "has_meta_refresh": 1, "has_meta_redirect": 1, "has_login_form": 0}),
        ("<title> A &amp; B </title>é@ü.example logo@2x.png",
         {"num_emails_in_page": 2, "page_title_length": 7}),
        ("<img alt=it's><a href=x>it's<b>", {"num_anchor_tags": 1, "num_links": 1}),
        ('<a href="http://[bad">x</a>', {"void": True}),
        ("<script>eval(1)</script>", {"has_eval": 1, "void": False}),
    ]
    got = _raw(spark, [c[0] for c in cases])
    for i, (_, expect) in enumerate(cases):
        for k, v in expect.items():
            assert got[i][k] == v, (i, k, got[i][k], v)


def test_hostile_pages_finish(spark):
    # made-up hostile pages: long runs of unclosed markup and one huge tag
    pages = ["<!-- " * 20000, "<a " * 20000, "<script>" * 20000, '<a x="' * 20000,
             "<a " + " ".join(f"x{i}=1" for i in range(20000)) + ">", "a" * 200000]
    got = _raw(spark, pages)
    assert got[4]["num_anchor_tags"] == 1
    assert got[0]["num_anchor_tags"] == 0
    assert got[5]["num_emails_in_page"] == 0


def _expected(html):
    r = read_page(html)
    els = r.elements
    tags = [t for t, _ in els]
    out = {
        "num_iframe_tags": tags.count("iframe"),
        "num_embed_tags": tags.count("embed"),
        "num_object_tags": tags.count("object"),
        "num_form_tags": tags.count("form"),
        "num_anchor_tags": tags.count("a"),
        "num_meta_tags": tags.count("meta"),
        "num_images": sum(1 for t, a in els if t == "img" and "src" in a),
        "num_data_images": sum(1 for t, a in els if t == "img" and a.get("src", "").startswith("data:")),
        "num_links": sum(1 for t, a in els if t == "a" and "href" in a),
        "has_login_form": int(any(t == "input" and a.get("type") == "password" for t, a in els)),
        "has_meta_refresh": int(any(t == "meta" and "http-equiv" in a and a["http-equiv"].lower() == "refresh"
                                    for t, a in els)),
        "has_meta_keywords": int(any(t == "meta" and "name" in a and a["name"].lower() == "keywords"
                                     for t, a in els)),
        "js": " ".join("".join(s) for s in r.scripts),
        "num_emails_in_page": len(re.findall(r"[\w\.-]+@[\w\.-]+", html)),
        "content_length": len(html),
    }
    return out


def test_stored_pages_match_standard_parser(spark, small, data_root):
    import os
    for sf in (small, os.path.join(data_root, "sf0.01")):
        latest = latest_page_per_url(read_crawled_pages(spark, sf)).select("url", "html")
        rows = raw_page_features(latest).collect()
        assert rows
        for r in rows:
            exp = _expected(r["html"])
            for k, v in exp.items():
                assert r[k] == v, (r["url"], k, r[k], v)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=10))
def test_decode_matches_python(spark, bodies):
    bodies = [b + "\r\n\r".encode() + bytes([0xEF, 0xBF, 0xBD, 0xEE, 0x80, 0x80, 0xC3]) + b
              for b in bodies]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b binary")
    got = {r["i"]: r["h"] for r in df.select("i", decode_body(F.col("b")).alias("h")).collect()}
    for i, b in enumerate(bodies):
        text = b.decode("utf-8", errors="ignore").replace("\r\n", "\n").replace("\r", "\n")
        assert got[i] == text


def test_named_and_padded_references_and_quoted_ends(spark):
    import html

    from hookline.functions.html import unescape

    texts = ["a &mdash; b &eacute;", "&#00000000065;", "&notit; &not", "&amp;amp &copy2", "&bogus; &lt", "&#0;"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(unescape(F.col("t"))).collect()]
    assert got == [html.unescape(t) for t in texts]
