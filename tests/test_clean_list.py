"""Copies in the labelled list and domains one typing slip apart."""

import duckdb

from hookline.functions.urls import url_domain
from hookline.plans import lists
from hookline.schema import ATTRIBUTE_NAMES, URL_RECORDS_SCHEMA
from hookline.sources.tables import read_url_records


def _listed(spark, folder, urls):
    """A made-up list of (record_id, URL, label) stored in ``folder``."""
    rows = [(i, url, label, *[None] * len(ATTRIBUTE_NAMES)) for i, url, label in urls]
    spark.createDataFrame(rows, URL_RECORDS_SCHEMA).write.parquet(f"{folder}/url_records.parquet")
    return str(folder)


def test_one_record_per_url(spark, tmp_path):
    urls = [(5, " HTTP://Ab.test/X", 1), (3, "http://ab.test/X\t", 1), (4, "http://ab.test/x", 0), (6, "http://Me@AB.test:80/", 0),
            (7, "http://me@ab.test:80/", 0), (8, "http://Me@ab.TEST:80/", 0), (9, "//Q.test", 1), (10, "//q.test", 0),
            (11, None, 1), (12, " \n", 0), (13, "No Host", 1), (14, "no host", 1), (15, "HTTP:///a", 1)]
    folder = _listed(spark, tmp_path, urls)
    kept = lists.clean_url_list(spark, folder, f"{folder}/aside")
    got = {r["record_id"]: (r["url_key"], r["records"]) for r in kept.collect()}
    assert got == {3: ("http://ab.test/X", 2), 4: ("http://ab.test/x", 1), 6: ("http://Me@ab.test:80/", 2), 7: ("http://me@ab.test:80/", 1),
                   13: ("No Host", 1), 14: ("no host", 1), 15: ("HTTP:///a", 1)}
    aside = {r["record_id"]: r["reason"] for r in spark.read.parquet(f"{folder}/aside").collect()}
    assert aside == {5: "copy", 8: "copy", 9: "labels differ", 10: "labels differ", 11: "no URL", 12: "no URL"}


def test_kept_and_set_aside_records_are_the_whole_list(spark, small, tmp_path):
    kept = lists.clean_url_list(spark, small, str(tmp_path / "aside"))
    whole = read_url_records(spark, small)
    assert kept.columns == ["url_key", "records", *whole.columns]
    ids = [r[0] for df in (kept, spark.read.parquet(str(tmp_path / "aside"))) for r in df.select("record_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in whole.select("record_id").collect())


def test_lookalikes_equal_comparing_all_pairs(spark, tmp_path):
    names = ["bank.test", "bnak.test", "banks.test", "bank.tet", "bonk.test", "bnaks.test", "aab.test", "aba.test", "baa.test", "ab.test",
             "ba.test", "bä.test", "b😀.test", "b.test", "google.test", "gogle.test", "ggoole.test", "goolge.test", "x" * 60, "x" * 61]
    urls = [(i, f"http://{name.upper() if i % 2 else name}:81/{i}", i % 3 % 2) for i, name in enumerate(names * 2)]
    folder = _listed(spark, tmp_path, urls + [(99, "http://1.2.3.4/", 1), (98, "http://1.2.3.5/", 1), (97, None, 0)])
    listed = lists.url_features(spark, folder).join(read_url_records(spark, folder), "record_id").select(
        "is_ip_address", "label", url_domain("URL").alias("domain")).toPandas()
    con = duckdb.connect()
    con.register("listed", listed)
    expected = {r[:2]: r for r in con.sql(lists.LOOKALIKE_DOMAINS_SQL).fetchall()}
    got = {(r[0], r[1]): tuple(r) for r in lists.lookalike_domains(spark, folder).collect()}
    # DuckDB compares UTF-8 bytes, and a character of several bytes is then more than one slip
    ascii_only = lambda rows: {k: v for k, v in rows.items() if (k[0] + k[1]).isascii()}
    assert ascii_only(got) == ascii_only(expected) and len(got) > 12
    assert {("ba.test", "bä.test"), ("b.test", "b😀.test"), ("bä.test", "b😀.test")} <= set(got)
