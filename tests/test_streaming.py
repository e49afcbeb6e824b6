"""The feature stream equals the batch computation and survives a restart; the
upsert table equals the judged pages whatever the batch split."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from hookline.operators.pages import latest_page_per_url, page_features
from hookline.schema import FEATURE_NAMES
from hookline.sources.tables import read_crawled_pages, read_robots_files, read_tls_certs, read_url_records, table_path
from hookline.streaming import features as streaming
from hookline.streaming.features import fetch_feature_rows, merge_page_features, start_feature_stream, upsert_batches
from hookline.streaming.progress import crawl_progress, read_progress, start_progress_stream
from hookline.streaming.scores import score_fetches


def _rows(df, key):
    return sorted(tuple(r) for r in df.select(key, *FEATURE_NAMES).collect())


def test_stream_equals_batch_and_restarts(spark, small):
    certs = read_tls_certs(spark, small)
    base = tempfile.mkdtemp(prefix="stream-test-")
    sink, ckpt = os.path.join(base, "sink"), os.path.join(base, "ckpt")
    source = table_path(small, "crawled_pages")
    start_feature_stream(spark, source, certs, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink)
    start_feature_stream(spark, source, certs, sink, ckpt).awaitTermination()
    again = spark.read.parquet(sink)
    assert first.count() == again.count()
    pages = read_crawled_pages(spark, small).dropDuplicates(["fetch_id"])
    batch = fetch_feature_rows(pages, certs)
    assert again.select("fetch_id").distinct().count() == again.count()
    assert _rows(again, "fetch_id") == _rows(batch, "fetch_id")


def test_upsert_equals_judged_pages(spark, small):
    pages = read_crawled_pages(spark, small)
    certs = read_tls_certs(spark, small)
    expect = page_features(latest_page_per_url(pages), certs)
    for key in (F.to_date("ingested_at"), F.lit(1), F.col("fetch_id") % 3):
        target = tempfile.mkdtemp(prefix="upsert-test-")
        table = upsert_batches(spark, pages, certs, key, target)
        assert _rows(table, "url") == _rows(expect, "url")


def test_a_batch_rewrites_only_its_buckets(spark, small, tmp_path):
    pages, certs, target = read_crawled_pages(spark, small), read_tls_certs(spark, small), str(tmp_path / "table")
    table = upsert_batches(spark, pages, certs, F.lit(1), target)
    rows, files = _rows(table, "url"), set(glob.glob(f"{target}/bucket=*/*.parquet"))
    url = table.first()["url"]
    merge_page_features(pages.where(F.col("url") == url), certs, target)
    spark.catalog.refreshByPath(target)
    assert _rows(spark.read.parquet(target), "url") == rows
    assert len(files - set(glob.glob(f"{target}/bucket=*/*.parquet"))) == 1 < len(files)


def test_stream_keeps_late_files_and_repeated_fetches(spark, small):
    certs = read_tls_certs(spark, small)
    pages = read_crawled_pages(spark, small)
    base = tempfile.mkdtemp(prefix="stream-test-")
    source, sink, ckpt = (os.path.join(base, x) for x in ("source", "sink", "ckpt"))
    newest = pages.where("fetch_id % 3 = 0")
    newest.coalesce(1).write.parquet(source)
    start_feature_stream(spark, source, certs, sink, ckpt).awaitTermination()
    pages.orderBy(F.desc("ingested_at")).repartition(4).write.mode("append").parquet(source)
    start_feature_stream(spark, source, certs, sink, ckpt).awaitTermination()
    expect = fetch_feature_rows(pages.dropDuplicates(["fetch_id"]), certs)
    assert _rows(spark.read.parquet(sink), "fetch_id") == _rows(expect, "fetch_id")


def test_batches_of_the_report_follow_bytes_not_files(spark, small, tmp_path, monkeypatch):
    pages, source = read_crawled_pages(spark, small), str(tmp_path / "source")
    pages.repartition(6).write.parquet(source)
    expect = sorted(map(str, crawl_progress(pages).collect()))
    for limit, batches in ((streaming.BATCH_BYTES, 1), (1, 6)):
        monkeypatch.setattr(streaming, "BATCH_BYTES", limit)
        report = str(tmp_path / f"report-{limit}")
        start_progress_stream(spark, source, report, str(tmp_path / f"state-{limit}")).awaitTermination()
        assert len(glob.glob(f"{report}/batch=*")) == batches
        assert sorted(map(str, read_progress(spark, report).collect())) == expect


def test_many_small_files_cost_the_feature_stream_one_batch(spark, small, tmp_path):
    """Each batch sends the certificates to every task, so batches must not grow with the files."""
    pages, certs = read_crawled_pages(spark, small), read_tls_certs(spark, small)
    source, sink, state = (str(tmp_path / x) for x in ("source", "sink", "state"))
    pages.repartition(6).write.parquet(source)
    start_feature_stream(spark, source, certs, sink, state).awaitTermination()
    assert len(glob.glob(f"{state}/commits/[0-9]*")) == 1
    assert _rows(spark.read.parquet(sink), "fetch_id") == _rows(fetch_feature_rows(pages.dropDuplicates(["fetch_id"]), certs), "fetch_id")


def test_no_batch_sends_the_certificates_through_the_driver(spark, small, tmp_path, capsys):
    query = start_feature_stream(spark, table_path(small, "crawled_pages"), read_tls_certs(spark, small), str(tmp_path / "sink"), str(tmp_path / "state"))
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_scoring_shuffles_no_page_text(spark, small, capsys):
    class Unscored:
        score = staticmethod(lambda rows: rows)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        score_fetches(read_crawled_pages(spark, small), Unscored, read_url_records(spark, small),
                      read_robots_files(spark, small), read_tls_certs(spark, small)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert moved and not any("fetch_id#" in part and ("body#" in part or "html#" in part) for part in moved)
