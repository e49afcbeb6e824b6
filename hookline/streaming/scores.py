"""Scores of stored fetches as they arrive, from a study fitted earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hookline.operators.robots import robots_allowed
from hookline.plans.stored_study import StoredStudy, load_study, store_fitted_study
from hookline.schema import ATTRIBUTE_NAMES, FEATURE_NAMES
from hookline.session import scratch_path
from hookline.sources.tables import read_robots_files, read_tls_certs, read_url_records, table_path
from hookline.streaming.features import STATE_ON_DISK, fetch_feature_rows, read_fetch_stream


def score_fetches(fetches: DataFrame, study: StoredStudy, urls: DataFrame, robots: DataFrame, certs: DataFrame) -> DataFrame:
    """Score every successful, permitted fetch by its own page, once for each listed record with
    its URL, or once without a record: fetch_id, record_id, url, fetched_at, score, prediction.

    Works on a stream as on a table. A fetch delivered again gives no further row. Pages are parsed
    before anything is joined, so no page text is shuffled."""
    parsed = fetch_feature_rows(fetches, certs)
    pages = robots_allowed(parsed, robots, "url").where("allowed").select(*parsed.columns).dropDuplicates(["fetch_id"])
    listed = urls.select("record_id", F.col("URL").alias("_listed"), *ATTRIBUTE_NAMES)
    rows = pages.join(listed, pages["url"] == listed["_listed"], "left")
    return study.score(rows.select("fetch_id", "record_id", "url", "fetched_at", *FEATURE_NAMES, *ATTRIBUTE_NAMES))


def start_score_stream(spark: SparkSession, folder: str, study: StoredStudy, sink: str, checkpoint: str) -> StreamingQuery:
    """Append the scores of fetches that have arrived since the last run to the table ``sink``."""
    spark.conf.set(*STATE_ON_DISK)
    scored = score_fetches(read_fetch_stream(spark, table_path(folder, "crawled_pages")), study, read_url_records(spark, folder),
                           read_robots_files(spark, folder), read_tls_certs(spark, folder))
    return (scored.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_page_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fitted study, then score the stored fetches as a stream."""
    base = scratch_path(spark, "score-stream")
    store_fitted_study(spark, folder, f"{base}/study")
    start_score_stream(spark, folder, load_study(spark, f"{base}/study"), f"{base}/scores", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/scores")
