"""Incremental feature tables: an append-only stream and a per-URL upsert table.

``stream_page_features`` reads stored fetches as a Structured Streaming source and appends one
feature row per successful fetch. The ids met so far are the stream's keyed state, so a file
costs no more when the table is large, and a late file, a copy in another file or a restart
neither loses nor doubles a fetch.

``upsert_page_features`` merges batches of fetches into a per-URL table where the latest
successful fetch wins. The table is split by a hash of the URL, and a batch reads and rewrites
only the buckets of its own URLs. Running a batch again changes nothing, and batches may
arrive in any split or order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.functions.html import decode_body
from hookline.operators.pages import page_features, successful_fetches
from hookline.schema import CRAWLED_PAGES_SCHEMA, FEATURE_NAMES
from hookline.session import materialize, scratch_path
from hookline.sources.tables import read_crawled_pages, read_tls_certs, table_path

#: Keeps stream state on disk instead of in the executors' heap.
STATE_ON_DISK = ("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Bytes of files that a batch takes. Every batch opens all state and reads the static tables
#: again, so their number must follow the data that has arrived, not how many files hold it.
BATCH_BYTES = 1 << 30


def fetch_feature_rows(fetches: DataFrame, certs: DataFrame) -> DataFrame:
    """Feature rows of successful fetches, each from its own body:
    ``fetch_id, url, fetched_at`` and the 42 features (all null on a void page)."""
    ok = successful_fetches(fetches).select(
        "fetch_id", "url", "fetched_at", decode_body(F.col("body")).alias("html"))
    return page_features(ok, certs, keep=["fetch_id", "fetched_at"]).select(
        "fetch_id", "url", "fetched_at", *FEATURE_NAMES)


def read_fetch_stream(spark: SparkSession, source: str) -> DataFrame:
    """Stored fetches as a stream, ``BATCH_BYTES`` at a time, from the folder, file or glob ``source``.

    Files count however old they are when they arrive."""
    folder, _, name = source.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(CRAWLED_PAGES_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES).option("maxFileAge", "36500d")
    if "*" not in name:
        name = f"[{name[0]}]{name[1:]}"  # a glob for this name alone, so that it may be a single file
    return reader.option("basePath", folder).parquet(f"{folder}/{name}")


def start_feature_stream(spark: SparkSession, source: str, certs: DataFrame, sink: str,
                         checkpoint: str):
    """Start the append stream from the parquet files of ``source`` into ``sink``; runs until the
    available input is processed and returns the query handle.

    Pages are parsed before their ids are compared, so no page text is shuffled."""
    spark.conf.set(*STATE_ON_DISK)
    rows = fetch_feature_rows(read_fetch_stream(spark, source), certs).dropDuplicates(["fetch_id"])
    return (rows.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint)
                .trigger(availableNow=True)
                .start())


def stream_page_features(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature stream over the stored fetches and return the sink's rows."""
    certs = read_tls_certs(spark, folder)
    base = scratch_path(spark, "feature-stream")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    start_feature_stream(spark, table_path(folder, "crawled_pages"), certs, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)


BUCKETS = 64


def merge_page_features(batch: DataFrame, certs: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Merge the fetches of ``batch`` into the table ``target``, made if there is none.

    Of each URL the row with the latest ``fetched_at`` (then highest fetch_id) stays. Only
    buckets with a URL of the batch are read and replaced; ``buckets`` must stay the same for
    a table. One batch is merged at a time."""
    spark = batch.sparkSession
    new = materialize(fetch_feature_rows(batch, certs).withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(buckets)).cast("int")))
    touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
    new.limit(0).write.mode("append").parquet(target)  # so that there is a table
    rows = spark.read.schema(new.schema).parquet(target).where(F.col("bucket").isin(touched)).unionByName(new)
    cols = ["fetch_id", "fetched_at", *FEATURE_NAMES]
    won = rows.groupBy("bucket", "url").agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("w"))
    merged = materialize(won.select("url", *[F.col(f"w.{c}").alias(c) for c in cols], "bucket"))
    (merged.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def upsert_batches(spark: SparkSession, pages: DataFrame, certs: DataFrame,
                   batch_key: F.Column, target: str) -> DataFrame:
    """Merge ``pages`` into the table ``target`` one batch at a time, batches being the distinct
    values of ``batch_key`` in ascending order. Returns the table."""
    keys = [r[0] for r in pages.select(batch_key.alias("k")).distinct().orderBy("k").collect()]
    for k in keys or [None]:
        merge_page_features(pages.where(batch_key.eqNullSafe(F.lit(k))), certs, target)
    cols = ["url", "fetch_id", "fetched_at", *FEATURE_NAMES]
    return spark.read.schema(fetch_feature_rows(pages, certs).schema).parquet(target).select(*cols)


def upsert_page_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-URL features table by merging the stored fetches week by week of
    their landing time."""
    return upsert_batches(spark, read_crawled_pages(spark, folder), read_tls_certs(spark, folder),
                          F.date_trunc("week", "ingested_at"), scratch_path(spark, "feature-table"))
