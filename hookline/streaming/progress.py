"""A live report of the crawl: fetches, bytes and late arrivals by hour and status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hookline.session import scratch_path
from hookline.sources.tables import table_path
from hookline.streaming.features import STATE_ON_DISK, read_fetch_stream

REPORT = "hour timestamp, http_status int, fetches long, bytes long, late long, batch long"


def crawl_progress(fetches: DataFrame) -> DataFrame:
    """One row per UTC hour of fetching and status (null: no response), each fetch_id counted once.

    ``late`` counts fetches that landed more than a day after they were made."""
    facts = fetches.select("fetch_id", "http_status", F.date_trunc("hour", "fetched_at").alias("hour"),
                           F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("size"),
                           (F.col("ingested_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")).cast("long").alias("late"))
    return facts.dropDuplicates(["fetch_id"]).groupBy("hour", "http_status").agg(
        F.count("*").alias("fetches"), F.sum("size").alias("bytes"), F.sum("late").alias("late"))


def start_progress_stream(spark: SparkSession, source: str, report: str, checkpoint: str) -> StreamingQuery:
    """Keep the table ``report`` current: each batch of files writes the rows it changed, and the
    latest row of an hour and status holds. A batch run again replaces its own rows."""
    spark.conf.set(*STATE_ON_DISK)

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{report}/batch={batch}")

    return (crawl_progress(read_fetch_stream(spark, source)).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_progress(spark: SparkSession, report: str) -> DataFrame:
    """The report as it stands."""
    rows = spark.read.schema(REPORT).parquet(report)
    latest = rows.groupBy("hour", "http_status").agg(F.max_by(F.struct("fetches", "bytes", "late"), "batch").alias("now"))
    return latest.select("hour", "http_status", "now.*")


def stream_crawl_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Run the report over the stored fetches."""
    base = scratch_path(spark, "progress-stream")
    start_progress_stream(spark, table_path(folder, "crawled_pages"), f"{base}/report", f"{base}/checkpoint").awaitTermination()
    return read_progress(spark, f"{base}/report")
