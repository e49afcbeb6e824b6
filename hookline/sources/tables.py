"""Readers for the four raw tables.

Each reader takes a folder (or a full path) and returns a DataFrame with the
documented column names and types. Reads are lazy: Catalyst prunes the columns a
job does not use, so a query over URLs never touches page bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.schema import (
    CRAWLED_PAGES_SCHEMA,
    ROBOTS_FILES_SCHEMA,
    TLS_CERTS_SCHEMA,
    URL_RECORDS_SCHEMA,
)

_WIDENS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.StringType: (T.StringType,),
    T.BinaryType: (T.BinaryType,),
    T.BooleanType: (T.BooleanType,),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Check that every expected column exists with a readable type, then cast.

    Raises ``ValueError`` naming the missing or mistyped columns, so a job fails
    instead of returning rows built on a wrong layout.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in found]
    if missing:
        raise ValueError(f"{what}: missing columns {missing}")
    wrong = []
    for f in schema.fields:
        have = found[f.name]
        ok = _WIDENS.get(type(f.dataType))
        if ok is None:
            if have != f.dataType:
                wrong.append(f.name)
        elif not isinstance(have, ok):
            wrong.append(f.name)
    if wrong:
        raise ValueError(f"{what}: columns with unreadable types {wrong}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType) if found[f.name] != f.dataType else F.col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_url_records(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled URL list: record_id, URL, label and the 53 attributes.

    The stored schema is validated against the documented one; NaN in a double
    column becomes null. Text is left exactly as stored.
    """
    raw = spark.read.parquet(table_path(folder, "url_records"))
    return _conform(raw, URL_RECORDS_SCHEMA, "url_records")


def read_crawled_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fetches. Re-delivered rows (same fetch_id) are identical copies and are
    collapsed by the jobs that aggregate them, not here, so no body is shuffled twice."""
    raw = spark.read.parquet(table_path(folder, "crawled_pages"))
    return _conform(raw, CRAWLED_PAGES_SCHEMA, "crawled_pages")


def read_robots_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored robots.txt fetches per origin."""
    raw = spark.read.parquet(table_path(folder, "robots_files"))
    return _conform(raw, ROBOTS_FILES_SCHEMA, "robots_files")


def read_tls_certs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored TLS handshakes per host."""
    raw = spark.read.parquet(table_path(folder, "tls_certs"))
    return _conform(raw, TLS_CERTS_SCHEMA, "tls_certs")


def latest_robots(robots: DataFrame) -> DataFrame:
    """One row per origin: its latest robots.txt fetch (copies of a row collapse)."""
    return robots.groupBy("origin").agg(
        F.max_by(F.struct("status", "body"), "fetched_at").alias("r"),
        F.max("fetched_at").alias("fetched_at"),
    ).select("origin", "fetched_at", "r.status", "r.body")


def latest_certs(certs: DataFrame) -> DataFrame:
    """One row per host: its latest TLS observation (copies of a row collapse)."""
    return certs.groupBy("domain").agg(
        F.max_by(F.struct("handshake_ok", "issuer"), "observed_at").alias("c"),
    ).select("domain", "c.handshake_ok", "c.issuer")
