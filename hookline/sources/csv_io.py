"""CSV hand-off files between stages.

Written with a header in the given column order; fields holding a comma, quote, CR
or LF are quoted with doubled quotes, nothing is trimmed, nulls are empty fields.
Read back with every field as text, so a whitespace-only value or the text '0'
survives unchanged. ``read_url_csv`` loads a labelled list from such a file into types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.schema import URL_RECORDS_SCHEMA
from hookline.session import scratch_path

# A field that equals one of these is missing.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "lineSep": "\n",
}
_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> str:
    """Write ``df`` as headed CSV into folder ``out`` (a new folder under the
    session's checkpoint folder when not given) and return the folder."""
    path = out or scratch_path(spark, name)
    df.write.mode("errorifexists").options(**_WRITE).csv(path)
    return path


def read_back_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a folder of headed CSV files with every field as text; empty fields
    (missing values) come back as ''."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.options(**_READ).schema(schema).csv(path)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])


def read_url_csv(spark: SparkSession, path: str) -> DataFrame:
    """The labelled URL list from headed CSV, in the types of the stored table.

    Columns are found by name, whatever their order; a missing one raises ``ValueError``.
    Fields in ``MISSING`` become null, integers may carry '.0', other text stays as it is.
    """
    raw = spark.read.options(**_READ).csv(path)
    missing = [f.name for f in URL_RECORDS_SCHEMA if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")

    def typed(field: T.StructField) -> Column:
        value = F.when(~F.col(field.name).isin(MISSING), F.col(field.name))
        if isinstance(field.dataType, T.IntegralType):
            value = F.regexp_replace(value, r"\.0+$", "")
        return value.cast(field.dataType).alias(field.name)

    return raw.select(*[typed(f) for f in URL_RECORDS_SCHEMA])
