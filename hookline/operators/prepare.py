"""Cleaning, joining and encoding of the labelled list and the features table.

Fitted steps (means, encodings) are computed once over the whole frame as small
aggregates and applied as column expressions or keyed joins, so every row is
transformed where it lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hookline.operators.ordering import ranked
from hookline.schema import ATTRIBUTE_NAMES, SUSPECT_ATTRIBUTES
from hookline.session import broadcast_if_small


def select_attributes(df: DataFrame, key: str = "URL") -> DataFrame:
    """``key`` and the 53 attributes in their fixed order; fails if one is missing."""
    missing = [c for c in [key, *ATTRIBUTE_NAMES] if c not in df.columns]
    if missing:
        raise ValueError(f"missing attribute columns: {missing}")
    return df.select(key, *ATTRIBUTE_NAMES)


def enrich(features: DataFrame, attributes: DataFrame, left_key: str = "url",
           right_key: str = "URL", small_left: bool = False) -> DataFrame:
    """Left join of feature rows to attribute rows on the URL.

    Keys match exactly, and a null key matches only a null key; duplicate right keys
    multiply rows and a left row without a match keeps null attributes. The right key
    column is dropped, and so are right columns whose name the left side has (such as a
    second label). With ``small_left`` (a features table of bounded size, such as
    a sample) its keys select the right rows first, by a broadcast if they are few, so only matching attribute rows are shuffled.
    """
    taken = [c for c in attributes.columns if c != right_key and c in features.columns]
    right = attributes.drop(*taken).withColumnRenamed(right_key, "_rk")
    if small_left:
        keys = features.select(F.col(left_key).alias("_lk")).distinct()
        right = right.join(broadcast_if_small(keys), F.col("_rk").eqNullSafe(F.col("_lk")), "left_semi")
    out = features.join(right, features[left_key].eqNullSafe(right["_rk"]), "left")
    return out.select(*features.columns, *[c for c in right.columns if c != "_rk"])


def zero_fill(df: DataFrame, skip: tuple[str, ...] = ("record_id", "label")) -> DataFrame:
    """Every null number becomes 0 and every null or empty text the text '0'.

    Whitespace-only text and all other values stay as they are.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in skip:
            cols.append(c)
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(c.isNull() | (c == ""), F.lit("0")).otherwise(c).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            cols.append(F.coalesce(c, F.lit(0).cast(f.dataType)).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def fill_categorical(df: DataFrame, columns: list[str], value: str = "Unknown") -> DataFrame:
    """Null text becomes ``value``; everything else is kept, case and spaces included."""
    return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(value)).alias(c)
                       if c in columns else F.col(c) for c in df.columns])


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Whole-frame mean of each column (one aggregate row).

    A mean lies within the column's range, so that of equal values is that value exactly."""
    def mean(c: str) -> F.Column:
        x = F.col(c).cast("double")
        return F.greatest(F.least(F.avg(x), F.max(x)), F.min(x)).alias(c)

    row = df.agg(*map(mean, columns)).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: list[str], means: dict | None = None) -> DataFrame:
    """Cast ``columns`` to double and fill nulls with the whole-frame column mean.

    A column with no value stays null. Pass ``means`` to apply means fitted elsewhere.
    """
    means = means if means is not None else column_means(df, columns)
    out = []
    for c in df.columns:
        if c in columns:
            m = means.get(c)
            x = F.col(c).cast("double")
            out.append((F.coalesce(x, F.lit(m)) if m is not None else x).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def value_codes(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` with their 0-based rank in code point order.

    Ranked with the distributed two-level method, so a column with as many distinct
    values as rows is encoded without a single-task sort."""
    d = df.select(F.col(column).alias("_v")).distinct()
    r = ranked(d, [F.col("_v")])
    return r.select("_v", (F.col("_rank") - 1).alias("_code"))


def label_encode(df: DataFrame, columns: list[str], codes: dict[str, DataFrame] | None = None) -> DataFrame:
    """Replace each text column by the rank of its value among the column's sorted
    distinct values (Spark string order is code point order). Nulls stay null.

    Pass ``codes`` (``value_codes`` by column) to apply ranks fitted elsewhere; a value
    they lack becomes null."""
    out = df
    for c in columns:
        own = codes[c] if codes else value_codes(df, c)
        out = (out.join(own, out[c] == own["_v"], "left")
                  .withColumn(c, F.col("_code").cast("bigint"))
                  .drop("_v", "_code"))
    return out.select(*df.columns)


def drop_leaky(df: DataFrame, denylist: list[str] = SUSPECT_ATTRIBUTES) -> DataFrame:
    """Drop the suspected leakage columns that exist, keeping the order of the rest."""
    return df.drop(*[c for c in denylist if c in df.columns])


def columns_by_kind(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[tuple[str, str]]:
    """``(column, 'text' | 'numeric')`` for each column in order, from the schema."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        out.append((f.name, "text" if isinstance(f.dataType, T.StringType) else "numeric"))
    return out


def column_kinds_frame(spark: SparkSession, df: DataFrame,
                       exclude: tuple[str, ...] = ()) -> DataFrame:
    """The column kinds of ``df`` as a table: ``position, column, kind``."""
    rows = [(i + 1, n, k) for i, (n, k) in enumerate(columns_by_kind(df, exclude))]
    return spark.createDataFrame(rows, "position int, column string, kind string")
