"""Spare rows a shuffle when only few of them can meet a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def with_match_flag(rows: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: false only for rows whose ``key`` is surely not in ``keys``.

    ``keys`` has one column. Its hashes set bits of a bitmap of fixed size (1 MB, whatever
    the number of keys), which is broadcast as rows of 64 bits. With very many keys most
    bits are set and most rows get true, which costs time but no result: the caller still
    joins the flagged rows exactly.
    """
    name = keys.columns[0]
    bit = F.pmod(F.xxhash64(F.col(name)), F.lit(BITS))
    bitmap = (keys.select(bit.alias("bit"))
              .groupBy(F.shiftright("bit", 6).alias("_slot"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("_bits")))
    own = F.pmod(F.xxhash64(key), F.lit(BITS))
    return (rows.withColumn("_bit", own).withColumn("_slot", F.shiftright("_bit", 6))
            .join(F.broadcast(bitmap), "_slot", "left")
            .withColumn(flag, F.coalesce(F.expr(
                "(shiftrightunsigned(_bits, cast(_bit & 63 as int)) & 1L) = 1L"), F.lit(False)))
            .drop("_bit", "_slot", "_bits"))
