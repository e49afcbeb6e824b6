"""Column expressions over the lines of a text, shared by the line operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space that separates words and is stripped from lines.
WHITE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text split at newlines; a null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased; other letters stay.

    Lines of ASCII only take the faster built-in lower()."""
    bare = F.btrim(line, F.lit(WHITE))
    return F.when(F.length(line) == F.octet_length(line), F.lower(bare)).otherwise(
        F.translate(bare, _UPPER, _LOWER))


def two_hashes(value: Column) -> list[Column]:
    """Two independent 64-bit hashes, together safe to stand for the value in any corpus."""
    return [F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2")]
