"""Column expressions and readers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of characters other than these six ASCII blanks.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"\x20\x09-\x0D"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null.

    Each word shrinks to one letter before the blanks go, so a long text needs
    no array of its words.
    """
    marks = F.translate(F.regexp_replace(text, f"[^{BLANK_CLASS}]+", "w"), BLANKS, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """Whether a document belongs to the fixed part, one in ``parts``, that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))


def blocks(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes that end behind a space, so that no word is cut."""
    start = 0
    while len(data) - start > size:
        end = data.find(b" ", start + size) + 1
        if not end:
            break
        yield data[start:end]
        start = end
    yield data[start:]
