"""Column expressions shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """Return the document id cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit(""))).alias(
        col_name
    )


def document_key() -> Column:
    """Build a document join key that works even when ids are null or shared by different texts."""
    return struct(doc_id(), F.hash(text_bytes()).alias("text_hash")).alias("doc")


def word_count() -> Column:
    """Count the words in the text, splitting on ASCII whitespace."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid clashes with intermediate columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the input columns packed by `pack_row`."""
    return df.select("row.*")
