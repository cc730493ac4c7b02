"""Synthetic test documents with deliberate edge cases."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowcast.operators.frames import create_small_table

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = """
    row doc content hash count size start end score fit kept keep_id group_size fingerprint node
    root component_id spans ids position target taken block toxic sections lane _salt _word n_links
    a.b
""".split()

_SYLLABLES = (
    "an ber ché do en fü ga hi jo ka lum mi ño or pa qui ra st tion ul ve wy".split()
)


def prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, duplicate texts and rows, and a huge text."""
    duplicate_text = prose(1, 150)
    duplicate_row_text = prose(2, 120)
    return [
        (1, None, "b"),
        (2, "", None),
        (3, " \t\r\n", "a"),
        (4, "One", "a"),
        (5, duplicate_text, "a"),
        (6, duplicate_text, "b"),
        (None, duplicate_text, None),
        (None, prose(3, 90), "b"),
        (7, duplicate_row_text, "é"),
        (7, duplicate_row_text, "é"),
        (7, prose(4, 100), "a"),
        (8, duplicate_text.upper() + " ", "Z"),
        (9, "Café café ΟΔΟΣ İ 😀 日本語 x y\x00\x1c it's <|endoftext|>a 12", "a"),
        (-(2**63), f"{prose(5, 40)}\n\n{prose(6, 3)}.\n", "Z"),
        (2**63 - 1, f"{prose(7, 30_000)}\n{duplicate_text[:500]}\n{'na' * 1500}", "b"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) rows and add the clashing columns."""
    padded = [(*row, None)[:3] for row in rows]
    return add_clashing_columns(
        create_small_table(spark, padded, "doc_id long, text string, source string")
    )


def add_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
