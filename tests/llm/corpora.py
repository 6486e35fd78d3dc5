"""Builders for small test corpora. All texts, names and numbers in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "label score threshold rejected kept identity text_hash fingerprint row rows n_tokens item_id "
    "document calibrated spans found content count"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "en"),
    (4, "12 345 !?", "de"),
    (5, "Ünï 😀 çode and\x00more\x01 İ ß", "fr"),
    (6, generate_text(1, 60_000), "en"),
    (7, "x" * 300_000, "en"),
    (8, "the same row twice", "en"),
    (8, "the same row twice", "en"),
    (9, "one id", "de"),
    (9, "with two different texts", "de"),
    (None, "a text without any id", "fr"),
    (None, "the same row twice", None),
    (None, None, None),
    (-(2**62), "ab cd", "en"),
    (2**62, "a bcd", "en"),
]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text[, lang]) rows, with extra columns to expose collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).coalesce(num_partitions).withColumns(extra_columns)
    )


def collect_sorted_ids(rows: list[tuple] | DataFrame) -> list[int | None]:
    """Return the document IDs in ascending order, with nulls last."""
    rows = rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
    return sorted((row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id))
