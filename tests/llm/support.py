"""Helpers for building small test corpora, with synthetic text made from random syllables."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "É é ñ 😀 雲",
    "a\0b a",
    "x " * 300,
    "y" * 5_000,
]

_SYLLABLES = "ka lo mi re tu san vel dor pi é ñu ba ge shi or an".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    words = [rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(num_words)]
    return " ".join(map("".join, words))


def generate_overlapping_texts(
    seed: object, vocabulary: str, num_texts: int, lengths: range
) -> list[str]:
    """Generate texts from a tiny vocabulary of one-letter words to produce varied overlaps."""
    rng = random.Random(str(seed))
    return [
        " ".join(rng.choices(vocabulary, k=rng.choice(lengths)))
        for _ in range(num_texts)
    ]


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    encoded = (text or "").encode()
    return re.findall(
        r"[^\x20\x09-\x0D]+", (encoded.lower() if fold_case else encoded).decode()
    )


def create_documents_df(spark, rows: Iterable[tuple | str | None]) -> DataFrame:
    """Create a documents DataFrame from texts (IDs start at 0) or tuples of leading columns."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows_with_ids]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def create_benchmark_df(spark, rows: Iterable[tuple | str | None]) -> DataFrame:
    return create_documents_df(spark, rows).select(
        F.col("doc_id").alias("item_id"), "text"
    )


def run_sql(data_dir: Path, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).fetchall()
