"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi ne su ta ri vo pe an el or un sé bü ño".split()
# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "block",
    "row",
    "start",
    "digest",
    "node",
    "fields",
    "band",
    "key",
    "lane",
    "a.b",
]


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences and paragraphs of pseudo-words."""
    rng = random.Random(seed)
    parts = []
    capitalize_next = True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        parts.append((word.capitalize() if capitalize_next else word) + separator)
        capitalize_next = "." in separator
    return "".join(parts).rstrip(",. \n") + "."


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, duplicates, and empty, repetitive, non-ASCII or very long text."""
    passage = generate_prose(100, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, f"{generate_prose(1, 60)} {passage} {generate_prose(2, 40)}"),
        (6, f"{passage}\n{generate_prose(3, 80)}"),
        (6, f"{generate_prose(4, 90)} {generate_prose(3, 80)}"),
        (7, generate_prose(5, 120)),
        (7, generate_prose(5, 120)),
        (None, f"{generate_prose(6, 70)} {passage}"),
        (None, None),
        (
            -8,
            "naïve 日本語 😀 no\u00a0break \x00 \x1c\x85\u2028 <|endoftext|> it's  "
            * 12,
        ),
        (9, "a" * 3000),
        (10, "spam " * 900),
        (11, generate_prose(6, 70)),
        (2**62, generate_prose(7, 110_000) + " " + passage.replace(" ", "  ")),
    ]


def create_docs_df(
    spark: SparkSession, docs: list[tuple], n_partitions: int = 3
) -> DataFrame:
    ids = [doc[0] for doc in docs]
    texts = [doc[1] for doc in docs]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def assert_clashing_columns_survive(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset of tuples, recursively converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, rows))
