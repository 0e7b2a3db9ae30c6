"""Small synthetic text corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka lo mi nu pe ra si to vu we xa yo zé ür bri dan".split()


def prose(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(length))


LONG_TEXT = prose(9001, 70_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "ÉCOLE école no-break  wide \x1c\x85 \x00",
    "﻿😀 日本語のテキスト 𝒳𝒴 😀",
    "\nline\n\nline\n \n \nline \nline\r\n",
    "same " * 50,
    "x" * 5000,
    LONG_TEXT,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) or (id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign IDs to the texts and edge cases, then add a duplicate row, duplicate ID and null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (0, prose(9002)), (None, prose(9003))]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator generates."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "_place", "_key_hash", *names)}
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
