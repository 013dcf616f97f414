"""Helpers for building small test tables. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "counts",
        "found",
        "spans",
        "removed",
        "remaining",
        "kept",
        "score",
        "size",
        "number",
    ),
    *(
        "quality",
        "in_target",
        "entities",
        "digest",
        "ids",
        "start",
        "bundle",
        "component",
        "n_words",
        "turns",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "nul\x00byte and no-break separator \x1c \x85",
    "ÀÉ İ ß Σ 漢字 🌊🌊 é ▁ ﻿",
    "x" * 5000,
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Sample words uniformly from ``vocab_size`` distinct words, so that two texts share no passage by chance."""
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocab_size)) for _ in range(n_words))


def word(word_id: int) -> str:
    """Return a unique lowercase word for ``word_id``."""
    return "".join(
        ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "we")[int(digit)]
        for digit in str(word_id)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given column names and types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string()).coalesce(3)
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def labels(
    spark: SparkSession, rows: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``quality``."""
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Number ``texts`` from 0 and add edge-case texts, a very long text, a duplicate row, a reused id and null ids."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, random_text(90_001, 160_000, 100_000)])
    )
    return [
        *rows,
        rows[0],
        (1, random_text(90_002, 60)),
        (None, random_text(90_003, 60)),
        (None, None),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run ``statement`` in DuckDB over the tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return sort_rows(connection.sql(statement).fetchall())
