"""Helpers for small test corpora. All texts are synthetic, including abusive and garbled ones."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "It's 2024: we'll pay $1,000.50!!  OK?\n\nYes\r\n",
    "ΟΔΟΣ İstanbul ﬁn e\u0301 \u0301x straße",
    "no\u00a0break\u00a0 \n wide\u3000 \u2003\tgaps\x1c\x85 end ",
    "银行保险 𠮷 🙂🙂 nul\0byte",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 5000,
    "again " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "text_hash",
    "size",
    "copies",
    "count",
    "words",
    "bucket",
    "p",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "leaf",
    "position",
    "tree",
    "digest",
    "node_id",
    "heads",
    "depth",
    "end",
    "pieces",
]


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of `doc_id`, `text` and optional `lang` and `source`."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def create_turns_df(spark, rows: list[tuple]) -> DataFrame:
    """Create a turns DataFrame from tuples of `conv_id`, `turn`, `role` and `text`."""
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


def create_docs_from_texts(spark, texts: list) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    return documents(spark, list(enumerate(texts)))


def write_corpus_tables(output_dir: Path, **tables: DataFrame) -> str:
    """Write the tables as Parquet and return the data directory for a job to read."""
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words, varied enough that long n-grams do not repeat in practice."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))


def plain_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, ordered by `sort_rows`."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
