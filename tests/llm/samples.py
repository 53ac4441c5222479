"""Builders for small test corpora. All texts, words, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetide.llm.corpus import TABLE_SCHEMAS
from tests.samples import ARROW_TYPES

TYPES = {**ARROW_TYPES, "array<double>": pa.list_(pa.float64())}

SYLLABLES = "ka lo mi ren tu sha vé dor pin ul et zo ban fi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\twords",
    "\n three small words \n",
    "ÉCOLE École İstanbul STRASSE ß 😀 漢字\xa0no\u2003break \x1c \x00 end",
    "same line\nsame line\n\n\nsame line\r\n \nsame line",
    "x" * 20_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(source: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with occasional line breaks."""
    sentences = []
    while n_words > 0:
        length = min(source.randint(5, 14), n_words)
        words = (
            "".join(source.choices(SYLLABLES, k=source.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(
            " ".join(words).capitalize() + source.choice([". ", ". ", ".\n"])
        )
        n_words -= length
    return "".join(sentences).strip()


def junk(source: random.Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps exclamations or symbol-heavy text."""
    words = split_words(prose(source, n_words))
    return source.choice(
        [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
    )


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: TYPES[data_type] for column, data_type in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[Sequence], partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with the named corpus table's schema, filling missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows)).repartition(partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's own column names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("mine") for name in (*column_names, "odd.name")})


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every corpus table as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
