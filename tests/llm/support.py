"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
LONG_TEXT = " ".join(f"Word{i % 5003}é," for i in range(250_000))

# Covers nulls in every column, blank and very long texts, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (4, "One", "b"),
    (5, "two Words ", "b"),
    (6, "The same row, twice over.", "é"),
    (6, "The same row, twice over.", "é"),
    (7, "One id", "a"),
    (7, "with another text 😀 漢字", "Z"),
    (None, "A document without any id", None),
    (None, "one", "b"),
    (-8, LONG_TEXT, "a"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key document row rows kept digest winner fingerprint size queue position label toxicity _rank".split()

# Characters and strings on which tokenizers and word splitters are most likely to disagree.
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(
        [*"aeZÉΣİ1٣.,'_<|>=-$😀漢▁̸́\x00\x1c\x85\xa0 　\n\r\t\v", *[" "] * 8]
        + ["'s", "'ll", "the", "ing", "<|endoftext|>", "<s>", "\r\n"]
    ),
    max_size=40,
).map("".join)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of `doc_id`, `text` and, optionally, `source`."""
    return spark.createDataFrame(_to_arrow_table(rows, DOCUMENT_SCHEMA))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def write_rows(
    data_dir: Path,
    table: str,
    rows: Iterable[tuple],
    schema: pa.Schema = DOCUMENT_SCHEMA,
) -> str:
    pq.write_table(_to_arrow_table(rows, schema), data_dir / f"{table}.parquet")
    return str(data_dir)


def read_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(data_dir / f"{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def random_sentence(rng: random.Random, num_words: int) -> str:
    syllables = "ba de fi go ku la me ni po ru sa te".split()
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
