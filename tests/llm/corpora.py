"""Builders for small test corpora. All texts are synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length, lit

from termwise import plain_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "a",
    "Two words",
    "  leading,  double and trailing   ",
    "nul\x00inside\x1fand\x85more",
    "no break    em 　wide line",
    "İstanbul ΟΔΟΣ Straße é ́x ﻿mark",
    "日本語のテキスト 😀😀 𝒳 👩‍👩‍👧",
    "it's they're I'LL 'd '' 12345 3.14",
    "<|endoftext|>",
    "before  <|endoftext|> \n <|startoftext|>after<|ENDOFTEXT|> <|endof",
]
# Column names the operators use internally, for testing name collisions with input columns.
COLLIDING_COLUMNS = (
    "row key id size rank serial found clues leader bucket fingerprint statistics tie gap"
).split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    syllables = "an er in on ti re st ou en ch ci ón è ß la de mi ko".split()

    def generate_word() -> str:
        word = "".join(rng.choices(syllables, k=rng.choice((1, 2, 3, 3, 4))))
        return word + rng.choices(("", ",", ".", ".\n"), (85, 6, 7, 2))[0]

    return " ".join(generate_word() for _ in range(num_words)).capitalize()


def make_documents(spark, rows, partitions=3):
    """Build a `documents` DataFrame from (doc_id, text) pairs or from texts numbered from 0."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    metadata = {
        "lang": lit("en"),
        "source": lit("web"),
        "n_chars": length("text").cast("long"),
    }
    return spark.createDataFrame(table).repartition(partitions).withColumns(metadata)


def with_colliding_columns(df, *extra_columns):
    return df.withColumns(
        dict.fromkeys((*COLLIDING_COLUMNS, "a.b", *extra_columns), lit("extra"))
    )


def read_column_by_key(source_dir, table, key, column):
    columns = pq.read_table(f"{source_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns[key], columns[column]))


def run_reference_sql(query_name, source_dir, *tables):
    """Run the named reference SQL query in DuckDB over the given tables and return its rows."""
    connection = duckdb.connect()
    for table in tables:
        connection.sql(f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'")
    return connection.sql(plain_sql.load_statement(query_name)).fetchall()
