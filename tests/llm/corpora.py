"""Small test corpora. All text is synthetic."""

import random

import duckdb

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "🙂 naïve text 日本語",
    "﻿▁ a  b \x00",
]


def prose(seed, length=120, vocabulary=2000):
    """Generate `length` random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(length))


def documents(spark, texts):
    """Create a documents DataFrame from texts (assigned IDs from 0) or from tuples of the leading columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return spark.createDataFrame(
        [row + (None,) * (5 - len(row)) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df, names):
    """Add string columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names.split()))


def connect(folder):
    """Open an in-process DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection
