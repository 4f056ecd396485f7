"""Helpers for building small synthetic corpora and reading the sample tables without Spark."""

import random
import re

import duckdb
import pyarrow.parquet as pq

from eventmart.operators.frames import from_rows
from eventmart.plain_sql import statement

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = "key size node words lines document score position origin block spans count kind removed copy_no".split()


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns to test name collisions."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs_df = from_rows(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def read_sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_reference_sql(data_dir, query_name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return sorted(connection.execute(statement(query_name)).fetchall())


def sort_rows(rows):
    return sorted((tuple(row) for row in rows), key=repr)
