"""Helpers for small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sweepframe.llm.tables import SCHEMAS
from sweepframe.runtime import create_local_dataframe

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = """count group band size target position taken keep matches line_no n_words host p label ids word
    component_id license score""".split() + [
    "a.b",
    "with space",
]


def make_dataframe(spark, rows, schema="doc_id long, text string", clashing=True):
    """Create a DataFrame. If `clashing`, add columns whose names collide with the operators' internal columns."""
    rows = create_local_dataframe(spark, rows, schema)
    return rows.withColumns(
        {
            name: F.lit(name)
            for name in CONFLICTING_COLUMNS
            if clashing and name not in rows.columns
        }
    )


def assert_columns_preserved(result, docs):
    assert result.columns == docs.columns
    extra_columns = [name for name in CONFLICTING_COLUMNS if name in docs.columns]
    assert all(row[name] == name for row in result.collect() for name in extra_columns)


def generate_words(seed, n_words, vocabulary=5000):
    """Sample synthetic words from a vocabulary with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocabulary ** rng.random() ** 0.5) for _ in range(n_words))
    return [
        "".join(ascii_lowercase[int(digit) * 7 % 26] for digit in str(word_id * 37))
        for word_id in word_ids
    ]


def lowercase_ascii(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def index_by_key(df, key="doc_id"):
    """Collect the rows into a dict indexed by `key`, which must be unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_corpus_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(Path(folder, f"{name}.parquet")))
        return connection.sql(statement).to_arrow_table()
