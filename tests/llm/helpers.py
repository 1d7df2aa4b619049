"""Builders for small test corpora. All text here and in the tests is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskqueue.llm.jobs import SCHEMAS
from riskqueue.operators.sizing import create_local_df
from riskqueue.sources.tables import table_path

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "count row value kind start end group bucket path slot shards depth address rank label draw "
    "score words spans others text_key set_id length offset piece item_id payload digest levels"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 34",
    "\x00   \U0001f600 İß",
    "﻿one two",
)


def random_text(n_words: int, seed: int, letters: str = string.ascii_lowercase) -> str:
    """Generate random words, so that texts with different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "changed") -> str:
    """Replace the words at `positions` with `prefix` followed by the position."""
    replacements = {position: f"{prefix}{position}" for position in positions}
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace, lowercasing only A-Z."""
    return split_words((text or "").encode().lower().decode())


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text[, language[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMAS["documents"]).coalesce(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(statement).to_arrow_table()


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect `df` into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def normalize_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to a sorted list of tuples for null-safe, order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
