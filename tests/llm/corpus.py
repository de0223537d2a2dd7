"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emotally.llm.texts import TextBatch

DOCS_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "key",
    "note",
    "row",
    "group",
    "count",
    "place",
    "label",
    "size",
    "_salt",
    "a.b",
    "x y",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstß" for vowel in "aeiouü"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), schema
    ).coalesce(3)


def make_docs(spark, texts):
    return table(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df, *extra_columns):
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each set to the sentinel value "mine"."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def assert_conflicting_columns_preserved(rows):
    assert rows
    assert all(
        row.asDict()[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_sentence(rng: random.Random, num_words: int = 9) -> str:
    return " ".join(random_words(rng, num_words)) + "."


def random_prose(rng: random.Random, num_sentences: int = 8) -> str:
    return " ".join(
        random_sentence(rng, rng.randint(5, 14)) for _ in range(num_sentences)
    )


def random_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: a navigation menu, symbol noise, all caps or a single repeated word."""
    words = random_words(rng, rng.randint(30, 90))
    repeated_word_text = " ".join(words[:1] * len(words))
    return rng.choice(
        [
            " | ".join(words),
            "$$$ ".join(words),
            "!! ".join(words).upper(),
            repeated_word_text,
        ]
    )


def words_of(text, lower=False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def batch(texts) -> TextBatch:
    return TextBatch.of(pa.array(texts, pa.string()))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()
