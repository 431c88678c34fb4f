"""Small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with the operators' internal columns or require quoting.
COLLIDING_COLUMNS = """
    _row text_hash _slice _salt count rows first serial start length anchor digest fingerprint
    expected weight window value kind items new bytes a.b `c`
""".split()

_SYLLABLES = "ba be bi ko ku da de fo gu ha ji lö mu né po qua ri su ti vo".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate lowercase pseudo-words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    syllable_counts = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def make_docs(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    with_n_chars = [
        row | {"n_chars": row["text"] and len(row["text"]) or None} for row in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(with_n_chars, SCHEMA))


def make_docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_docs(spark, enumerate(texts))


def make_edge_case_rows(snippet: str = "") -> list[tuple]:
    """Return rows covering nulls in every column, blank texts, duplicates and a very long text.

    ``snippet`` is inserted into the long text (near its end), the duplicate row and a null-id row.
    """
    duplicate_row = (5, f"{generate_text('repeated', 60)} {snippet}", "en", "web")
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n ", "en", None),
        (
            4,
            f"{generate_text('long', 60_000)} {snippet} {generate_text('end', 9)}",
            "de",
            "books",
        ),
        duplicate_row,
        duplicate_row,
        (6, generate_text("one of two", 50), "fr", "web"),
        (6, generate_text("two of two", 50), "fr", "web"),
        (None, f"{snippet} {generate_text('no id', 50)}", None, "news"),
        (None, generate_text("no id either", 50), "en", "news"),
        (7, "😀 \x00 漢字", "zh", "news"),
    ]


def add_colliding_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMNS``, with its own name as a literal value."""
    return docs.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMNS])


def make_edge_case_docs(spark: SparkSession, snippet: str = "") -> DataFrame:
    return add_colliding_columns(make_docs(spark, make_edge_case_rows(snippet)))


def colliding_columns_preserved(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)
