"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe
from tests.comparison import get_executed_plan, collect_records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "words",
    "lines",
    "host",
    "kept",
    "score",
    "measures",
    "quality",
    "text_hash",
    "fingerprint",
    "count",
    "row",
    "key",
    "ids",
    "start",
    "group",
    "spans",
    "notices",
    "docs",
    "names",
    "block",
)


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "an",
        "or",
        "thi",
        "es",
        "ül",
        "pa",
    ]
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "no\u00a0break\u2003spaces \x1f stay İN ÉCOLE",
    "🚕 astral 𝒳 text 🚕 astral 𝒳 text\x00",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "a" * 3000,
    "la " * 400,
    prose(-1, 40_000),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "s"
) -> DataFrame:
    return rows_of(spark, ((doc_id, text, source) for doc_id, text in enumerate(texts)))


def rows_of(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) tuples."""
    document_rows = (
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    )
    return make_dataframe(spark, DOCUMENT_SCHEMA, document_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_by_id(df: DataFrame, value_column: str, id_column: str = "doc_id") -> dict:
    return {
        row[id_column]: row[value_column]
        for row in collect_records(df.select(id_column, value_column))
    }


def assert_native_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(
        name in plan for name in ("Python", "Pandas", "InArrow", "NestedLoop")
    )
