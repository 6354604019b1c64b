"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "an be co dé er fa gu hi is jo ka lü mo ñe or pi ra su".split()
_COMMON_WORDS = ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it")

# Column names that operators use internally, plus names that need escaping in Spark.
CONFLICTING_COLUMNS = (
    *(
        "version",
        "spans",
        "start",
        "count",
        "bucket",
        "digest",
        "runs",
        "row",
        "root",
        "member",
        "signature",
        "terms",
    ),
    *(
        "utf8",
        "given_0",
        "other_0",
        "right_doc_id",
        "lot",
        "votes",
        "features",
        "label",
        "a.b",
        "odd `name`",
    ),
)


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(num_words)]


def generate_text(num_words: int, seed: int, words_per_line: int = 12) -> str:
    tokens = words(num_words, seed)
    lines = (
        " ".join(tokens[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_cols`` to ``docs``, each holding its own name as a literal."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )
