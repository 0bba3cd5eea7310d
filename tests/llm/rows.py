"""Small document tables for the tests of corpus preparation."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None] | dict[int, str | None], **extra: str) -> DataFrame:
    """A documents table with these texts, and constant extra columns if given."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t)) for i, t in items]
    df = spark.createDataFrame(rows, SCHEMA)
    for name, kind in extra.items():
        df = df.selectExpr("*", f"cast(1 as {kind}) AS {name}")
    return df


def words(n: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


#: Texts that each operator must take: null, empty, blank, one word, odd white space, wide characters, one very long word.
ODD = [None, "", "  \n\t ", "word", "a\x0bb\x0cc\r\n\nd", " é ß 漢字 😀 é", "x" * 70_000, "a " * 3000]
