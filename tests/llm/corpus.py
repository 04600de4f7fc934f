"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  Two  words ",
    "Ünï çödé 日本語のテキスト 😀 no-break em\x00nul",
    "a " * 40,
    "line\nline\n\n\nline\r\nline \n \n ",
    "<|endoftext|> <s> ▁mark x<|endoftext|>y",
    "x" * 3000,
]


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words from a skewed distribution in which lower word IDs are more frequent."""
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of the texts, with sequential IDs starting at 0."""
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts)).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one with a dotted name, to simulate unrelated input columns."""
    return df.withColumns({name: F.lit("clutter") for name in (*names, "dotted.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by the key column, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def _make_word(word_id: int) -> str:
    syllables = "an re th ing ou st ble he on er".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
