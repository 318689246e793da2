"""Helpers for small test corpora. All texts are synthetic, generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairlead.llm.documents import WORD_PATTERN
from fairlead.operators.frames import literal_frame

SYLLABLES = (
    "ba be da do fi fu ka ko la li ma mo na né pa pi ra ru sa so ta tü va zo".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "two words",
    "no\xa0break\N{EM SPACE}em\x1cfile\x85next \x00 nul",
    "日本語の文章 😀 é",
    "a\r\nb\r\na\r\n\n\n \na\r",
    "x" * 5_000,
]

# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = (
    "address bands bytes content copies digest document entry hash kept lane length node n_words"
    " page payload place pool position row score shard size slot spans start unit weight"
).split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_suffix: str = ""
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    return literal_frame(
        spark, rows, f"doc_id long, text string{schema_suffix}"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit("extra") for name in [*extra_columns, "odd.name"]})
