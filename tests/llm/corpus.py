"""Synthetic text data for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key record size bucket position values cell probability sampled doc fingerprint component_id"
    " score kept measures words outline digest page payload offset ids start draw seq a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İ ß ẞ  日本語 🙂\x00\x1c end",
    "a " * 5_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_STOP_WORDS = "the of and to in is a that for it".split()


def prose(seed: object, length: int = 120) -> str:
    """Generate deterministic text of pseudo-words and English stop words, in sentences and lines."""
    rng, words = random.Random(str(seed)), []
    for _ in range(length):
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.choice([2, 2, 3])))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudo_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0])
    return "".join(words).strip()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(name).alias(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.select("*", *extra_columns)
