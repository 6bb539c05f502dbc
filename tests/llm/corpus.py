"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *"row text_hash digest scan score spans toxic words lines host class_id start end ids".split(),
    *"repeat n_words rare word segment kept _right_doc_id".split(),
    "dotted.name",
)
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t "),
    (903, "one"),
    (903, "one"),
    (None, "a row without an id"),
    (None, None),
    (904, "Ünï \x00 😀 çödé \u00a0 \r\n"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to catch name collisions."""
    return with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3))


class TextGenerator(random.Random):
    """Generates synthetic text from random syllables."""

    def word(self) -> str:
        return "".join(
            self.choices(
                "ba do fi gu ka le mo nu pé ri sa ß".split(), k=self.randint(1, 4)
            )
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def altered(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.word() + "x"
        return " ".join(words)
