"""Builders for small test corpora. All text, addresses and credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "rank",
    "digest",
    "score",
    "copies",
    "words",
    "suspect",
    "component_id",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ya ze".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with IDs starting at 0. The other columns are null."""
    return table(spark, enumerate(texts), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(dice: random.Random, count: int) -> list[str]:
    return [
        "".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(count)
    ]


def prose(dice: random.Random, count: int) -> str:
    words = generate_words(dice, count)
    return " ".join(
        f"{' '.join(words[start : start + 9]).capitalize()}."
        for start in range(0, count, 9)
    )


def junk(dice: random.Random, count: int) -> str:
    words = generate_words(dice, count)
    return dice.choice(
        [
            " $$$ ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:2] * (count // 2)),
        ]
    )


def apply_random_edits(
    dice: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = dice.randrange(len(words)), dice.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = [f"x{dice.getrandbits(32)}"] * num_added
    return words


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
