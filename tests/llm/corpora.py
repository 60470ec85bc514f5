"""Synthetic test documents: text in artificial languages and edge-case rows."""

import random

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "north": "sk ør vin dal bj ek ul ta".split(),
    "south": "ma ri ña co lo pe dal ta".split(),
    "east": "ши ка но ру ви да ле мо".split(),
}

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "id row key size words score count node salt copies spans rule component_id a.b".split()


def generate_text(seed: int, num_words: int, lang: str = "south") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    rows = make_df(spark, rows, schema).repartition(3)
    return rows.select(
        "*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after its last batch."""

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost executor, made up for the test")

    base_df = df.drop(*CONFLICTING_COLUMN_NAMES)
    return base_df.mapInArrow(fail_on_first_attempt, base_df.schema)
