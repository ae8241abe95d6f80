"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# The operators' intermediate and output column names, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "score fingerprint component_id leader row member posteriors rate positions bucket shard block"
    " start passage key lines digest licence number spans label features n_words n_chars"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "a\x00b \u00a0 É\u2028ß 𝔘 İ",
    "z" * 300,
]

_SYLLABLES = {
    "en": ("th er on an ing st ly wh ed".split(), "the and of to in is".split()),
    "de": ("sch ein ung ver keit ö zu pf".split(), "der die und mit nicht das".split()),
    "fr": ("eau é oi aux ment tre ç ier".split(), "le et une pour dans les".split()),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words mixed with the stop words of `lang`."""
    rng, (syllables, stop_words) = random.Random(seed), _SYLLABLES[lang]

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return rng.choice(stop_words) if rng.random() < 0.3 else synthetic_word

    sentences = (
        [generate_word() for _ in range(min(12, n_words - start))]
        for start in range(0, n_words, 12)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that expose name collisions."""
    records = [dict(zip(column_types, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))).repartition(
        3
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())
