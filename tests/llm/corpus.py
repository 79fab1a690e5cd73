"""Builders for small test corpora. All languages and texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "north": "sk ol vik ei fj ord by lund strø hå".split(),
    "south": "ca mi no za lu que pa tió ña ra".split(),
    "east": "ка ли но ва ре ще ду бы".split(),
}


def prose(words: int, seed: int = 0, lang: str = "north") -> str:
    rng = Random(seed)
    syllable_counts = (rng.randint(2, 4) for _ in range(words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(dict.fromkeys(names, lit("clash")))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[0])]
