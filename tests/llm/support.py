"""Synthetic data generators and brute-force reference helpers shared by the corpus tests."""

import random
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_local_dataframe

SYLLABLES = "ka lo mi ne pu ra so ti ve wy zé ßa ño ç 日 本".split()

# Nulls, blank text, duplicate rows and ids, and characters that expose byte or UTF-16 offset bugs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c \n"),
    (9004, "x"),
    (9005, "a repeated row of seven plain words"),
    (9005, "a repeated row of seven plain words"),
    (9006, "one id with this text"),
    (9006, "and with quite another too"),
    (None, "the row that has no id"),
    (None, None),
    (-7, "İstanbul ÉCOLE \x00 😀😀 ▁ \u00a0wide\u3000space \u2028 K ſ"),
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random text from a vocabulary large enough that two texts have negligible overlap."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, some of which collide with operators' internal columns."""
    extra_columns = ("row", "digest", "document", "odd.`name`", *names)
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))


def assert_extra_columns_preserved(rows: list[dict], *names: str) -> None:
    for name in ("row", "digest", "document", "odd.`name`", *names):
        assert {row[name] for row in rows} == {name}


def brute_force_components(
    sets: Mapping[Hashable, set], threshold=Fraction(4, 5)
) -> dict:
    """Map each key to its connected component, using all-pairs Jaccard similarity."""
    components = {key: {key} for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - overlap
        if (
            overlap
            and overlap >= threshold * union_size
            and components[left] is not components[right]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
