"""Small synthetic corpora and brute-force reference implementations for testing the operators."""

import random
from collections.abc import Callable, Hashable, Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, parse_json

from tests.support import frame

# Column names that the operators use internally, plus names that require quoting.
CLASHING_COLUMNS = [
    "key",
    "node",
    "size",
    "row",
    "blob",
    "document",
    "version",
    "start",
    "digest",
    "a.b",
    "c`d",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words, with a stop word at every third position."""
    rng = random.Random(seed)
    stop_words = ["the", "of", "and", "is"]
    return " ".join(
        (
            "".join(rng.choices("ghijklmnoé", k=5))
            if position % 3
            else rng.choice(stop_words)
        )
        for position in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` as map and variant columns, which Spark can neither hash nor compare."""
    values = cycle(
        [create_map(lit("made"), lit("up")), parse_json(lit('{"made": "up"}'))]
    )
    return df.select(
        "*", *[value.alias(name) for name, value in zip(CLASHING_COLUMNS, values)]
    )


def make_documents_df(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows and add the clashing columns."""
    return with_clashing_columns(
        frame(spark, rows, "doc_id bigint, text string, source string").repartition(3)
    )


def expected_component_ids(
    rows: Sequence[tuple[int | None, Hashable]], has_edge: Callable[..., bool]
) -> list[int | None]:
    """Return the minimum ID in each (id, value) row's connected component, linking equal or adjacent values."""
    components: list[set] = []
    for value in {value for _, value in rows}:
        adjacent = [
            component
            for component in components
            if any(has_edge(value, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{value}.union(*adjacent)]
    min_id_by_value = {}
    for component in components:
        ids = [
            doc_id
            for doc_id, value in rows
            if value in component and doc_id is not None
        ]
        min_id_by_value |= dict.fromkeys(component, min(ids, default=None))
    return [min_id_by_value[value] for _, value in rows]
