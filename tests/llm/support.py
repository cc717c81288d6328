"""Synthetic documents and the edge-case rows that every corpus operator must handle."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score label block count digest version signature group bucket start stop bytes gap removed kept token_ids "
    "decoded words word gram place paragraph found family license item_id n_words others shard payload offset file"
).split()
# Synthetic texts rather than real prose.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one  TWO",
    "Ünï çödé \N{GRINNING FACE} 中文\x00\x1c\x85\xa0x",
    "a" * 3000,
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a text of random words that rarely repeat."""
    return " ".join(
        "".join(rng.choices(ascii_lowercase + "éü", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def with_clashes(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with an extra column for each of `CONFLICTING_COLUMNS`."""
    return with_clashes(create_df(spark, "doc_id bigint, text string", list(rows)))


def with_duplicate_and_null_id_rows(rows: list[tuple]) -> list[tuple]:
    """Return the rows plus a few duplicates and one row with a null ID."""
    return [*rows, *rows[:2], *rows[-2:], (None, *rows[-1][1:])]
