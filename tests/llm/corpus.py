"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ordermill import schemas
from ordermill.literals import create_literal_df

DOCS = schemas.table(doc_id=schemas.BIGINT, text=schemas.TEXT)
LABELS = schemas.table(doc_id=schemas.BIGINT, quality=schemas.INT)
SYLLABLES_BY_LANGUAGE = {
    "north": ["sk", "ja", "øl", "vik", "en", "fj", "or"],
    "south": ["la", "mo", "ri", "zza", "to", "ne", "ci"],
    "east": ["ко", "ва", "ни", "ть", "ра", "же", "до"],
}
# Names that collide with the operators' output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "_key",
        "_KEY_",
        "_range",
        "_number",
        "_runs",
        "_lines",
        "_found",
        "_joined",
        "_place",
        "key",
        "row",
        "c0",
    ),
    *(
        "content",
        "copies",
        "block",
        "label",
        "digest",
        "size",
        "text_hash",
        "vector",
        "dimension",
        "a.b",
        "two words",
    ),
]


def prose(seed: int, words: int = 60, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def make_low_quality_text(seed, words=60):
    """Generate low-quality text: uppercase with exclamation marks for odd seeds, repeated words for even seeds."""
    tokens = prose(seed, words).split()
    return (
        "!! ".join(tokens).upper()
        if seed % 2
        else " ".join(token for token in tokens for _ in range(5))
    )


LONG_TEXT = prose(0, 60_000)
EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (1, prose(2)),
    (2, prose(1)),
    (None, prose(1)),
    (None, prose(3)),
    (None, None),
    (3, None),
    (4, ""),
    (5, " \t\r\n"),
    (6, "12 345!"),
    (7, "One"),
    (8, "one\n"),
    (9, "é É \U0001f600\x00 <|endoftext|>  it's  x"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, LONG_TEXT + " more"),
    (10, "x" * 30_000),
]


def documents(spark: SparkSession, rows: Sequence[tuple] = ()) -> DataFrame:
    return create_literal_df(spark, DOCS, rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_extra_columns_kept(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
