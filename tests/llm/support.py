"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "size",
        "count",
        "length",
        "prefix",
        "content",
        "rank",
        "suspect",
        "word",
        "bits",
        "node",
    ),
    *(
        "identity",
        "first",
        "block",
        "owner",
        "queue",
        "lane",
        "lot",
        "ids",
        "label",
        "score",
        "kept",
        "_rank",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "ch",
        "de",
        "ein",
        "fa",
        "go",
        "ing",
        "lo",
        "mu",
        "né",
        "or",
        "st",
        "the",
        "ü",
        "vi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids, null, empty, blank and very long texts, duplicate rows and duplicate ids."""
    long_text = generate_text(1, 60_000)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \n\t"),
            (None, None),
            (None, generate_text(2, 40)),
            (None, generate_text(3, 40)),
        ],
        *[
            (4, generate_text(2, 40)),
            (5, generate_text(5, 30)),
            (5, generate_text(5, 30)),
            (6, generate_text(6, 30)),
            (6, generate_text(7, 30)),
        ],
        *[
            (7, long_text),
            (8, long_text + " end"),
            (-9, "x"),
            (2**62, "😀 ÄÖ \u00a0 İ \x00 " * 12),
        ],
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_NAMES`, with the name as its value."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their repr, which makes the ordering null-safe."""
    return sorted(rows, key=repr)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
